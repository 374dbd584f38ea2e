import random
from math import exp, log

import pytest

from skyledger.llm import boosting, url_filter
from skyledger.llm.url_filter import Rule
from tests.llm.corpus import generate_text, table, values, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def generate_urls(seed, count):
    """Yield (url, blocked) pairs; blocked URLs are distinguished by host, query parameters or TLD."""
    rng = random.Random(seed)
    for _ in range(count):
        name = generate_text(rng, 1)
        path = generate_text(rng, rng.randint(1, 3)).replace(" ", "/")
        blocked_urls = [
            f"http://{rng.getrandbits(48):x}{rng.randint(100, 999)}.example/{path}",
            f"https://{name}.example/{path}?" + "&".join(f"{key}=x" for key in "abcde"),
            f"https://{name}.invalid/{path}",
        ]
        allowed_url = f"https://{name}.{rng.choice(['example', 'test'])}/{path}{rng.choice(['', '?p=2'])}"
        yield (
            (rng.choice(blocked_urls), True)
            if rng.random() < 0.3
            else (allowed_url, False)
        )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_urls(0, 1500),
        (None, False),
        ("", False),
        ("http://unlabelled.test", None),
    ]
    labelled_df = with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    return url_filter.train(labelled_df, boosting.BoostingParams(trees=4))


def test_classifies_held_out_urls_accurately_without_python_udfs(
    spark, model, without_broadcast
):
    urls, labels = zip(*generate_urls(1, 500))
    classified_df = url_filter.classify_urls(
        table(spark, PAGES_SCHEMA, list(enumerate(urls))), model
    )
    verdicts = values(classified_df, "verdict", order="page_id")
    assert (
        sum((verdict == "block") == label for verdict, label in zip(verdicts, labels))
        >= 490
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        Rule("allow", "test", "/"),
        *(Rule(action, "a.test", "/x") for action in ("block", "allow")),
    ]
    cases = {
        "http://WWW.A.Test/x1?y#z": ("www.a.test", "/x1", "a.test/x", "block"),
        "http://a.test/X": ("a.test", "/X", "test/", "allow"),
        "http://ba.test/x": ("ba.test", "/x", "test/", "allow"),
        "x?u=b://É.test/\n/c://d": ("É.test", "/\n/c://d", "test/", "allow"),
        "http://a.test/x"
        + "/y" * 200_000: ("a.test", "/x" + "/y" * 200_000, "a.test/x", "block"),
        "https://a.test?/x": ("a.test", "", None, "allow"),
        "https://kata.invalid/mira": ("kata.invalid", "/mira", None, "block"),
    }
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, list(enumerate([*cases, "a.test/x", "", None])) * 2)
    )
    classified_rows = sorted(url_filter.classify_urls(pages, model, rules).collect())
    assert classified_rows[::2] == classified_rows[1::2]
    assert [row[1:5] for row in classified_rows[:14:2]] == list(cases.values())
    assert all(
        row[1:4] == ("", "", None) and 0 < row.score < 1 for row in classified_rows[14:]
    )

    allowed_df = url_filter.filter_allowed_pages(pages, model, rules)
    assert allowed_df.columns == pages.columns
    allowed_ids = [row.page_id for row in classified_rows if row.verdict == "allow"]
    assert values(allowed_df, "page_id", order="page_id") == allowed_ids


def test_extracts_url_features(spark, model):
    urls = ["aabbccdd", "http://a-1.b2.invalid/x//y%20.z?k=1&l;m#n&o"]
    pages = table(spark, PAGES_SCHEMA, list(enumerate(urls)))
    uniform_row, full_url_row = sorted(
        url_filter.extract_url_features(pages, model).collect()
    )
    assert uniform_row.entropy == 8 * 2
    assert (
        full_url_row.host_labels,
        full_url_row.host_hyphens,
        full_url_row.host_digit_ratio,
    ) == (3, 1, 20 * 2 // 14)
    assert (full_url_row.path_depth, full_url_row.parameters, full_url_row.escapes) == (
        2,
        3,
        1,
    )
    assert full_url_row.domain_blocked > 150
    assert (full_url_row.extension_blocked, full_url_row.extension_frequency) == (
        100,
        0,
    )


def test_single_stump_matches_newton_step(spark):
    rows = (
        [(7, 1, False)] * 30
        + [(7, None, False)] * 10
        + [(7, 900, True)] * 10
        + [(7, 1, None)]
    )
    examples = table(spark, "noise int, x int, label boolean", rows)
    fitted_model = boosting.fit(
        examples, ["noise", "x"], boosting.BoostingParams(trees=1, learning_rate=1)
    )
    prior = 11 / 52
    newton_step = 10 * (1 - prior) / (10 * prior * (1 - prior) + 1)
    assert fitted_model.trees[0].splits == {1: ("x", 1)}
    probability = (
        examples.filter("x = 900").select(fitted_model.probability()).first()[0]
    )
    assert probability == pytest.approx(
        1 / (1 + exp(-log(11 / 41) - newton_step)), abs=1e-5
    )


def test_empty_tables(spark, model):
    assert not url_filter.classify_urls(table(spark, PAGES_SCHEMA, []), model).collect()
    empty_model = url_filter.train(table(spark, LABELLED_SCHEMA, []))
    pages = table(spark, PAGES_SCHEMA, [(1, "http://a.test")])
    assert url_filter.filter_allowed_pages(pages, empty_model).count() == 1
