import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.crosscheck import load_sql
from skyledger.llm import queries
from skyledger.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from skyledger.llm.suffix_array import END, NO_SYMBOL, SuffixArray, sort_suffixes
from tests.llm.corpus import (
    run_duckdb_query,
    generate_text,
    table,
    make_documents_df,
    values,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def common_prefix_length(left, right):
    pairs = enumerate(zip(left, right))
    return next((n for n, (a, b) in pairs if a != b), min(len(left), len(right)))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 2**30]), min_size=1, max_size=60),
    st.integers(0, 70),
)
def test_sorts_suffixes_to_given_depth(symbols, depth):
    order = sort_suffixes(np.array(symbols), depth)
    assert sorted(order) == list(range(len(symbols)))
    prefixes = [symbols[start : start + depth] for start in order]
    assert prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([END, 1, 1, 1, 2, 2, 3]), max_size=60),
    st.lists(st.sampled_from([NO_SYMBOL, 1, 1, 1, 2, 2, 4]), max_size=20),
    st.integers(1, 4),
)
def test_search_matches_brute_force(shard, pattern, min_length):
    shard, pattern = [*shard, END], [*pattern, NO_SYMBOL]
    index = SuffixArray(np.array(shard), len(pattern))
    lengths = np.zeros((len(pattern), len(shard)), int)
    for p, s in np.ndindex(lengths.shape):
        lengths[p, s] = common_prefix_length(pattern[p:], shard[s:])
    expected_maximal = [
        (p, s, lengths[p, s])
        for p, s in np.argwhere(lengths >= min_length)
        if pattern[p - 1] != shard[s - 1]
    ]
    matches = index.maximal_matches(
        np.array(pattern), np.full(len(pattern), min_length)
    )
    assert sorted(zip(*matches)) == expected_maximal
    expected_longest = [
        (p, row.argmax(), row.max()) for p, row in enumerate(lengths) if row.any()
    ]
    assert sorted(zip(*index.longest_matches(np.array(pattern)))) == expected_longest


def test_contamination_report_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    report = sorted(
        map(tuple, queries.benchmark_contamination(spark, str(data_dir)).collect())
    )
    assert report == sorted(
        run_duckdb_query(data_dir, load_sql("benchmark_contamination"))
    )
    assert any(row[5] for row in report)


@pytest.mark.parametrize("block_bytes", [10_000, 40])
def test_flags_and_removes_contaminated_documents(spark, block_bytes):
    item = [f"w{n}" for n in range(15)]
    items = [
        (10, " ".join(item)),
        (9, "Short, one!"),
        (9, "Short, one!"),
        (None, "É"),
        (3, None),
    ]
    benchmark_df = with_conflicting_columns(table(spark, ITEMS_SCHEMA, items))
    docs_df = make_documents_df(
        spark,
        [
            "x " + "-".join(item[1:]).upper() + " short\none",
            " ".join(item[:12]),
            " ".join(item[:13] + ["x"] * 247),
            " ".join(item[:13] + ["x"] * 248),
            "é É",
            "",
            None,
        ],
    )
    rows = sorted(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes).collect()
    )
    assert [row[1:5] for row in rows] == [
        (17, 16, True, ["10", "9"]),
        (12, 0, False, []),
        (260, 13, True, ["10"]),
        (261, 13, False, ["10"]),
        (2, 1, True, [""]),
        (0, 0, False, []),
        (0, 0, False, []),
    ]
    assert rows[0].matches == [(1, 14, "10", 1), (15, 2, "9", 0)]

    duplicated_df = with_conflicting_columns(docs_df.union(docs_df))
    clean_df = remove_contaminated(duplicated_df, benchmark_df, block_bytes=block_bytes)
    assert clean_df.columns == duplicated_df.columns
    assert values(clean_df, "doc_id") == [1, 1, 3, 3, 5, 5, 6, 6]


def test_finds_passage_at_end_of_long_repetitive_text(spark):
    passage = generate_text(random.Random(1), 20)
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, passage), (2, "la " * 30)])
    result_df = find_contamination(
        make_documents_df(spark, ["la " * 1_500_000 + passage]), benchmark_df
    )
    assert result_df.drop("matches").collect() == [
        (0, 1_500_020, 1_500_020, True, ["1", "2"])
    ]


def test_long_item_produces_single_match(spark):
    item = generate_text(random.Random(3), 30_000)
    result_df = find_contamination(
        make_documents_df(spark, [f"x {item}"]), table(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert result_df.first().matches == [(1, 30_000, "1", 0)]


def test_finds_longest_match_for_every_suffix_of_long_item():
    item = np.random.default_rng(4).integers(1, 500, 20_000)
    index = SuffixArray(np.concatenate([[500], item, [500, END]]), len(item) + 1)
    matches = index.longest_matches(np.append(item, [500, NO_SYMBOL]))
    expected = [(start, start + 1, len(item) + 1 - start) for start in range(len(item))]
    assert list(zip(*matches)) == [*expected, (len(item), 0, 1)]


def test_longest_matches_are_merged_across_shards(spark):
    rng = random.Random(2)
    corpus = [" ".join(rng.choices("abc", k=30)) for _ in range(12)]
    item = [*rng.choices("abc", k=12), "unseen"]
    expected = []
    for start in range(12):
        neg_length, doc_id, offset = min(
            (-common_prefix_length(item[start:], words[offset:]), doc_id, offset)
            for doc_id, words in enumerate(re.findall(r"\w", text) for text in corpus)
            for offset in range(30)
        )
        expected.append(("7", start, -neg_length, doc_id, offset))
    docs_df = make_documents_df(spark, [*corpus, None]).repartition(4)
    result_df = longest_matches(
        docs_df, table(spark, ITEMS_SCHEMA, [(7, " ".join(item))])
    )
    assert sorted(result_df.collect()) == expected


def test_empty_tables(spark):
    assert not find_contamination(
        make_documents_df(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
    ).collect()
    assert (
        remove_contaminated(
            make_documents_df(spark, ["a", None]), table(spark, ITEMS_SCHEMA, [])
        ).count()
        == 2
    )


def test_removal_uses_single_pass_without_shuffle(spark):
    clean_df = remove_contaminated(
        make_documents_df(spark, ["a"]), table(spark, ITEMS_SCHEMA, [(1, "a")])
    )
    plan = clean_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_multi_block_benchmark_uses_single_pass_without_collect(spark, monkeypatch):
    items = [(item_id, f"item{item_id} text{item_id}") for item_id in range(12)]
    benchmark_df = table(spark, ITEMS_SCHEMA, items)
    docs_df = make_documents_df(spark, ["clean", " ".join(text for _, text in items)])
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs_df), "toArrow", lambda _: pytest.fail("the items were collected")
        )
        contamination_df = find_contamination(docs_df, benchmark_df, block_bytes=40)
        longest_matches_df = longest_matches(docs_df, benchmark_df, block_bytes=40)
    plan = contamination_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert values(contamination_df, "item_ids") == [
        [],
        sorted(str(item_id) for item_id, _ in items),
    ]
    assert longest_matches_df.count() == 2 * len(items)
