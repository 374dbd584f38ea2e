import random
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest

from skyledger.llm import language_id, queries
from tests.llm.corpus import (
    SYLLABLES,
    run_duckdb_query,
    generate_text,
    table,
    make_documents_df,
    values,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, 200, language), language)
        for language in SYLLABLES
        for _ in range(10)
    ]
    rows += [(None, "ka"), ("", "ka"), ("no label", None)]
    return language_id.train(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows))
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.append(rng.integers(0, 7, 5), 1)
    scores = rng.normal(size=(3, lengths.sum())) * 2
    states = language_id.viterbi_decode(scores, lengths, 1.5)
    for steps in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(steps))), int)
        path_scores = scores[paths, steps].sum(axis=1) - 1.5 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert states[steps].tolist() == paths[path_scores.argmax()].tolist()


def test_identifies_spans_in_mixed_language_text(spark, model):
    rng = random.Random(1)
    first = generate_text(rng, 40)
    second = generate_text(rng, 8, "zö")
    foreign_word = generate_text(rng, 1, "zö")
    text = f"😀 {first}. {second.upper()}, жиро {first} {foreign_word} {first}"
    [prediction] = values(
        make_documents_df(spark, [text]), language_id.identify("text", model)
    )
    assert [(text[span.start : span.end], span.lang) for span in prediction.spans] == [
        (first, "ka"),
        (second.upper(), "zö"),
        ("жиро", "да"),
        (f"{first} {foreign_word} {first}", "ka"),
    ]
    assert prediction.lang == "ka" and 0.8 < prediction.score < 1


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    long_text = generate_text(rng, 20_000) + " " + generate_text(rng, 30_000, "zö")
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [None, "", "12 ?! \u0301", "漢字", long_text, "дане", "дане"]
        )
    )
    predictions = values(docs, language_id.identify("text", model))
    assert [row.lang for row in predictions] == [
        "und",
        "und",
        "und",
        "ka",
        "zö",
        "да",
        "да",
    ]
    assert [row.score for row in predictions[:4]] == [0, 0, 0, 0]

    filtered_df = language_id.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        4,
        5,
        6,
    ]
    assert values(language_id.filter_by_language(docs, model, ["да"]), "doc_id") == [
        5,
        6,
    ]


def test_drops_gibberish_and_unseen_languages_in_known_script(spark, model):
    rng = random.Random(3)
    # The gibberish and the sentence are synthetic test data.
    gibberish = " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(30))
    unseen_language_text = "the weather will be dry and cold for several days"
    clean_texts = [
        generate_text(rng, word_count, language)
        for language in SYLLABLES
        for word_count in (1, 5, 80)
    ]
    docs = make_documents_df(
        spark,
        [
            *clean_texts,
            f"{generate_text(rng, 80)} {gibberish}",
            gibberish,
            unseen_language_text,
        ],
    )
    assert values(language_id.filter_by_language(docs, model), "doc_id") == list(
        range(len(clean_texts) + 1)
    )


def test_empty_tables(spark, model):
    assert not language_id.filter_by_language(
        make_documents_df(spark, []), model
    ).collect()
    empty_model = language_id.train(table(spark, LABELLED_SCHEMA, []))
    predictions = values(
        make_documents_df(spark, ["kata"]), language_id.identify("text", empty_model)
    )
    assert predictions == [("und", 0, [])]
    assert not language_id.filter_by_language(
        make_documents_df(spark, ["kata"]), empty_model
    ).collect()


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = dict(run_duckdb_query(data_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, str(data_dir)).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and np.mean(is_correct) > 0.95
    assert all(0 <= row.score <= 1 for row in rows)
