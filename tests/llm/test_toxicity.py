import random
from itertools import product
from string import ascii_lowercase

import pytest

from skyledger.llm import queries, toxicity
from skyledger.llm.deobfuscation import (
    Decoder,
    _advance_context,
    deobfuscate,
    build_lattice,
    train_character_model,
)
from tests.llm.corpus import (
    run_duckdb_query,
    generate_text,
    table,
    make_documents_df,
    values,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# The insults and their obfuscated forms are synthetic test data.
INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP1D!": "stupid!",
    "l o s e r.": "loser.",
    "i.d.i.o.t": "idiot",
    "stu-pid": "stupid",
    "looooserrr": "loser",
    "iddiot": "idiot",
    "w 0 r 7 h l 3 5 5": "worthless",
    "worthlessssss": "worthless",
    "l0000ser": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, corpus = random.Random(0), []
    for doc_id in range(300):
        insults = rng.sample(INSULTS, rng.randint(1, 2)) if doc_id % 4 == 0 else []
        corpus.append(
            " ".join(
                [
                    generate_text(rng, 30),
                    "too good well known",
                    *insults,
                    generate_text(rng, 30),
                ]
            )
        )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(301)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1)]
    docs = with_conflicting_columns(make_documents_df(spark, [*corpus, None, ""]))
    return toxicity.train(
        docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))
    )


def test_deobfuscate_restores_words_and_preserves_plain_text(spark, model):
    plain_texts = ["too good, well-known kata", "2024 $15 100%", ""]
    docs = make_documents_df(spark, [*OBFUSCATIONS, *plain_texts, None])
    deobfuscated = values(docs, deobfuscate("text", model.characters))
    assert deobfuscated == [*OBFUSCATIONS.values(), *plain_texts, ""]


def test_collapses_doubled_letters_using_right_context(spark):
    # These synthetic words make each doubled letter likely given only its left context.
    char_model = train_character_model(
        make_documents_df(spark, ["stupid stta moron moronna " * 200])
    )
    docs = make_documents_df(spark, ["sttupid", "(moronn)", "stta moronna"])
    assert values(docs, deobfuscate("text", char_model)) == [
        "stupid",
        "(moron)",
        "stta moronna",
    ]


def test_restores_rare_word_among_many_more_frequent_ngrams(spark):
    # Synthetic letter noise with over half a million n-grams, each more frequent than the rare word's.
    noise = "".join(random.Random(2).choices(ascii_lowercase, k=400_000))
    char_model = train_character_model(
        make_documents_df(spark, [noise] * 4 + ["дурак " * 3])
    )
    assert values(
        make_documents_df(spark, ["ду-рак"]), deobfuscate("text", char_model)
    ) == ["дурак"]
    assert values(
        make_documents_df(spark, ["дурак-дурак"]), deobfuscate("text", char_model)
    ) == ["дурак-дурак"]
    ngrams = {noise[start : start + 5] for start in range(len(noise) - 4)}
    assert sum(len(part.keys) for part in char_model.parts()) > len(ngrams)


@pytest.mark.parametrize("token", ["1d10t", "k4-t4", "t00o", "5h1!", "a.1|"])
def test_viterbi_finds_minimum_cost_decoding(model, token):
    decoder = Decoder(model.characters)

    def compute_path_cost(arcs):
        context, total_cost, previous_symbol = 0, 0.0, 0
        for output, symbol, edit_cost in arcs:
            if output:
                total_cost += decoder.cost(context, symbol)
                context = _advance_context(context, symbol)
                previous_symbol = symbol
            total_cost += (
                edit_cost if symbol in (None, previous_symbol) else float("inf")
            )
        return total_cost + decoder.cost(context, 0)

    best_path = min(product(*build_lattice(token)), key=compute_path_cost)
    assert decoder.best_reading(token) == "".join(arc.output for arc in best_path)


def test_detects_obfuscated_insults_including_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(1), 200_000)
    toxic_texts = [f"kata {word} mira" for word in OBFUSCATIONS] + [
        long_text + " 1d10t l0$er" * 30
    ]
    benign_texts = [long_text, "kata mira", "kata mira", "", None]
    scores = values(
        make_documents_df(spark, toxic_texts + benign_texts),
        toxicity.score("text", model),
    )
    assert all(score > 0.5 for score in scores[: len(toxic_texts)])
    assert all(score < 0.1 for score in scores[len(toxic_texts) :])


@pytest.mark.parametrize(
    "corpus, labels", [([], []), (["a"], []), (["a", "b"], [(0, 0), (1, 0)])]
)
def test_score_is_zero_without_toxic_training_examples(spark, corpus, labels):
    model = toxicity.train(
        make_documents_df(spark, corpus), table(spark, LABELS_SCHEMA, labels)
    )
    assert values(
        make_documents_df(spark, ["1d10t"]), toxicity.score("text", model)
    ) == [0]


def test_f1_score_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = dict(run_duckdb_query(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.document_toxicity(spark, str(data_dir)).filter("held_out").collect()
    pairs = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    tp, fn, fp = (pairs.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) > 0.95, (tp, fn, fp)
