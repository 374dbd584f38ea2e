"""Score texts for toxicity after deobfuscating spellings meant to evade filters.

The classifier is a logistic regression on deobfuscated words associated with toxic labels. Each
feature is a word's density, its count normalised by the square root of the text length, so that an
isolated word does not flag a text. A long text gets the maximum score of its passages, so length
neither inflates the score nor dilutes a toxic passage.

Null and empty texts score the same as a text with no known words. Texts are never truncated, and
duplicate rows get the same score. If there are no toxic training examples, every score is zero.
"""

from dataclasses import dataclass
from functools import partial
from math import exp, inf, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.batches import (
    Tokens,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
    to_struct_array,
)
from skyledger.llm.deobfuscation import (
    Decoder,
    StoredCharacterModel,
    train_character_model,
)
from skyledger.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from skyledger.sources.scratch import materialize_with_metrics

MAX_EXAMPLES = 20_000
MAX_WORDS = 1_000
PASSAGE_WORDS = 1_000

_SHORT_TEXT_WORDS = 50
# Minimum G-test statistic for a candidate word, roughly the 0.1% significance level.
_MIN_EVIDENCE = 10.8
_MIN_TOXIC_EXAMPLES = 2
_FALSE_DISCOVERY_RATE = 0.2
_L2_PENALTY = 0.1
_DENSITIES_SCHEMA = "array<struct<word: string, density: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    characters: StoredCharacterModel
    word_weights: dict[str, float]
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_words: int = MAX_WORDS,
) -> ToxicityModel:
    """Train a toxicity model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    The character model uses all documents. Weights for the ``max_words`` most predictive words are
    fitted on a deterministic sample of at most ``max_examples`` labelled ids. Null labels are
    ignored, and a document with multiple labels is toxic if any of them is toxic.
    """
    char_model = train_character_model(docs)
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    compute_densities = partial(_compute_word_densities, Decoder(char_model))
    word_densities = map_texts("text", compute_densities, _DENSITIES_SCHEMA)
    examples, class_counts = materialize_with_metrics(
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "toxic", word_densities.alias("words"))
        .withColumn("example", monotonically_increasing_id()),
        toxic="count_if(toxic)",
        clean="count_if(NOT toxic)",
    )
    if not class_counts["toxic"] or not class_counts["clean"]:
        return ToxicityModel(char_model, {}, inf if class_counts["toxic"] else -inf)
    if not (
        log_ratios := _select_predictive_words(examples, max_words, **class_counts)
    ):
        return ToxicityModel(
            char_model, {}, log(class_counts["toxic"] / class_counts["clean"])
        )
    occurrences = examples.selectExpr("doc_id", "example", "toxic", "inline(words)")
    table = occurrences.filter(col("word").isin(list(log_ratios))).toArrow()
    return ToxicityModel(char_model, *_fit_weights(table, log_ratios, **class_counts))


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic."""
    score_batch = partial(_score_batch, Decoder(model.characters), model)
    return map_texts(text, score_batch, "double")


def _decode_words(decoder: Decoder, texts: pa.Array) -> Tokens:
    """Deobfuscate tokens and split them into alphanumeric words."""
    tokens = decoder.restore_tokens(texts)
    parts = Tokens.of(pc.split_pattern_regex(tokens.vocabulary, r"[^\pL\pM\pN]+"))
    part_offsets = np.searchsorted(parts.row, np.arange(len(tokens.vocabulary) + 1))
    token_idx, part_idx = expand_ranges(
        part_offsets[tokens.entry], part_offsets[tokens.entry + 1]
    )
    return Tokens(tokens.row[token_idx], parts.entry[part_idx], parts.vocabulary)


def _length_norm(word_counts: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + word_counts / _SHORT_TEXT_WORDS)


def _compute_word_densities(decoder: Decoder, texts: pa.Array) -> pa.Array:
    words = _decode_words(decoder, texts)
    pairs, counts = np.unique(words.row << 32 | words.entry, return_counts=True)
    row, word_idx = np.divmod(pairs, 1 << 32)
    density = counts / _length_norm(np.bincount(words.row))[row]
    return to_list_array(
        to_struct_array(word=words.vocabulary.take(word_idx), density=density),
        row,
        len(texts),
    )


def _score_batch(decoder: Decoder, model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = _decode_words(decoder, texts)
    weight_idx = pc.index_in(
        words.vocabulary, pa.array(list(model.word_weights), pa.string())
    )
    weights = np.array([*model.word_weights.values(), 0.0])[
        weight_idx.fill_null(-1).to_numpy()
    ]

    # Split each text into one or more passages of roughly equal length.
    lengths = np.bincount(words.row, minlength=len(texts))
    passage_counts = 1 + lengths // PASSAGE_WORDS
    text_idx, passage_idx = expand_ranges(np.zeros_like(passage_counts), passage_counts)
    sizes = (lengths[text_idx] + passage_idx) // passage_counts[text_idx]
    weight_sums = np.bincount(
        np.repeat(np.arange(len(sizes)), sizes), weights[words.entry], len(sizes)
    )
    max_scores = np.maximum.reduceat(
        weight_sums / _length_norm(sizes), lengths_to_offsets(passage_counts)[:-1]
    )
    return pa.array(sigmoid(model.bias + max_scores))


def _select_predictive_words(
    examples: DataFrame, limit: int, toxic: int, clean: int
) -> dict[str, float]:
    """Return the smoothed log odds ratios of the words most significantly associated with toxicity."""
    toxic_rate = toxic / (toxic + clean)
    toxic_count = count_if("toxic")
    clean_count = count_if(~col("toxic"))
    g_statistic = 2 * sum(
        zeroifnull(observed * F.log(observed / (count("*") * expected_rate)))
        for observed, expected_rate in [
            (toxic_count, toxic_rate),
            (clean_count, 1 - toxic_rate),
        ]
    )
    log_ratio = F.log(
        (toxic_count / toxic_rate + 1) / (clean_count / (1 - toxic_rate) + 1)
    )
    can_be_significant = count("*") * -2 * log(toxic_rate) >= _MIN_EVIDENCE
    word_stats, metrics = materialize_with_metrics(
        examples.select(explode("words.word").alias("word"), "toxic")
        .groupBy("word")
        .agg(toxic_count, g_statistic, log_ratio, can_be_significant)
        .toDF("word", "in_toxic", "evidence", "ratio", "could_be_telling")
        .filter("could_be_telling"),
        words="count(*)",
    )
    ranked = (
        word_stats.filter(f"in_toxic >= {_MIN_TOXIC_EXAMPLES} AND ratio > 0")
        .filter(f"evidence >= {_MIN_EVIDENCE}")
        .orderBy(desc("evidence"), "word")
        .take(limit)
    )
    # Some words look significant by chance; Benjamini-Hochberg controls the false discovery rate.
    while (
        ranked
        and exp(-ranked[-1].evidence / 2)
        > _FALSE_DISCOVERY_RATE * len(ranked) / metrics["words"]
    ):
        ranked.pop()
    return {row.word: row.ratio for row in ranked}


def _fit_weights(
    occurrences: pa.Table, log_ratios: dict[str, float], toxic: int, clean: int
) -> tuple[dict[str, float], float]:
    """Fit the logistic regression and return the word weights and bias.

    A word's weight is its log odds ratio times a per-word coefficient, plus a term whose coefficient
    is shared by all words. The shared term pulls rare words' weights towards those of frequent ones.
    """
    table = occurrences.sort_by([("doc_id", "ascending"), ("word", "ascending")])
    example_idx = (
        table["example"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    word_idx = pc.index_in(table["word"], pa.array(list(log_ratios))).to_numpy()
    density = table["density"].to_numpy()
    word_scale = np.array(list(log_ratios.values()))
    shared_scale = word_scale**2 / word_scale.max()

    # One extra row aggregates all examples that contain none of the selected words.
    num_rows = example_idx.max() + 2
    positives = np.zeros(num_rows)
    totals = np.ones(num_rows)
    positives[example_idx] = table["toxic"].to_numpy()
    positives[-1], totals[-1] = toxic - positives.sum(), toxic + clean - (num_rows - 1)
    features = SparseMatrix(
        row=np.concatenate([np.arange(num_rows), example_idx, example_idx]),
        column=np.concatenate(
            [np.zeros(num_rows, int), np.ones_like(word_idx), word_idx + 2]
        ),
        value=np.concatenate(
            [
                np.ones(num_rows),
                density * shared_scale[word_idx],
                density * word_scale[word_idx],
            ]
        ),
    )
    bias, shared_coef, *word_coefs = fit_logistic(
        features, positives, totals, _L2_PENALTY
    ).tolist()
    return (
        dict(
            zip(
                log_ratios,
                (word_scale * word_coefs + shared_scale * shared_coef).tolist(),
            )
        ),
        bias,
    )
