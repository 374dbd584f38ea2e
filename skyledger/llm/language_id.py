"""Identify the primary language of a text and the language of each of its spans.

A word's script restricts its candidates to the languages written in that script. Each candidate is
scored with character n-grams, and the Viterbi algorithm finds the best sequence of languages, with
a penalty for every switch.

Scores only compare the trained languages with each other. Out-of-distribution text is detected by
its fit: the fraction of its words made up of n-grams that are common in their span's language.
Gibberish and languages with different spelling fit poorly; a closely related one may still pass.

Null texts and texts without letters are labelled ``und`` with score 0, as is every text if the
model has no languages. Letters in an unknown script count towards no language; a text with only
such letters gets the most frequent language with score 0. Ties go to the language with more
training documents, then by name. Texts are never truncated, and duplicate rows each get a result.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, lit, pmod, xxhash64

from skyledger.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    chunk_by_length,
    to_struct_array,
    sanitize_utf8,
)
from skyledger.llm.columns import with_temp_column
from skyledger.llm.scripts import SCRIPTS, Vocabulary, build_script_table, split_words

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 512
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.3
MIN_FIT = 0.5

_MAX_NGRAM_ORDER = 4
_HASH_BUCKET_BITS = 16
_NUM_HASH_BUCKETS = 1 << _HASH_BUCKET_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SMOOTHING = 0.01
_MIN_SCRIPT_SHARE = 0.05
# A language's unusual n-grams are its rarest ones, up to this cumulative probability mass.
_UNUSUAL_SHARE = 0.01
_MAX_UNUSUAL_IN_WORD = 0.2
# Kept below the switch penalty so that one outlier word in the same script never starts a span.
_MAX_WORD_EVIDENCE = 8.0
_WRONG_SCRIPT_SCORE = -1e4
# Labelling uses about 100 bytes of memory per byte of text, and more with many languages.
_CHUNK_BYTES = 1 << 20
_LANGUAGES_PER_FULL_CHUNK = 16
_RESULT_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log probabilities and script usage for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a (languages, words) matrix of scores relative to each word's best candidate."""
        word_ids, buckets = _hash_ngrams(vocabulary)
        vocab_size = len(vocabulary.scripts)
        log_likelihoods = np.stack(
            [
                np.bincount(word_ids, row[buckets], vocab_size)
                for row in self.log_probabilities
            ]
        )
        is_candidate = self.uses_script[:, vocabulary.scripts]
        best = log_likelihoods.max(axis=0, where=is_candidate, initial=-np.inf)
        relative_scores = np.maximum(
            (log_likelihoods - best) / _MAX_NGRAM_ORDER, -_MAX_WORD_EVIDENCE
        )
        fallback_scores = _WRONG_SCRIPT_SCORE * is_candidate.any(axis=0)
        return np.where(is_candidate, relative_scores, fallback_scores).astype(
            np.float32
        )

    def word_fits(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a (languages, words) mask: the script matches and few n-grams are unusual."""
        word_ids, buckets = _hash_ngrams(vocabulary)
        vocab_size = len(vocabulary.scripts)
        unusual_counts = np.stack(
            [np.bincount(word_ids, row[buckets], vocab_size) for row in self._unusual]
        )
        fit_mask = unusual_counts <= _MAX_UNUSUAL_IN_WORD * np.bincount(
            word_ids, minlength=vocab_size
        )
        return fit_mask & self.uses_script[:, vocabulary.scripts]

    @cached_property
    def _unusual(self) -> list[np.ndarray]:
        masks = []
        for log_probs in self.log_probabilities:
            sorted_log_probs = np.sort(log_probs)
            unsmoothed_probs = (
                np.exp(sorted_log_probs, dtype=np.float64)
                - _SMOOTHING / _NUM_HASH_BUCKETS
            ) / (1 - _SMOOTHING)
            masks.append(
                log_probs
                < sorted_log_probs[unsmoothed_probs.cumsum() > _UNUSUAL_SHARE].min(
                    initial=np.inf
                )
            )
        return masks


def train(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Train a model on the (text, lang) rows with a non-null ``lang``.

    Languages with more than ``docs_per_language`` rows are deterministically downsampled to about
    that many. The model has a fixed size per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    doc_counts_df = labelled_df.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(doc_counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"the rows name more than {MAX_LANGUAGES} languages")

    counts = np.zeros((len(doc_counts), _NUM_HASH_BUCKETS + len(SCRIPTS)))
    if doc_counts:
        language_id = array_position(lit(list(doc_counts)), col("lang")) - 1
        sample_bucket = pmod(
            xxhash64("text"), lit(list(doc_counts.values()))[language_id]
        )
        sparse_counts = (
            labelled_df.filter(sample_bucket < docs_per_language)
            .select(language_id.alias("language"), sanitize_utf8("text").alias("text"))
            .mapInArrow(
                partial(_count_features, build_script_table()), "cell long, n long"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    ngram_probs, script_shares = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_NUM_HASH_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NUM_HASH_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        list(doc_counts), log_probabilities, script_shares >= _MIN_SCRIPT_SHARE
    )


def identify(
    text: Column | str,
    model: LanguageModel,
    switch_penalty: float = SWITCH_PENALTY,
    min_fit: float = 0.0,
) -> Column:
    """Return a struct of the primary ``lang``, its ``score``, and the ``spans`` (start, end, lang).

    Offsets are in code points, with an exclusive end. The score is the fraction of the text's
    letters in spans of the primary language, weighted by each span's confidence. It is 0 if the
    text's fit is significantly below ``min_fit``.
    """
    chunk_bytes = _CHUNK_BYTES // (
        1 + len(model.languages) // _LANGUAGES_PER_FULL_CHUNK
    )
    label_fn = partial(
        _label_texts, model, build_script_table(), switch_penalty, min_fit=min_fit
    )
    return map_texts(text, label_fn, _RESULT_SCHEMA, chunk_bytes)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Keep rows whose primary language is in ``languages`` and scores at least ``min_score``.

    Defaults to all trained languages. A text whose fit is significantly below ``min_fit`` scores 0.
    """
    allowed_languages = (
        set(model.languages) - {UNDETERMINED} if languages is None else languages
    )
    labelled_df, temp_col = with_temp_column(
        docs, identify("text", model, min_fit=min_fit)
    )
    is_accepted = col(temp_col)["lang"].isin(sorted(allowed_languages)) & (
        col(temp_col)["score"] >= min_score
    )
    return labelled_df.filter(is_accepted).drop(temp_col)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Run batched Viterbi decoding and return each step's state on its sequence's best path.

    ``scores`` has shape (states, steps) and holds concatenated sequences of the given ``lengths``.
    Steps are packed time-major, longest sequence first, so each time step is a contiguous slice.
    """
    sequence_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = np.arange(scores.shape[1]) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_idx = offsets[time_steps] + np.repeat(sequence_ranks, lengths)
    original_idx = np.empty_like(packed_idx)
    original_idx[packed_idx] = np.arange(len(packed_idx))
    path_scores = scores.take(original_idx, axis=1)

    for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:]):
        previous = path_scores[:, prev_start : prev_start + end - start]
        previous -= previous.max(axis=0)
        path_scores[:, start:end] += np.maximum(previous, -switch_penalty)

    states = path_scores.argmax(axis=0)
    prefers_self_transition = path_scores >= -switch_penalty
    for prev_start, start, end in zip(offsets[-3::-1], offsets[-2::-1], offsets[::-1]):
        next_states = states[start:end]
        previous = np.arange(prev_start, prev_start + end - start)
        is_self_transition = prefers_self_transition[next_states, previous]
        np.copyto(
            states[prev_start : prev_start + end - start],
            next_states,
            where=is_self_transition,
        )
    return states[packed_idx]


def _hash_ngrams(vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return (word IDs, hash buckets) for the n-grams of all words, including word boundaries."""
    codes = vocabulary.codes.astype(np.uint64)
    code_word_ids = vocabulary.entry_of_code
    hashes = np.ones(len(codes) + 1, np.uint64)
    word_ids, buckets = [], []
    for offset in range(_MAX_NGRAM_ORDER):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
        within_word = code_word_ids[: len(hashes)] == code_word_ids[offset:]
        word_ids.append(code_word_ids[offset:][within_word])
        buckets.append(hashes[within_word] >> np.uint64(64 - _HASH_BUCKET_BITS))
    return np.concatenate(word_ids), np.concatenate(buckets).view(np.int64)


def _count_features(
    script_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by flat index into a (languages, n-gram buckets + scripts) matrix."""
    for batch in batches:
        for language_id in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language_id))
            counts = np.zeros(_NUM_HASH_BUCKETS + len(SCRIPTS))
            for rows in chunk_by_length(texts, _CHUNK_BYTES):
                words = split_words(texts.take(rows), script_of)
                word_ids, buckets = _hash_ngrams(words.vocabulary)
                frequencies = words.frequencies
                counts[:_NUM_HASH_BUCKETS] += np.bincount(
                    buckets, frequencies[word_ids], _NUM_HASH_BUCKETS
                )
                counts[_NUM_HASH_BUCKETS:] += np.bincount(
                    words.vocabulary.scripts, frequencies, len(SCRIPTS)
                )
            nonzero_idx = np.flatnonzero(counts)
            flat_idx = language_id * len(counts) + nonzero_idx
            yield pa.record_batch(
                {"cell": flat_idx, "n": counts[nonzero_idx].astype(np.int64)}
            )


def _label_texts(
    model: LanguageModel,
    script_of: np.ndarray,
    switch_penalty: float,
    texts: pa.Array,
    min_fit: float = 0.0,
) -> pa.Array:
    words = split_words(texts, script_of)
    num_texts = len(texts)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    if not model.languages or not len(words.row):
        empty = np.empty(0, np.int64)
        spans = to_list_array(
            to_struct_array(start=empty, end=empty, lang=lang_names[:0]),
            empty,
            num_texts,
        )
        return to_struct_array(
            lang=pa.repeat(UNDETERMINED, num_texts),
            score=np.zeros(num_texts),
            spans=spans,
        )

    scores = model.word_scores(words.vocabulary).take(words.entry, axis=1)
    labels = viterbi_decode(
        scores, np.bincount(words.row, minlength=num_texts), switch_penalty
    )
    first_idx = np.flatnonzero(
        np.diff(labels, prepend=-1) | np.diff(words.row, prepend=-1)
    )
    last_idx = np.append(first_idx[1:], len(labels)) - 1
    span_rows = words.row[first_idx]
    span_labels = labels[first_idx]

    span_scores = np.add.reduceat(scores, first_idx, axis=1, dtype=np.float64)
    exp_scores = np.exp(span_scores - span_scores.max(axis=0))
    confidence = exp_scores[span_labels, np.arange(len(first_idx))] / exp_scores.sum(
        axis=0
    )
    word_lengths = words.end - words.start
    is_known_script = model.uses_script.any(axis=0)[words.vocabulary.scripts][
        words.entry
    ]
    weighted_counts = np.zeros((num_texts, len(model.languages)))
    np.add.at(
        weighted_counts,
        (span_rows, span_labels),
        confidence * np.add.reduceat(word_lengths * is_known_script, first_idx),
    )
    letter_counts = np.bincount(words.row, word_lengths, num_texts)
    if min_fit:
        fit_mask = model.word_fits(words.vocabulary)[labels, words.entry]
        fit_counts = np.bincount(words.row, fit_mask, num_texts)
        word_counts = np.bincount(words.row, minlength=num_texts)
        # Allow a margin of two standard errors so a short text is not rejected for a few rare words.
        weighted_counts[fit_counts + np.sqrt(word_counts) < min_fit * word_counts] = 0

    spans = to_struct_array(
        start=words.start[first_idx],
        end=words.end[last_idx],
        lang=lang_names.take(span_labels),
    )
    return to_struct_array(
        lang=lang_names.take(
            np.where(
                letter_counts > 0, weighted_counts.argmax(axis=1), len(model.languages)
            )
        ),
        score=weighted_counts.max(axis=1) / np.maximum(letter_counts, 1),
        spans=to_list_array(spans, span_rows, num_texts),
    )
