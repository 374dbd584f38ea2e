"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each token is expanded into a lattice: a character can be kept, replaced by a letter it resembles,
dropped as a repeat of the previous letter, or dropped as a separator. Each edit has a cost, and the
Viterbi algorithm finds the path that minimizes the edit cost plus the cost under a character
language model trained on the corpus. Costs are negative log probabilities (natural log).

Whitespace is only removed within a run of three or more single characters, so ``i d i o t`` and
``id.iot`` are restored while ``id iot`` stays two words.

The model stores every n-gram in the corpus as a table in the shared directory. Tasks scan it in
batches to look up the n-grams their lattices need, so no process loads the whole model into memory.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from skyledger.llm.batches import (
    Tokens,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    chunk_by_length,
    expand_ranges,
    sanitize_utf8,
)
from skyledger.llm.scripts import build_script_table, split_words
from skyledger.sources.scratch import read_shared_batches, share

# Maps each digit or special character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "i",
    "|": "il",
    "+": "t",
}
_INTRAWORD_SPACE = "\0"
_SEPARATORS = _INTRAWORD_SPACE + ".-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"
_OUTER_PUNCTUATION = ".,;:?\"'()"

_HOMOGLYPH_COST = 1.5
_SPECIAL_CHAR_EDGE_COST = 1.0
_SPECIAL_CHAR_INSIDE_COST = 6.0
_SEPARATOR_COST = 1.0
_DOUBLING_COST = 6.0
_ELONGATION_COST = 0.3
_UNSEEN_LETTER_COST = 8.0

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_CONTEXT_MASK = (1 << _SYMBOL_BITS * (_NGRAM_ORDER - 1)) - 1
_WORD_BOUNDARY = 0
_NO_SYMBOL = -1
# An n-gram key is its packed symbols tagged with its order. (mask, tag) pairs, highest order first.
_NGRAM_MASKS_AND_TAGS = [
    ((1 << _SYMBOL_BITS * n) - 1, n << _SYMBOL_BITS * _NGRAM_ORDER)
    for n in range(_NGRAM_ORDER, 0, -1)
]
_TRANSITION_BATCH_SIZE = 1 << 18
_COUNT_CHUNK_BYTES = 1 << 20

_SPACED_LETTERS_PATTERN = re.compile(r"\s(\S(?: \S){2,})(?![^\s.,;:?!])")
_SPACED_LETTERS_PREFILTER = r"(^|[^A-Za-z0-9])\S \S \S($|[^A-Za-z0-9])"
_SPECIAL_CHAR_PATTERN = re.compile(f"[{re.escape(''.join(HOMOGLYPHS) + _SEPARATORS)}]")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character 5-gram model with Witten-Bell backoff."""

    keys: np.ndarray
    costs: np.ndarray
    back_off_costs: np.ndarray

    def parts(self) -> Iterator["CharacterModel"]:
        yield self


@dataclass(frozen=True)
class StoredCharacterModel:
    """A ``CharacterModel`` of any size, backed by shared files kept until the application ends."""

    files: list[str]

    def parts(self) -> Iterator[CharacterModel]:
        for file in self.files:
            for batch in read_shared_batches(file):
                yield CharacterModel(*(column.to_numpy() for column in batch.columns))


def train_character_model(docs: DataFrame) -> StoredCharacterModel:
    """Train a character model on all n-grams in the ``text`` column."""
    key_exprs = ", ".join(
        f"ngram & {mask}L | {tag}L" for mask, tag in _NGRAM_MASKS_AND_TAGS
    )
    context_window = f"OVER (PARTITION BY shiftright(key, {_SYMBOL_BITS}))"
    model_df = (
        docs.select(sanitize_utf8("text").alias("text"))
        .mapInArrow(partial(_count_ngrams, build_script_table()), "ngram long, n long")
        .groupBy("ngram")
        .sum("n")
        .selectExpr(f"explode(array({key_exprs})) AS key", "`sum(n)` AS n")
        .groupBy("key")
        .sum("n")
        .toDF("key", "n")
        .selectExpr(
            "*",
            f"sum(n + 1) {context_window} AS total",
            f"count(*) {context_window} AS kinds",
        )
        .selectExpr(
            "key", "ln(total / n) AS cost", "ln(total / kinds) AS back_off_cost"
        )
    )
    return StoredCharacterModel(share(model_df))


def deobfuscate(
    text: Column | str, model: CharacterModel | StoredCharacterModel
) -> Column:
    """Return the most likely plain form of the whole ``text``, lowercased and single-spaced.

    Null becomes an empty string. Tokens without letters, such as numbers, are left unchanged.
    """
    return map_texts(text, Decoder(model).restore_all, "string")


class _Arc(NamedTuple):
    """A lattice arc. An empty output drops a repeat of ``symbol``, or a separator if it is None."""

    output: str
    symbol: int | None
    cost: float


class _TrellisStep(NamedTuple):
    """The transitions for one character of each segment, sorted by target state."""

    place: np.ndarray
    arc: np.ndarray
    ngram: np.ndarray
    source: np.ndarray
    target: np.ndarray


class _Trellis:
    """Array representation of a text's token lattices and their Viterbi states.

    A state is a language model context. All paths converge after a word boundary or a full context
    of unambiguous characters, so the segments between those points are decoded in lockstep.
    """

    def __init__(self, text: str):
        class_ids, arcs_by_class = _classify_chars(text)
        arcs = [arc for class_arcs in arcs_by_class for arc in class_arcs]
        self.outputs = np.array(
            [ord(arc.output) if arc.output else _NO_SYMBOL for arc in arcs]
        )
        self.symbols = np.array(
            [_NO_SYMBOL if arc.symbol is None else arc.symbol for arc in arcs]
        )
        self.edit_costs = np.array([arc.cost for arc in arcs])
        offsets = lengths_to_offsets([len(class_arcs) for class_arcs in arcs_by_class])
        self.first_arc = offsets[class_ids]
        self.end_arc = offsets[class_ids + 1]

        self.literal = self.symbols[self.first_arc]
        positions = np.arange(len(class_ids))
        is_letter = self.literal != _WORD_BOUNDARY
        is_boundary = self.end_arc - self.first_arc == 1
        is_special = ~is_letter & ~is_boundary
        is_ambiguous = is_special | is_letter & (
            np.roll(is_special, 1) | (self.literal == np.roll(self.literal, 1))
        )
        last_ambiguous, last_boundary = (
            np.maximum.accumulate(positions * mask)
            for mask in (is_ambiguous, is_boundary)
        )
        self.undecided = (last_ambiguous > last_boundary) & (
            positions - last_ambiguous < _NGRAM_ORDER - 1
        )

    def steps(self) -> Iterator[_TrellisStep]:
        pos = np.flatnonzero(self.undecided & ~np.roll(self.undecided, 1))
        context = np.full(len(pos), _WORD_BOUNDARY)
        for lag in range(_NGRAM_ORDER - 1, 0, -1):
            context = _advance_context(context, self.literal[np.maximum(pos - lag, 0)])
        while len(pos):
            source, arc = expand_ranges(self.first_arc[pos], self.end_arc[pos])
            pos = pos[source]
            context = context[source]
            symbol = self.symbols[arc]
            has_output = self.outputs[arc] != _NO_SYMBOL
            ngram = np.where(
                has_output, context << _SYMBOL_BITS | symbol, _WORD_BOUNDARY
            )
            next_context = np.where(
                has_output, _advance_context(context, symbol), context
            )
            valid_idx = np.flatnonzero(
                has_output
                | (symbol == _NO_SYMBOL)
                | (symbol == next_context & _SYMBOL_MASK)
            )
            valid_idx = valid_idx[np.lexsort((next_context[valid_idx], pos[valid_idx]))]
            pos = pos[valid_idx]
            next_context = next_context[valid_idx]
            is_new_state = np.append(
                True, (pos[1:] != pos[:-1]) | (next_context[1:] != next_context[:-1])
            )
            yield _TrellisStep(
                pos,
                arc[valid_idx],
                ngram[valid_idx],
                source[valid_idx],
                is_new_state.cumsum() - 1,
            )
            is_active = is_new_state & self.undecided[pos]
            pos = pos[is_active] + 1
            context = next_context[is_active]


class Decoder:
    """Deobfuscates texts within one task, decoding the distinct tokens of a batch together."""

    def __init__(self, model: CharacterModel | StoredCharacterModel):
        self._model = model

    def restore_all(self, texts: pa.Array) -> pa.Array:
        rows, token_ids, restored = self.restore_tokens(texts)
        return pc.binary_join(
            to_list_array(restored.take(token_ids), rows, len(texts)), " "
        )

    def restore_tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize and deobfuscate ``texts``. Only ambiguous tokens are decoded outside Arrow."""
        has_spaced_letters = pc.match_substring_regex(texts, _SPACED_LETTERS_PREFILTER)
        joined = _transform_masked(
            texts.cast(pa.string()),
            has_spaced_letters,
            partial(map, _join_spaced_letters),
        )
        # Trim first: Arrow sometimes treats trailing whitespace in the last text as a token.
        rows, token_ids, vocabulary = Tokens.of(
            pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(joined))
        )
        vocabulary = pc.utf8_lower(vocabulary)
        stripped = pc.utf8_trim(vocabulary, _OUTER_PUNCTUATION)
        is_ambiguous = pc.or_(
            pc.match_substring_regex(stripped, _SPECIAL_CHAR_PATTERN.pattern),
            _has_repeated_char(stripped),
        )
        return Tokens(
            rows, token_ids, _transform_masked(vocabulary, is_ambiguous, self._decode)
        )

    def cost(self, context: int, symbol: int) -> float:
        """Return the model cost of ``symbol`` given the word's packed preceding symbols."""
        return self._costs(np.array([context << _SYMBOL_BITS | symbol])).item()

    def best_reading(self, tokens: str) -> str:
        """Return the Viterbi decoding of each of the space-separated ``tokens``."""
        trellis = _Trellis(tokens)
        path_costs = np.zeros(len(tokens))
        backpointers = []
        for step, model_costs in self._priced(trellis.steps()):
            candidate_costs = path_costs[step.source] + (
                trellis.edit_costs[step.arc] + model_costs
            )
            best = np.lexsort((candidate_costs, step.target))[
                lengths_to_offsets(np.bincount(step.target))[:-1]
            ]
            backpointers.append(
                np.array(
                    [step.place[best], step.arc[best], step.source[best]], np.int32
                )
            )
            path_costs = candidate_costs[best][trellis.undecided[step.place[best]]]

        best_arcs = trellis.first_arc.copy()
        prev_states = np.empty(0, np.int32)
        for pos, arc, source in reversed(backpointers):
            is_active = trellis.undecided[pos]
            states = np.append(
                np.flatnonzero(is_active)[prev_states], np.flatnonzero(~is_active)
            )
            best_arcs[pos[states]], prev_states = arc[states], source[states]
        outputs = trellis.outputs[best_arcs[1:-1]]
        return (
            outputs[outputs != _NO_SYMBOL].astype("<u4").tobytes().decode("utf-32-le")
        )

    def _decode(self, tokens: list[str]) -> Iterator[str]:
        words = [
            token.strip(_OUTER_PUNCTUATION) if _LETTER_PATTERN.search(token) else ""
            for token in tokens
        ]
        decoded_words = self.best_reading(" ".join(words)).split(" ")
        for token, word, decoded in zip(tokens, words, decoded_words):
            yield token.replace(word, decoded, 1).replace(_INTRAWORD_SPACE, " ")

    def _priced(
        self, steps: Iterator[_TrellisStep]
    ) -> Iterator[tuple[_TrellisStep, np.ndarray]]:
        """Yield each step with its transitions' model costs, batching lookups across steps."""
        for first_step in steps:
            batch, num_transitions = [first_step], len(first_step.arc)
            while num_transitions < _TRANSITION_BATCH_SIZE and (
                next_step := next(steps, None)
            ):
                batch.append(next_step)
                num_transitions += len(next_step.arc)
            costs = self._costs(np.concatenate([step.ngram for step in batch]))
            yield from zip(
                batch, np.split(costs, np.cumsum([len(step.arc) for step in batch]))
            )

    def _costs(self, ngrams: np.ndarray) -> np.ndarray:
        ngrams, ngram_inverse = np.unique(ngrams, return_inverse=True)
        keys = np.concatenate(
            [ngrams & mask | tag for mask, tag in _NGRAM_MASKS_AND_TAGS]
        )
        keys, key_inverse = np.unique(keys, return_inverse=True)
        key_costs, back_off_costs = self._look_up(keys)
        costs = np.full(len(ngrams), _UNSEEN_LETTER_COST)
        for key_idx in reversed(np.split(key_inverse, _NGRAM_ORDER)):
            costs = np.where(
                np.isnan(key_costs[key_idx]),
                back_off_costs[key_idx] + costs,
                key_costs[key_idx],
            )
        return np.where(ngrams == _WORD_BOUNDARY, 0.0, costs)[ngram_inverse]

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs (NaN if unseen) and backoff costs of sorted, distinct ``keys``."""
        contexts, context_inverse = np.unique(keys >> _SYMBOL_BITS, return_inverse=True)
        costs = np.full(len(keys), np.nan)
        back_off_costs = np.zeros(len(contexts))
        for part in self._model.parts():
            _fill(costs, keys, part.keys, part.costs)
            _fill(
                back_off_costs, contexts, part.keys >> _SYMBOL_BITS, part.back_off_costs
            )
        return costs, back_off_costs[context_inverse]


def build_lattice(token: str) -> Iterator[list[_Arc]]:
    """Return the candidate arcs for each character of ``token``."""
    class_ids, arcs_by_class = _classify_chars(token)
    return (arcs_by_class[class_id] for class_id in class_ids[1:-1])


def _classify_chars(text: str) -> tuple[np.ndarray, list[list[_Arc]]]:
    """Return per-character class IDs and per-class arcs for ``text`` with a space on each side."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.int64)
    run_starts = np.flatnonzero(np.diff(codes, prepend=_NO_SYMBOL))
    run_codes = codes[run_starts]
    run_lengths = np.diff(run_starts, append=len(codes))
    inside = (np.roll(run_codes, 1) != ord(" ")) & (np.roll(run_codes, -1) != ord(" "))
    classes = pa.array(
        run_codes << 2 | inside << 1 | (run_lengths > 2)
    ).dictionary_encode()
    arcs_by_class = [
        _candidate_arcs(
            chr(class_key >> 2),
            inside=bool(class_key & 2),
            stretched=bool(class_key & 1),
        )
        for class_key in classes.dictionary.to_pylist()
    ]
    return np.repeat(classes.indices.to_numpy(), run_lengths), arcs_by_class


def _candidate_arcs(char: str, inside: bool, stretched: bool) -> list[_Arc]:
    """Return the candidate arcs for one character, with the literal arc first."""
    repeat_cost = _ELONGATION_COST if stretched else _DOUBLING_COST
    arcs = []
    letters = char if char.isalpha() else ""
    letter_cost = 0.0
    if char in HOMOGLYPHS:
        arcs.append(
            _Arc(
                char,
                _WORD_BOUNDARY,
                _SPECIAL_CHAR_INSIDE_COST if inside else _SPECIAL_CHAR_EDGE_COST,
            )
        )
        letters = HOMOGLYPHS[char]
        letter_cost = _HOMOGLYPH_COST
    elif not letters:
        arcs.append(_Arc(char, _WORD_BOUNDARY, 0.0))
    if char in _SEPARATORS:
        arcs.append(_Arc("", None, _SEPARATOR_COST))
    for letter in letters:
        arcs.append(_Arc(letter, _encode_char(letter), letter_cost))
        arcs.append(_Arc("", _encode_char(letter), letter_cost + repeat_cost))
    return arcs


def _fill(
    out: np.ndarray, lookup_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> None:
    """Write to ``out`` the values whose keys appear in ``lookup_keys``, which must be sorted."""
    positions = np.searchsorted(lookup_keys[:-1], keys)
    is_match = lookup_keys[positions] == keys
    out[positions[is_match]] = values[is_match]


def _transform_masked(
    strings: pa.Array, mask: pa.Array, transform: Callable[[list[str]], Iterator[str]]
) -> pa.Array:
    replacements = list(transform(strings.filter(mask).to_pylist()))
    return pc.replace_with_mask(strings, mask, pa.array(replacements, pa.string()))


def _join_spaced_letters(text: str) -> str:
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: " " + match[1].replace(" ", _INTRAWORD_SPACE), " " + text
    )


def _has_repeated_char(tokens: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that contain the same character twice in a row."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[
        0
    ].as_py()
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    token_ids = np.cumsum(codes == ord(" "))[1:][codes[1:] == codes[:-1]]
    return np.bincount(token_ids, minlength=len(tokens)) > 0


def _encode_char(char: str) -> int:
    return ord(char) % _SYMBOL_MASK + 1 if char.isalpha() else _WORD_BOUNDARY


def _advance_context(context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    next_context = (context << _SYMBOL_BITS | symbol) & _CONTEXT_MASK
    return np.where(symbol == _WORD_BOUNDARY, _WORD_BOUNDARY, next_context)


def _count_ngrams(
    script_of: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams, left-padded with word boundaries."""
    for batch in batches:
        counts = pa.schema({"ngram": pa.int64(), "n": pa.int64()}).empty_table()
        for rows in chunk_by_length(batch["text"], _COUNT_CHUNK_BYTES):
            words = split_words(batch["text"].take(rows), script_of)
            codes, word_ids, _ = words.vocabulary
            symbols = np.where(codes > 0, codes % _SYMBOL_MASK + 1, _WORD_BOUNDARY)
            ngrams = symbols.copy()
            for lag in range(1, _NGRAM_ORDER):
                prev_symbols = symbols[:-lag] * (word_ids[:-lag] == word_ids[lag:])
                ngrams[lag:] |= prev_symbols << _SYMBOL_BITS * lag
            is_valid = ngrams != _WORD_BOUNDARY
            chunk_counts = pa.table(
                {"ngram": ngrams[is_valid], "n": words.frequencies[word_ids[is_valid]]}
            )
            counts = _merge_counts(pa.concat_tables([counts, chunk_counts]))
        yield from counts.to_batches()


def _merge_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("ngram", use_threads=False).aggregate([("n", "sum")])
    return sums.rename_columns({"n_sum": "n"})
