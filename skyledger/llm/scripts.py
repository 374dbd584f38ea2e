"""Map Unicode code points to scripts and tokenize texts into single-script words."""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import (
    dictionary_encode_runs,
    lengths_to_offsets,
    expand_ranges,
)

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("None", "Other", *SCRIPT_RANGES)
# Blocks whose combining marks, such as accents and vowel signs, count as word characters.
_MARK_BLOCKS = range(0x0300, 0x1800)


def build_script_table() -> np.ndarray:
    """Map each code point to its index in ``SCRIPTS``, or to zero if it is not a letter or mark."""
    table = np.ones(sys.maxunicode + 1, np.uint8)
    for script, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            table[first : last + 1] = SCRIPTS.index(script)
    is_word_char = _is_letter(np.arange(len(table), dtype=np.uint32))
    is_word_char[
        [code for code in _MARK_BLOCKS if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    return table * is_word_char


class Vocabulary(NamedTuple):
    """Distinct words. ``codes`` holds each one's lowercase code points, zero-padded on both sides."""

    codes: np.ndarray
    entry_of_code: np.ndarray
    scripts: np.ndarray


class Words(NamedTuple):
    """Words in reading order, each with its text's row, code point offsets and vocabulary index."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    entry: np.ndarray
    vocabulary: Vocabulary

    @property
    def frequencies(self) -> np.ndarray:
        return np.bincount(self.entry, minlength=len(self.vocabulary.scripts))


def split_words(texts: pa.Array, script_table: np.ndarray) -> Words:
    """Split texts into single-script runs of letters and marks that contain at least one letter.

    ``script_table`` is the lookup table returned by ``build_script_table``.
    """
    strings = texts.to_pylist()
    codes = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    script_ids = script_table.take(codes)
    boundaries = np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1
    word_runs = np.flatnonzero(script_ids[boundaries])
    start, end = boundaries[word_runs], boundaries[word_runs + 1]
    vocab_ids, unique_words = dictionary_encode_runs(codes[script_ids > 0], end - start)

    representatives = np.empty(len(unique_words), np.int64)
    representatives[vocab_ids] = np.arange(len(vocab_ids))
    code_vocab_ids, code_indices = expand_ranges(
        start[representatives] - 1, end[representatives] + 1
    )
    vocab_offsets = lengths_to_offsets(
        end[representatives] - start[representatives] + 2
    )
    vocab_codes = codes[code_indices]
    vocab_codes[vocab_offsets[:-1]] = vocab_codes[vocab_offsets[1:] - 1] = 0
    vocabulary = Vocabulary(
        _to_lowercase(vocab_codes), code_vocab_ids, script_ids[start[representatives]]
    )

    letter_counts = np.bincount(
        code_vocab_ids[_is_letter(vocab_codes)], minlength=len(unique_words)
    )
    if not letter_counts.all():
        start, end, vocab_ids = (
            column[letter_counts[vocab_ids] > 0] for column in (start, end, vocab_ids)
        )
    text_offsets = lengths_to_offsets([len(text) + 1 for text in strings]) + 1
    row = np.repeat(
        np.arange(len(strings)), np.diff(np.searchsorted(start, text_offsets))
    )
    return Words(
        row, start - text_offsets[row], end - text_offsets[row], vocab_ids, vocabulary
    )


def _is_letter(codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(codes.view("<U1"))


def _to_lowercase(codes: np.ndarray) -> np.ndarray:
    table = np.bincount(codes)
    unique_codes = np.flatnonzero(table)
    table[unique_codes] = [ord(chr(code).lower()[0]) for code in unique_codes]
    return table[codes]
