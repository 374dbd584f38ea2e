"""Detect benchmark text in a training corpus with suffix arrays and remove contaminated documents.

Each task groups its documents into shards, builds a word-level suffix array per shard and searches
it for every suffix of every benchmark item. The corpus is not shuffled. Spark writes the benchmark
to the shared folder in size-bounded blocks, which tasks load and match one at a time.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null and
empty texts have no words and match nothing. Texts are never split: one that exceeds the shard size
gets a larger shard. Duplicate documents each produce a row. Items are identified by their id cast
to string (null becomes the empty string), and items that share an id count as one.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    expr,
    greatest,
    size,
    sort_array,
    struct,
)

from skyledger.llm.batches import (
    dictionary_encode_runs,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    chunk_by_length,
    to_struct_array,
    sanitize_utf8,
)
from skyledger.llm.columns import with_temp_column
from skyledger.llm.suffix_array import END, NO_SYMBOL, SuffixArray
from skyledger.sources.scratch import read_shared_batches, share

WINDOW_WORDS = 13
MIN_PERCENT_HIT = 5
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20

_WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_SEARCH_RESULT_SCHEMA = (
    "n_words long, "
    "matches array<struct<doc_start: long, length: long, item_id: string, item_start: long>>"
)


class _Words(NamedTuple):
    """Texts encoded as a single sequence of word ids, with each text terminated by ``END``."""

    symbols: np.ndarray
    text_starts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        raw = texts.cast(pa.large_binary()).to_pylist()
        joined = b"\0".join([b"", *raw, b""]).translate(_WORD_BYTE_TABLE)
        is_word_byte = np.frombuffer(joined, np.uint8) != 0
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        word_bytes = np.frombuffer(joined.translate(None, b"\0"), np.uint8)
        word_ids, vocabulary = dictionary_encode_runs(
            word_bytes, bounds[1::2] - bounds[::2]
        )
        word_offsets = np.searchsorted(
            bounds[::2], lengths_to_offsets([len(text) + 1 for text in raw])
        )
        symbols = np.insert(word_ids + 1, word_offsets[1:], END)
        return cls(symbols, word_offsets + np.arange(len(raw) + 1), vocabulary)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.text_starts) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.text_starts, positions, side="right") - 1
        return text_indices, positions - self.text_starts[text_indices]


class _BenchmarkBlock(NamedTuple):
    """A block of tokenised benchmark items and their ids."""

    item_ids: pa.Array
    words: _Words

    def against(self, shard: _Words) -> tuple[SuffixArray, np.ndarray]:
        """Build the shard's suffix array and re-encode the items with the shard's word ids."""
        vocab_indices = pc.index_in(self.words.vocabulary, value_set=shard.vocabulary)
        symbol_map = np.append(
            NO_SYMBOL, pc.add(vocab_indices, 1).fill_null(NO_SYMBOL).to_numpy()
        )
        max_item_words = int(self.words.counts.max(initial=0))
        return (
            SuffixArray(shard.symbols, max_item_words),
            symbol_map[self.words.symbols],
        )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent_hit: float = MIN_PERCENT_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report the overlap between each document (doc_id, text) and the benchmark (item_id, text).

    ``matches`` lists every maximal exact match of at least ``window_words`` words, or of an entire
    shorter item, with its word offsets in the document and the item. ``n_hit`` counts how many of
    the ``n_words`` words are covered by a match, and ``item_ids`` holds the sorted ids of the
    matched items. A document is ``contaminated`` if it has a match and its matches cover at least
    ``min_percent_hit`` percent of its words.
    """
    results_df, result_col = _with_matches(
        docs_df.select("doc_id", "text"), benchmark_df, window_words, block_bytes
    )
    result = col(result_col)
    return results_df.select(
        "doc_id",
        result["n_words"].alias("n_words"),
        _count_matched_words(result).alias("n_hit"),
        _is_contaminated(result, min_percent_hit).alias("contaminated"),
        sort_array(array_distinct(result["matches"]["item_id"])).alias("item_ids"),
        sort_array(result["matches"]).alias("matches"),
    )


def remove_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent_hit: float = MIN_PERCENT_HIT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Filter out the documents that ``find_contamination`` flags, preserving all columns."""
    results_df, result_col = _with_matches(
        docs_df, benchmark_df, window_words, block_bytes
    )
    return results_df.filter(~_is_contaminated(col(result_col), min_percent_hit)).drop(
        result_col
    )


def longest_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest match across all shards for each benchmark suffix (item_id, item_start).

    Returns the match ``length`` in words and its location (doc_id, doc_start). Ties go to the
    lowest id, then the lowest offset. Suffixes whose first word is not in the corpus are omitted.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    schema = "item_id string, item_start long, length long, doc_id long, doc_start long"
    return (
        texts_df.mapInArrow(
            partial(
                _longest_matches_by_shard, _write_blocks(benchmark_df, block_bytes)
            ),
            schema,
        )
        .groupBy("item_id", "item_start")
        .agg(expr("min(struct(-length AS negated, doc_id, doc_start)) AS best"))
        .selectExpr(
            "item_id",
            "item_start",
            "-best.negated AS length",
            "best.doc_id",
            "best.doc_start",
        )
    )


def _write_blocks(benchmark_df: DataFrame, block_bytes: int) -> list[str]:
    """Deduplicate the items and write them to shared files of at most about ``block_bytes``."""
    items_df = benchmark_df.select(
        sanitize_utf8(col("item_id").cast("string")).alias("item_id"),
        sanitize_utf8("text").alias("text"),
    )
    total_bytes = items_df.selectExpr(
        "sum(octet_length(item_id) + octet_length(text) + 1)"
    ).first()[0]
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    return share(items_df.distinct().repartition(num_blocks))


def _read_blocks(files: list[str]) -> Iterator[_BenchmarkBlock]:
    for file in files:
        for items in read_shared_batches(file):
            yield _BenchmarkBlock(items["item_id"], _Words.of(items["text"]))


def _with_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a column of type ``_SEARCH_RESULT_SCHEMA``. Return the DataFrame and column name."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    search = partial(
        _search_blocks, _write_blocks(benchmark_df, block_bytes), window_words
    )
    return with_temp_column(
        docs_df, map_texts("text", search, _SEARCH_RESULT_SCHEMA, SHARD_BYTES)
    )


def _search_blocks(files: list[str], window_words: int, texts: pa.Array) -> pa.Array:
    results = [
        _search_shard(block, window_words, texts) for block in _read_blocks(files)
    ]
    if not results:
        empty = pa.array([], pa.string())
        return _search_shard(
            _BenchmarkBlock(empty, _Words.of(empty)), window_words, texts
        )
    matches_by_block = [result.field("matches") for result in results]
    rows = np.concatenate(
        [pc.list_parent_indices(match_lists) for match_lists in matches_by_block]
    )
    order = np.argsort(rows, kind="stable")
    matches = pa.concat_arrays(matches_by_block).flatten().take(order)
    n_words = results[0].field("n_words")
    return to_struct_array(
        n_words=n_words, matches=to_list_array(matches, rows[order], len(texts))
    )


def _search_shard(
    block: _BenchmarkBlock, window_words: int, texts: pa.Array
) -> pa.Array:
    shard = _Words.of(texts)
    suffix_array, pattern = block.against(shard)
    item_lengths = block.words.counts
    min_length = np.repeat(np.minimum(item_lengths, window_words), item_lengths + 1)
    raw_matches = suffix_array.maximal_matches(pattern, min_length)
    order = np.argsort(raw_matches.in_shard)
    rows, doc_start = shard.locate(raw_matches.in_shard[order])
    item_indices, item_start = block.words.locate(raw_matches.in_pattern[order])
    matches = to_struct_array(
        doc_start=doc_start,
        length=raw_matches.length[order],
        item_id=block.item_ids.take(item_indices),
        item_start=item_start,
    )
    return to_struct_array(
        n_words=shard.counts, matches=to_list_array(matches, rows, len(texts))
    )


def _longest_matches_by_shard(
    files: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_rows in chunk_by_length(batch["text"], SHARD_BYTES):
            docs = batch.take(shard_rows).sort_by("doc_id", null_placement="at_start")
            shard = _Words.of(docs["text"])
            for block in _read_blocks(files):
                suffix_array, pattern = block.against(shard)
                matches = suffix_array.longest_matches(pattern)
                rows, doc_start = shard.locate(matches.in_shard)
                item_indices, item_start = block.words.locate(matches.in_pattern)
                yield pa.record_batch(
                    {
                        "item_id": block.item_ids.take(item_indices),
                        "item_start": item_start,
                        "length": matches.length,
                        "doc_id": docs["doc_id"].take(rows),
                        "doc_start": doc_start,
                    }
                )


def _count_matched_words(result: Column) -> Column:
    """Count the words covered by at least one match, without double-counting overlaps."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["doc_start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["doc_start"])
        return struct(word_count.alias("words"), end.alias("end"))

    initial = expr("struct(0L AS words, 0L AS end)")
    return aggregate(sort_array(result["matches"]), initial, merge_interval)["words"]


def _is_contaminated(result: Column, min_percent_hit: float) -> Column:
    meets_threshold = (
        100 * _count_matched_words(result) >= min_percent_hit * result["n_words"]
    )
    return (size(result["matches"]) > 0) & meets_threshold
