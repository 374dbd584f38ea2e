"""Apply vectorised functions to a text column in size-bounded chunks."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_BYTES = 2 << 20


class Tokens(NamedTuple):
    """Dictionary-encoded tokens in text order, each with its row and ``vocabulary`` index."""

    row: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, split_texts: pa.ListArray) -> "Tokens":
        """Build from one list of strings per text, dropping empty strings."""
        parts = split_texts.flatten()
        rows = pc.list_parent_indices(split_texts)
        is_token = pc.not_equal(parts, "")
        encoded = parts.filter(is_token).dictionary_encode()
        return cls(
            rows.filter(is_token).to_numpy(),
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )


def sanitize_utf8(text: Column | str) -> Column:
    """Convert ``text`` to valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_by_length(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> list[np.ndarray]:
    """Group row indices by similar text length, in chunks of up to ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    chunk_ids = np.cumsum(sizes[order]) // chunk_bytes
    return np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of whole, non-null texts. Only the text column leaves the JVM."""

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_length(texts, chunk_bytes)
        results = pa.concat_arrays(
            [func(texts.take(row_indices)) for row_indices in chunks]
        )
        return results.take(np.argsort(np.concatenate(chunks)))

    return apply_in_chunks(sanitize_utf8(text))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[low, high)`` into parallel arrays of (range index, value)."""
    lengths = high - low
    range_ids = np.repeat(np.arange(len(low)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (low - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def dictionary_encode_runs(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split ``values`` into runs of ``lengths`` and encode them as (indices, binary dictionary)."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), buffers
    ).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must already be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
