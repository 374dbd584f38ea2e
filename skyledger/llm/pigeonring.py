"""Link 64-bit fingerprints within a small Hamming distance, using the pigeonring principle.

Based on Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search" (VLDB
2018). Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``k`` bits, there is a starting segment from which every chain of ``l`` consecutive segments
contains at most ``l * k / m`` differing bits.

Shuffle keys come from the longest chain prefix that allows one differing bit. For ``k = 3`` each
key covers 32 bits, versus 16 with the pigeonhole principle, so random collisions stay rare among
billions of fingerprints. The rest of the chain prunes each bucket's candidate pairs before the full
distance check.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
BUCKET_SIZE = 1024
_SAMPLES_PER_FULL_BUCKET = 32


class Ring:
    """Segment masks and chain thresholds for a Hamming distance of at most ``max_distance``."""

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}"
            )
        self.max_distance = max_distance
        self.size = 2 * (max_distance + 1)

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.size

    def chain(self, start: int, length: int) -> int:
        """Return a signed bitmask covering ``length`` segments beginning at segment ``start``."""
        segments = [(start + offset) % self.size for offset in range(length)]
        mask = sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit * self.size // FINGERPRINT_BITS in segments
        )
        return mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)

    def longest_chain(self, max_diff_bits: int) -> int:
        return max(n for n in range(self.size + 1) if self.budget(n) <= max_diff_bits)

    def key_masks(self, start: int) -> list[int]:
        """Return key masks; a pair with a viable chain from ``start`` matches on at least one."""
        exact_length = self.longest_chain(0)
        prefix_length = self.longest_chain(1)
        excluded_segments = [
            self.chain(start + offset, 1)
            for offset in range(exact_length, prefix_length)
        ] or [0]
        return [
            self.chain(start, prefix_length) & ~segment for segment in excluded_segments
        ]

    def later_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, threshold) for chain lengths between the prefix and full ring."""
        lengths = range(self.longest_chain(1) + 1, self.size)
        return [
            (
                np.array([self.chain(start, n) for start in range(self.size)]),
                self.budget(n),
            )
            for n in lengths
            if self.budget(n) < self.budget(n + 1)
        ]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of pairs within ``max_distance`` bits.

    ``fingerprints`` must have a ``fingerprint`` column of distinct longs and is read several times.
    Tasks return a spanning forest of their matches, so a dense cluster never emits all its pairs.
    Buckets much larger than ``bucket_size`` are split without losing any matches.
    """
    ring = Ring(max_distance)
    key_exprs = [
        f"struct({start} AS start, {mask}L AS mask)"
        for start in range(ring.size)
        for mask in ring.key_masks(start)
    ]
    entries = fingerprints.selectExpr(
        f"inline(array({', '.join(key_exprs)}))", "fingerprint"
    )
    bucket_keys = [expr("fingerprint & mask"), "mask", "start"]
    return (
        _split_oversized_buckets(entries, max_distance, bucket_size)
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys)
        .mapInArrow(partial(_find_bucket_edges, ring), "a long, b long")
    )


def _split_oversized_buckets(
    entries: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Refine the masks of oversized buckets until no oversized bucket remains.

    The bits that vary within a bucket are split round-robin into ``max_distance + 1`` groups, so a
    matching pair agrees on at least one. Bucket sizes are estimated from a sample, which affects
    only load balancing across tasks.
    """
    sample_stride = max(1, bucket_size // _SAMPLES_PER_FULL_BUCKET)
    num_splits = max_distance + 1
    varying_bits_sql = (
        f"filter(sequence(0, {FINGERPRINT_BITS - 1}), bit -> bit_get(varying, bit) = 1)"
    )
    refined_masks_sql = f"""transform(sequence(0, {num_splits - 1}), part -> aggregate(
        filter({varying_bits_sql}, (bit, place) -> place % {num_splits} = part),
        mask, (grown, bit) -> grown | shiftleft(1L, bit)))"""
    bucket_keys = ["start", "mask", "key"]
    finalized_dfs = []
    while True:
        keyed_entries = entries.withColumn("key", expr("fingerprint & mask"))
        oversized_buckets, metrics = materialize_with_metrics(
            keyed_entries.filter(f"pmod(xxhash64(fingerprint), {sample_stride}) = 0")
            .groupBy(*bucket_keys)
            .agg(
                expr(f"count(*) * {sample_stride} AS members"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .filter(f"members > {bucket_size} AND bit_count(varying) >= {num_splits}")
            .selectExpr(*bucket_keys, f"{refined_masks_sql} AS finer"),
            buckets="count(*)",
        )
        if not metrics["buckets"]:
            return reduce(DataFrame.union, finalized_dfs, entries)
        joined = lookup(
            keyed_entries,
            oversized_buckets,
            bucket_keys,
            spread_by="fingerprint",
            how="left",
        )
        finalized_dfs.append(joined.filter("finer IS NULL").select(entries.columns))
        split_entries = joined.selectExpr(
            "start", "explode(finer) AS mask", "fingerprint"
        )
        entries = materialize(split_entries.distinct())


def _find_bucket_edges(
    ring: Ring, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges within each bucket of sorted entries, buffering buckets that span batches."""
    checks = ring.later_checks()
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = [batch[name].to_numpy() for name in ("start", "mask", "fingerprint")]
        entries = np.hstack([buffered, np.stack(columns)])
        bucket_ids = _assign_bucket_ids(entries)
        complete, buffered = np.hsplit(
            entries, [np.searchsorted(bucket_ids, bucket_ids[-1])]
        )
        yield _find_spanning_edges(complete, checks, ring.max_distance)
    yield _find_spanning_edges(buffered, checks, ring.max_distance)


def _assign_bucket_ids(entries: np.ndarray) -> np.ndarray:
    start, mask, fingerprint = entries
    keys = np.stack([start, mask, fingerprint & mask])
    return np.cumsum((keys != np.roll(keys, 1, axis=1)).any(axis=0))


def _find_spanning_edges(
    entries: np.ndarray, checks: list[tuple[np.ndarray, int]], max_distance: int
) -> pa.RecordBatch:
    start, _, fingerprint = entries
    bucket_ids = np.append(_assign_bucket_ids(entries), -1)
    nodes, node_indices = np.unique(fingerprint, return_inverse=True)
    roots = np.arange(len(nodes))
    candidates = np.arange(len(fingerprint))
    offset = 1
    while len(
        candidates := candidates[
            bucket_ids[candidates + offset] == bucket_ids[candidates]
        ]
    ):
        left = candidates
        diff_bits = fingerprint[candidates] ^ fingerprint[candidates + offset]
        for chain_masks, threshold in checks:
            is_viable = _count_bits(diff_bits & chain_masks[start[left]]) <= threshold
            left = left[is_viable]
            diff_bits = diff_bits[is_viable]
        left = left[_count_bits(diff_bits) <= max_distance]
        roots = _union_sets(roots, node_indices[left], node_indices[left + offset])
        offset += 1
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _count_bits(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each (a, b) pair in a fully path-compressed union-find forest."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
