"""Group and remove near-duplicate documents by their 64-bit SimHash.

Text is split on ASCII whitespace, with A-Z lower-cased. Every shingle, including repeats, is
hashed with XXH64, and a fingerprint bit is set if it is set in more than half of the hashes.
Fingerprints are computed in a single pass over the texts and deduplicated before comparison.

A text shorter than the shingle size is treated as one shingle. Null and empty texts have
fingerprint zero and are grouped like any other. Long texts are hashed in chunks, not truncated.
Rows with a null id are grouped too, but represent a group only if all of its ids are null.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.llm.batches import map_texts
from skyledger.llm.columns import unique_column_name
from skyledger.llm.pigeonring import FINGERPRINT_BITS, find_hamming_edges
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_TEXT_CHUNK = re.compile(rb"(?s).{1,262144}\S*")
# Identifies a document by id and text hash, and sorts by id with nulls last.
_DOC_KEY_SQL = "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the 64-bit SimHash of ``text`` as a long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(text, partial(_fingerprint_batch, shingle_words), "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each (doc_id, text) row, including duplicates.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest id in the row's connected component.
    """
    return _with_group_representatives(docs, shingle_words, max_distance).selectExpr(
        "identity.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    duplicate_keys, metrics = materialize_with_metrics(
        _with_group_representatives(docs, shingle_words, max_distance)
        .groupBy("identity", expr("identity = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        repeated_leaders="count_if(leads)",
    )
    key_col = unique_column_name(docs, "identity")
    join_condition = expr(_DOC_KEY_SQL) == col(key_col)
    unique_docs = docs.join(
        duplicate_keys.select("identity").toDF(key_col), join_condition, "left_anti"
    )
    if not metrics["repeated_leaders"]:
        return unique_docs
    tied_docs = docs.join(
        duplicate_keys.filter("leads").select("identity").toDF(key_col), join_condition
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_col]).drop(key_col))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key and fingerprint, with the key of its group's representative."""
    fingerprints = materialize(
        docs.select(
            expr(_DOC_KEY_SQL), compute_fingerprint("text", shingle_words)
        ).toDF("identity", "fingerprint")
    )
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("identity").alias("first"))
    )
    components = connected_components(find_hamming_edges(vertices, max_distance))
    members = materialize(
        vertices.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_reps = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_reps = lookup(
        members.drop("first"), component_reps, ["component"], spread_by="fingerprint"
    )
    representatives = vertices.join(member_reps, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return lookup(fingerprints, representatives, ["fingerprint"], spread_by="identity")


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        bit_counts, num_hashes = 0, 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint32)
            )
            num_hashes += len(hashes)
        bits[row] = bit_counts > num_hashes // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of ``text``, as one iterator per chunk."""
    words, has_full_shingle = [], False
    for chunk in _TEXT_CHUNK.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
