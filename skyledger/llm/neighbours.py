"""Approximate nearest neighbour search by Euclidean distance, using one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors do
not cause skew. The index is a regular table with one row of flat arrays per shard. Every block of
queries searches every shard, and the per-shard results are merged for each query.

Rows with a null id are ignored, as are vectors that are null, empty, all zero, or contain a null or
non-finite component. Only vectors of the same dimension are compared. Identical vectors share one
node and can all be returned; duplicate rows count once. Distance ties are broken by the smaller id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number, size

from skyledger.llm.batches import lengths_to_offsets, expand_ranges
from skyledger.llm.hnsw import NO_NODE, Graph, sample_levels
from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize

SEARCH_BEAM = 128
QUERIES_PER_BLOCK = 8192

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
    AND exists(embedding, x -> x <> 0)"""
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """HNSW index settings. Larger shards take longer to build but make searches cheaper."""

    shard_rows: int = 8192
    degree: int = 16
    build_beam: int = 64
    seed: int = 0


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Build an index over (vec_id, embedding) rows. Materialize the result before searching it.

    Each shard's row contains the node ``vectors``, their ``ids``, the number of ids per node
    (``id_counts``), and the graph's ``layer_sizes`` and ``neighbours``.
    """

    def build_shard_row(key: tuple, shard_vectors: pa.Table) -> pa.Table:
        dimensions, shard = key
        key_columns = {"dimensions": [dimensions], "shard": [shard]}
        return pa.table(key_columns | _build_shard(shard_vectors, settings))

    valid_vectors = _filter_valid_vectors(vectors)
    schema = f"""dimensions int, shard long, degree long, ids array<long>, id_counts array<long>,
        vectors {valid_vectors.schema["embedding"].dataType.simpleString()},
        layer_sizes array<long>, neighbours array<int>"""
    sharded = _assign_partitions(
        valid_vectors, _count_partitions(valid_vectors, settings.shard_rows), "shard"
    )
    return sharded.groupBy("dimensions", "shard").applyInArrow(build_shard_row, schema)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = SEARCH_BEAM,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the ``k`` approximate nearest neighbours of each (vec_id, embedding) query.

    Returns (query_id, rank, vec_id, score), where ``score`` is the exact distance in double
    precision and ``rank`` starts at 1. A larger ``beam_width`` improves recall. Queries with the
    same id are deduplicated, keeping the lexicographically smallest vector.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _SEARCH_RESULT_SCHEMA.empty_table()
        return _search_shard(
            shard, query_block, k + exclude_self, max(beam_width, k + 1)
        )

    valid_queries = _filter_valid_vectors(queries)
    block_counts = _count_partitions(valid_queries, block_queries)
    shard_counts = materialize(
        index.groupBy("dimensions").agg(expr("max(shard) + 1 AS parts"))
    )
    cogroup_keys = ["dimensions", "shard", "block"]
    replicated_index = _replicate_to_partitions(
        index, block_counts, "block", spread_by="shard"
    )
    replicated_queries = _replicate_to_partitions(
        _assign_partitions(valid_queries, block_counts, "block"),
        shard_counts,
        "shard",
        spread_by="vec_id",
    )
    candidates = (
        replicated_index.groupBy(*cogroup_keys)
        .cogroup(replicated_queries.groupBy(*cogroup_keys))
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        candidates.filter("query_id <> vec_id" if exclude_self else "true")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(f"rank <= {k}")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    typed_vectors = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{'float' if is_float32 else 'double'}>) AS embedding",
    )
    return typed_vectors.filter(_VALID_VECTOR_FILTER).withColumn(
        "dimensions", size("embedding")
    )


def _count_partitions(df: DataFrame, rows_per_partition: int) -> DataFrame:
    """Return (dimensions, parts), the number of partitions needed for each vector dimension."""
    num_partitions = expr(f"ceil(count(*) / {rows_per_partition}) AS parts")
    return materialize(df.groupBy("dimensions").agg(num_partitions))


def _assign_partitions(
    df: DataFrame, partition_counts: DataFrame, output_col: str
) -> DataFrame:
    """Assign each row a partition id in ``output_col`` by hashing its ``vec_id``."""
    with_counts = lookup(df, partition_counts, ["dimensions"], spread_by="vec_id")
    return with_counts.withColumn(
        output_col, expr("pmod(xxhash64(vec_id), parts)")
    ).drop("parts")


def _replicate_to_partitions(
    df: DataFrame, partition_counts: DataFrame, output_col: str, spread_by: str
) -> DataFrame:
    """Replicate each row to every partition for its dimension, numbered in ``output_col``."""
    with_counts = lookup(df, partition_counts, ["dimensions"], spread_by)
    return with_counts.withColumn(
        output_col, expr("explode(sequence(0L, parts - 1))")
    ).drop("parts")


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _build_shard(shard_vectors: pa.Table, settings: IndexSettings) -> dict[str, list]:
    """Build one shard's index columns. Sorting first makes them independent of input order."""
    ids, vectors = _to_numpy_arrays(shard_vectors)
    unique_vectors, inverse_indices = np.unique(vectors, axis=0, return_inverse=True)
    rng = np.random.default_rng(settings.seed)
    permutation = rng.permutation(len(unique_vectors))
    node_vectors = unique_vectors[permutation]
    node_indices, ids = np.unique(
        np.stack([np.argsort(permutation)[inverse_indices], ids]), axis=1
    )
    levels = sample_levels(len(node_vectors), settings.degree, rng)
    graph = Graph.build(node_vectors, levels, settings.degree, settings.build_beam)
    return {
        "degree": [settings.degree],
        "ids": [ids],
        "id_counts": [np.bincount(node_indices)],
        "vectors": [node_vectors.ravel()],
        "layer_sizes": [graph.layer_sizes],
        "neighbours": [graph.neighbours],
    }


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """For each query, return up to ``k`` ids from each of its ``k`` nearest nodes."""
    ids, id_counts, vectors, layer_sizes, neighbours = (
        shard[name][0].values.to_numpy()
        for name in ("ids", "id_counts", "vectors", "layer_sizes", "neighbours")
    )
    vectors = vectors.reshape(len(id_counts), -1)
    graph = Graph(vectors, layer_sizes, neighbours, shard["degree"][0].as_py())

    query_ids, query_vectors = _to_numpy_arrays(query_block)
    vector_order = np.lexsort(query_vectors.T[::-1])
    query_ids, first_indices = np.unique(query_ids[vector_order], return_index=True)
    nodes, sq_distances = graph.search(
        query_vectors[vector_order[first_indices]], beam_width
    )

    id_offsets = lengths_to_offsets(id_counts)[:-1]
    top_k = np.lexsort((ids[id_offsets[nodes]], sq_distances))[:, :k]
    nodes, sq_distances = (
        np.take_along_axis(array, top_k, 1).ravel() for array in (nodes, sq_distances)
    )
    result_counts = np.minimum(id_counts[nodes], k) * (nodes != NO_NODE)
    hit_indices, id_indices = expand_ranges(
        id_offsets[nodes], id_offsets[nodes] + result_counts
    )
    return pa.table(
        [
            query_ids[hit_indices // k],
            ids[id_indices],
            np.sqrt(sq_distances[hit_indices]),
        ],
        schema=_SEARCH_RESULT_SCHEMA,
    )
