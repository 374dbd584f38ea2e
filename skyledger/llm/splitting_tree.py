"""Allocate exact block quotas to equal-sized shards using a tree of hypergeometric draws.

Shuffling all blocks and splitting them into shards would give each half of the shards a multivariate
hypergeometric sample of the sources. The tree draws those samples directly by recursive halving, so
it only handles counts: each node is one row with a block count per source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    xxhash64,
)

from skyledger.functions.binding import let, once
from skyledger.sources.scratch import materialize

# By Hoeffding's bound, outcomes more than this factor times sqrt(sample size) from the mean have
# probability below 1e-21, which is beyond the resolution of a 53-bit random number.
_TAIL_BOUND_FACTOR = 5
_LEVELS_PER_STAGE = 8


def allocate_shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each (source, quota) into rows (source, shard, first_draw, blocks).

    Each source's ranges [first_draw, first_draw + blocks) cover [0, quota) without gaps or overlaps,
    and shard totals differ by at most one. Empty ranges are omitted.
    """
    collected_quotas = quotas.agg(
        expr("sort_array(collect_list(struct(source, quota))) AS sources")
    )
    nodes = collected_quotas.selectExpr(
        "0L AS shard",
        f"{num_shards}L AS width",
        "transform(sources, s -> struct(s.source, 0L AS first_draw, s.quota AS blocks)) AS shares",
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            num_partitions = int(
                nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            nodes = materialize(nodes).repartition(num_partitions, "shard")
    allocations = nodes.selectExpr("shard", "inline(shares)").filter("blocks > 0")
    return allocations.select("source", "shard", "first_draw", "blocks")


def sample_hypergeometric(
    num_good: Column, num_bad: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``num_draws`` draws without replacement, given ``seed``.

    Uses the Gumbel-max trick, accumulating log weights from the ratio of consecutive probabilities.
    This samples exactly and needs no normalising constant.
    """
    mean = num_draws.cast("double") * num_good / greatest(num_good + num_bad, lit(1))
    max_deviation = _TAIL_BOUND_FACTOR * sqrt(least(num_good, num_bad, num_draws))
    lower_bound = greatest(lit(0), num_draws - num_bad, floor(mean - max_deviation))
    upper_bound = least(num_good, num_draws, ceil(mean + max_deviation))

    def update_argmax(state: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, k), 12) + 0.5) / 2.0**52
        candidate = struct(
            (state["weight"] - log(-log(uniform))).alias("bid"), k.alias("k")
        )
        pmf_ratio = (
            (num_good - k) / (k + 1) * (num_draws - k) / (num_bad - num_draws + k + 1)
        )
        return struct(
            (state["weight"] + log(pmf_ratio)).alias("weight"),
            greatest(state["best"], candidate).alias("best"),
        )

    initial_state = expr(
        "struct(0D AS weight, struct(double('-inf') AS bid, 0L AS k) AS best)"
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_argmax)[
        "best"
    ]["k"]


def sample_multivariate_hypergeometric(
    counts: Column, num_draws: Column, seed: Column
) -> Column:
    """Sample each category's count in ``num_draws`` draws, conditional on the earlier categories."""

    def sample_category(state: Column, count: Column) -> Column:
        remaining = state["rest"] - count
        sample = sample_hypergeometric(
            count, remaining, state["draws"], xxhash64(seed, size(state["taken"]))
        )
        return let(
            sample,
            lambda num_sampled: struct(
                remaining.alias("rest"),
                (state["draws"] - num_sampled).alias("draws"),
                concat(state["taken"], array(num_sampled)).alias("taken"),
            ),
        )

    empty_counts = array().cast("array<long>").alias("taken")
    initial_state = struct(
        _sum_counts(counts).alias("rest"), num_draws.alias("draws"), empty_counts
    )
    return aggregate(counts, initial_state, sample_category)["taken"]


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node's range [shard, shard + width) in half. Leaf nodes are unchanged."""
    counts = col("shares.blocks")
    sized_nodes = nodes.withColumns(
        {"half": expr("width DIV 2"), "total": _sum_counts(counts)}
    )
    left_capacity = expr("total DIV width * half + total % width * half DIV width")
    node_seed = xxhash64(lit(seed), "shard", "width")
    splits = sized_nodes.select(
        "*",
        once(
            sample_multivariate_hypergeometric(counts, left_capacity, node_seed)
        ).alias("taken"),
    )
    return splits.selectExpr("""inline(filter(array(
            struct(shard, half AS width, zip_with(shares, taken, (s, n) ->
                struct(s.source, s.first_draw, n AS blocks)) AS shares),
            struct(shard + half AS shard, width - half AS width, zip_with(shares, taken, (s, n) ->
                struct(s.source, s.first_draw + n AS first_draw, s.blocks - n AS blocks)) AS shares)
        ), node -> node.width > 0))""")
