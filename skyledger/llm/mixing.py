"""Mix the sources of a corpus to target weights, producing shards that are ready for training.

Each source is treated as a stream of randomly ordered documents, repeated until it reaches its
target and split into blocks with a fixed word count. A splitting tree allocates the exact block
quota of each source across the shards. Each shard samples its blocks from a permutation of the
stream and shuffles its documents. All randomness is hash-based, so reruns and task retries are
deterministic.

Documents are never split. Each is assigned to the block containing its midpoint, so a source misses
its target by at most half a document. Null and empty texts have no words and are never sampled. A
null source is treated as a separate source. Rows with the same id, source and text are all counted
and are sampled together.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.columns import unique_column_name
from skyledger.llm.splitting_tree import allocate_shard_quotas
from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize, materialize_with_metrics

# Multiplying by a prime larger than any quota, modulo the quota, permutes the block indices.
_PRIME = 2**61 - 1
# Encode the source as a non-null string to get a null-safe join key.
_SOURCE_KEY_SQL = "coalesce(concat('=', string(source)), '')"
_DOC_KEY_SQL = "xxhash64(doc_id, text)"


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mixture.

    The mixture contains ``share`` times the corpus word count and repeats each source at most
    ``max_epochs`` times. A shard has at most ``shard_blocks`` blocks of ``block_words`` words.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"not a usable recipe: {self}")


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning zero for null."""
    num_words = regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``cycle`` round-robin to sorted sources, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(weight) for weight in cycle])[source_index % len(cycle)]
    return docs.select("source").distinct().withColumn("weight", weight)


class Mixture:
    """A mixture of ``docs`` (doc_id, source, text) weighted by ``weights`` (source, weight).

    Sources without a positive weight are excluded, and multiple weights for a source are summed.
    Texts are read once to plan the mixture and are shuffled only by ``shards``.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ):
        self._docs, self._recipe = docs, config
        self._sizes = materialize(
            docs.select(
                "doc_id", expr(_SOURCE_KEY_SQL), expr(_DOC_KEY_SQL), word_count("text")
            ).toDF("doc_id", "source", "doc_key", "size")
        )
        self._targets, metrics = materialize_with_metrics(
            self._set_targets(weights), blocks="sum(quota)"
        )
        self.shard_count = ceil((metrics["blocks"] or 1) / config.shard_blocks)

    def shards(self) -> DataFrame:
        """Return one row per sampled copy, with one sorted partition (and so one file) per shard.

        The document's columns are followed by zero-based ``epoch``, ``shard`` and ``position``,
        which replace any input columns with the same names.
        """
        sample_col_name = unique_column_name(self._docs, "drawn")
        sample = col(sample_col_name)
        join_condition = (expr(_SOURCE_KEY_SQL) == sample["source"]) & (
            expr(_DOC_KEY_SQL) == sample["doc_key"]
        )
        samples = self._draws().select(struct("*").alias(sample_col_name))
        sampled_docs = self._docs.drop("epoch", "shard", "position").join(
            samples, join_condition
        )
        shard_window = Window.partitionBy("shard").orderBy(
            sample["lot"], sample["doc_key"]
        )
        return (
            sampled_docs.withColumns(
                {"epoch": sample["epoch"], "shard": sample["shard"].cast("int")}
            )
            .repartitionById(self.shard_count, "shard")
            .withColumn("position", row_number().over(shard_window) - 1)
            .drop(sample_col_name)
        )

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, shards) for each document.

        ``taken`` is the number of words it contributes to the mixture, including repeats, and
        ``shards`` lists the shards it was assigned to.
        """
        samples_by_doc = self._draws().groupBy("source", "doc_key")
        doc_shards = samples_by_doc.agg(
            sort_array(collect_list("shard")).alias("shards")
        )
        docs = self._sizes.join(doc_shards, ["source", "doc_key"], "left")
        return lookup(docs, self._targets, ["source"], spread_by="doc_key").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(shards), 0) AS taken",
            "coalesce(shards, array()) AS shards",
        )

    def _set_targets(self, weights: DataFrame) -> DataFrame:
        """Compute each source's size, target word count and block quota.

        Uses water-filling: targets grow in proportion to their weights until they reach their caps.
        Each candidate level assumes the earliest sources to saturate are capped and divides the
        remaining budget by the remaining weight. No candidate exceeds the true level and one equals
        it, so the maximum is used.
        """
        weights = (
            weights.filter("weight > 0 AND double(weight) < double('inf')")
            .groupBy(expr(_SOURCE_KEY_SQL).alias("source"))
            .agg(expr("double(sum(weight)) AS weight"))
        )
        source_sizes = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        cap = col("source_size") * self._recipe.max_epochs
        eligible_cap = when(col("weight").isNotNull(), cap)
        saturation_window = Window.orderBy(cap / col("weight"), "source")
        first = Window.unboundedPreceding
        last = Window.unboundedFollowing
        full_window = saturation_window.rowsBetween(first, last)
        budget = F.sum("source_size").over(full_window) * self._recipe.share
        allocated = coalesce(
            F.sum(eligible_cap).over(saturation_window.rowsBetween(first, -1)), lit(0)
        )
        candidate_level = (budget - allocated) / F.sum("weight").over(
            saturation_window.rowsBetween(0, last)
        )
        uncapped_target = coalesce(
            F.max("guess").over(full_window) * col("weight"), lit(0.0)
        )
        return (
            source_sizes.join(weights, "source", "left")
            .withColumn("guess", candidate_level)
            .select(
                "source", "source_size", least(uncapped_target, cap).alias("target")
            )
            .withColumn("quota", F.ceil(col("target") / self._recipe.block_words))
        )

    def _streams(self) -> DataFrame:
        """Return (source, doc_key, epoch, block) for each copy whose midpoint is below the target.

        Each source's cumulative word count is computed over hash-range buckets of its random order,
        so no task processes an entire source. The number of buckets does not affect the result.
        """
        config = self._recipe
        num_partitions = int(
            self._sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        sort_key = xxhash64(lit(config.seed), "doc_key")
        docs = self._sizes.filter("size > 0").withColumn(
            "stretch", shiftright(sort_key, 64 - (2 * num_partitions).bit_length())
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("stretch")
        )
        bucket_offsets = (
            docs.groupBy("source", "stretch")
            .agg(F.sum("size").alias("words"))
            .select(
                "source",
                "stretch",
                (cumulative_words - col("words")).alias("stretch_start"),
            )
            .join(self._targets, "source")
            .filter("stretch_start < target")
        )
        bucket_window = Window.partitionBy("source", "stretch").orderBy(
            sort_key, "doc_key"
        )
        midpoint = (
            col("stretch_start") + F.sum("words").over(bucket_window) - col("words") / 2
        )
        return (
            docs.repartition("source", "stretch")
            .groupBy("source", "stretch", "doc_key")
            .agg(F.sum("size").alias("words"))
            .join(bucket_offsets, ["source", "stretch"])
            .withColumn("middle", midpoint)
            .withColumn("epoch", expr(f"explode(sequence(0, {config.max_epochs - 1}))"))
            .withColumn("offset", expr("epoch * source_size + middle"))
            .filter("offset < target")
            .selectExpr(
                "source",
                "doc_key",
                "epoch",
                f"floor(offset / {config.block_words}) block",
            )
        )

    def _draws(self) -> DataFrame:
        """Return (source, doc_key, epoch, shard, lot) per copy; ``lot`` is the in-shard sort key."""
        seed = self._recipe.seed
        quotas = self._targets.select("source", "quota")
        shard_quotas = allocate_shard_quotas(
            quotas, self.shard_count, seed
        ).repartition("shard", "source")
        permutation_sql = f"pmod(CAST(draw AS DECIMAL(18)) * {_PRIME}BD + xxhash64({seed}, source), quota)"
        blocks = (
            lookup(shard_quotas, quotas, ["source"], spread_by="shard")
            .withColumn(
                "draw", expr("explode(sequence(first_draw, first_draw + blocks - 1))")
            )
            .selectExpr("source", f"bigint({permutation_sql}) AS block", "shard")
        )
        # Force a sort-merge join: Spark sizes the blocks from the tree's single root and would broadcast them.
        return (
            self._streams()
            .join(blocks.hint("merge"), ["source", "block"])
            .selectExpr("source", "doc_key", "epoch", "shard")
            .withColumn("lot", xxhash64("doc_key", "epoch", "source", lit(seed)))
        )
