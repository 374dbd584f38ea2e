"""Reports that each run one corpus operator on a folder of tables, using its default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from skyledger.llm import (
    decontamination,
    language_id,
    mixing,
    neighbours,
    secret_scan,
    simhash,
    toxicity,
)
from skyledger.llm.columns import assign_fold
from skyledger.sources.scratch import materialize

SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and item overlap with the benchmark, and a contamination flag."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the labels from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    is_held_out = assign_fold("doc_id", 5) == 0
    score = toxicity.score("text", toxicity.train(docs, labels.filter(~is_held_out)))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", expr("int(score >= 0.5)"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = assign_fold("doc_id", 4) == 2
    prediction = language_id.identify(
        "text", language_id.train(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "size(found.spans) AS n_spans",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret count per pattern and the spans of all findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    kinds = secret_scan.PATTERN_KINDS
    docs = read_table(spark, folder, "documents")
    return docs.select(
        "doc_id", secret_scan.find_secrets("text").alias("found")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    index = materialize(neighbours.build_index(vectors))
    return neighbours.find_nearest_neighbours(index, vectors.filter("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count in a mixture with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, folder, "documents")
    usage = mixing.Mixture(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )
