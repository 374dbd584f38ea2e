"""Training corpus pipeline: language filtering, deduplication, decontamination, redaction, mixing.

Each stage takes the documents (doc_id, text, lang, source, n_chars) output by the previous stage,
and all but the last preserve the schema. Extra columns pass through regardless of name, and empty
input produces empty output. Texts of any length are processed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm import decontamination, language_id, mixing, secret_scan, simhash
from skyledger.llm.queries import SOURCE_WEIGHT_CYCLE, read_table
from skyledger.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the labelled documents.

    Null texts and texts without letters are dropped, as are all rows if no document has a label.
    Classification uses only the text, so null labels are not penalized and duplicates get the same
    result. Detection is based on spelling, so a language closely related to a known one may pass,
    as may a text of only a few words in a known script.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and null and empty texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the source mixture: one row per copy, with its ``epoch``, ``shard`` and ``position``.

    A null source sorts last, and texts without words are never sampled.
    """
    return mixing.Mixture(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE)
    ).shards()


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
