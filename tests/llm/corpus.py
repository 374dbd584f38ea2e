"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """Attached identity fingerprint key more drawn size doc_key found score count host path
    page leader label suffix block depth payload digest dimensions parts rank""".split()

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na mi ra shi yo".split(),
    "zö": "zör pfl gew sch ung lich eit brü och wen".split(),
    "да": "да не ро ст ви ко ль жи мы чт".split(),
}


def generate_text(rng: random.Random, num_words: int, language: str = "ka") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", list(enumerate(texts))).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def values(df: DataFrame, column, order: str = "doc_id") -> list:
    return [
        value
        for _, value in sorted(df.select(order, column).collect(), key=lambda r: r[0])
    ]


def run_duckdb_query(data_dir: Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.execute(sql).fetchall()
