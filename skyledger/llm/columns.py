"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from skyledger.functions.binding import once


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_temp_column(df: DataFrame, expr: Column) -> tuple[DataFrame, str]:
    """Add an expensive ``expr``, evaluated once per row. Return the DataFrame and column name."""
    name = unique_column_name(df, "attached")
    return df.select("*", once(expr).alias(name)), name


def assign_fold(key: str, num_folds: int) -> Column:
    """Assign each row to a fold using the CRC-32 of its key as a string, modulo ``num_folds``."""
    return crc32(col(key).cast("string")) % num_folds
