"""Explode parallel arrays into rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode


def explode_aligned(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Explode array columns by position, producing one row per element of the first array.

    ``aliases`` maps each array column to the output column that replaces it. The first array
    determines the length: shorter arrays are padded with nulls and longer ones are truncated.
    """
    (first_array, first_alias), *other_arrays = aliases.items()
    other_cols = [name for name in df.columns if name not in aliases]
    exploded = df.select("*", posexplode(first_array).alias("_index", first_alias))
    return exploded.selectExpr(
        *other_cols,
        first_alias,
        *(f"get({col}, _index) AS {name}" for col, name in other_arrays),
    )
