"""Assign global row numbers without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from skyledger.sources.scratch import materialize

# monotonically_increasing_id() = partition ID * stride + row offset within the partition.
_PARTITION_STRIDE = 1 << 33


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1 and ordered by ``order_by``.

    Rows are range-sorted and materialized with their partition offsets, so the numbering stays
    stable even if executors are lost afterwards. Only one count per partition is collected.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"int(_id DIV {_PARTITION_STRIDE})"
    sizes = dict(indexed.groupBy(expr(partition_id)).count().collect())
    starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    start_expr = f"array({', '.join(f'{start}L' for start in starts)})[{partition_id}]"
    return indexed.selectExpr(
        f"{start_expr} + _id % {_PARTITION_STRIDE} AS {name}", *df.columns
    )
