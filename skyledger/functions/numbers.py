"""Numeric expressions. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

_SCALE = 2.0**-80
_MIN_INTEGRAL_DOUBLE = 2.0**52


def finite_sql(*values: str) -> str:
    """Build a null-safe SQL predicate that is true if no value is null, NaN or infinite."""
    predicates = (
        f"{value} IS NOT NULL AND abs({value}) < double('inf')" for value in values
    )
    return f"({' AND '.join(predicates)})"


def exact_sum(value: str) -> Column:
    """Compute the scaled sum of ``value`` rounded to four decimals, for ``mean_of_exact_sum``.

    Values are summed as ten-thousandths. Integers below 2**53 add exactly as doubles, so the result
    is independent of row order, and it is several times faster than a decimal sum. Scaling by a
    power of two preserves exactness and prevents overflow on extreme readings.
    """
    units = f"rint({value} * 1e4)"
    return expr(f"""sum(CASE WHEN {units} / 1e4 = {value} THEN {units} * {_SCALE}D
                     WHEN abs({value}) >= {_MIN_INTEGRAL_DOUBLE}D THEN {value} * {1e4 * _SCALE}D
                     ELSE rint(round({value}, 4) * 1e4) * {_SCALE}D END)""")


def mean_of_exact_sum(total: Column, count: Column) -> Column:
    """Compute the mean from an ``exact_sum``, rounded half away from zero to two decimals."""
    mean = total / (count * (1e4 * _SCALE))
    rounded = F.round(total / (count * (100 * _SCALE))) / 100
    return when(F.abs(mean) < _MIN_INTEGRAL_DOUBLE, rounded).otherwise(mean)


def exact_mean(value: str) -> Column:
    """Compute the mean to two decimals; 27.125 rounds to 27.13 regardless of partitioning."""
    return mean_of_exact_sum(exact_sum(value), F.count(value))
