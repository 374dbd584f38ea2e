"""City-day key sets, for jobs that need silver or gold for only a few days of a large history."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from skyledger.functions.times import date_ranges, time_within_sql
from skyledger.sources.bronze_table import WEATHER_DATE
from skyledger.sources.scratch import materialize_with_metrics

# Skew threshold: a city-day with more bronze rows than this is too large to sort in one task.
HOT_DAY_ROWS = 500_000

MAX_BROADCAST_BYTES = 64 << 20
_ROW_BYTES_EXCLUDING_CITY = 48


@dataclass(frozen=True)
class CityDays:
    """Materialized (city, weather date) keys and their distinct dates. City matching is null-safe.

    The size is estimated during materialization. A ``small`` set is broadcast. A large one is
    joined only to silver or gold rows, whose keys are no longer skewed by reloads.
    """

    keys: DataFrame
    dates: list[date]
    small: bool

    @classmethod
    def of(cls, readings_df: DataFrame) -> "CityDays":
        keys, metrics = materialize_with_metrics(
            readings_df.selectExpr("city AS _city", "weather_date AS _date").distinct(),
            dates="collect_set(_date)",
            size=f"count(*) * {_ROW_BYTES_EXCLUDING_CITY} + coalesce(sum(octet_length(_city)), 0)",
        )
        return cls(
            keys, sorted(metrics["dates"]), metrics["size"] <= MAX_BROADCAST_BYTES
        )

    def narrow(self, bronze_rows: DataFrame) -> DataFrame:
        """Prune as many other city-days as possible without shuffling bronze.

        Every retained city-day keeps all of its rows.
        """
        date_filter = " OR ".join(
            time_within_sql("time", *bounds) for bounds in date_ranges(self.dates)
        )
        df = bronze_rows.filter(date_filter or "false")
        return (
            self._join(df, "left_semi", WEATHER_DATE) if self.small else self._sift(df)
        )

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the silver or gold rows that match these city-days."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of all other city-days, preserving any clustering by date."""
        unmatched_df = self._join(df, "left_anti")
        return (
            unmatched_df
            if self.small
            else unmatched_df.hint("rebalance", "weather_date")
        )

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags the rows matching these city-days."""
        joined_df = self._join(df, "left")
        return joined_df.select(*df.columns, col("_date").isNotNull().alias(name))

    def _sift(self, bronze_rows: DataFrame) -> DataFrame:
        """Prune most other cities with one Bloom filter per date, sized to fit in a broadcast.

        A date with nearly all cities saturates only its own filter and does not affect the others.
        """
        num_words = (
            MAX_BROADCAST_BYTES // _ROW_BYTES_EXCLUDING_CITY // max(len(self.dates), 1)
        )
        if num_words < 1:
            return bronze_rows

        def get_word_index(city_col: str) -> Column:
            return pmod(xxhash64(city_col), lit(num_words))

        def get_bitmask(city_col: str) -> Column:
            return expr(f"shiftleft(1L, pmod(hash({city_col}), 64))")

        bloom_df = self.keys.groupBy(
            "_date", get_word_index("_city").alias("_word")
        ).agg(bit_or(get_bitmask("_city")).alias("_bits"))
        join_conditions = [
            expr(WEATHER_DATE) == col("_date"),
            get_word_index("city") == col("_word"),
            get_bitmask("city").bitwiseAND(col("_bits")) != 0,
        ]
        return bronze_rows.join(broadcast(bloom_df), join_conditions, "left_semi")

    def _join(self, df: DataFrame, how: str, day: str = "weather_date") -> DataFrame:
        keys = broadcast(self.keys) if self.small else self.keys.hint("merge")
        return df.join(keys, expr(f"city <=> _city AND {day} = _date"), how)


def prune_to_city_days(candidates_df: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Return all bronze rows for the city-days in ``candidates_df``, possibly with false positives.

    Pre-filtering for a rare anomaly costs a scan but avoids sorting and shuffling unaffected days.
    """
    return CityDays.of(candidates_df).narrow(bronze_rows)
