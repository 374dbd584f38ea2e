"""Tables backing the standard dashboard pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    expr,
    floor,
    row_number,
    trunc,
    when,
)

from skyledger.functions.numbers import exact_sum, finite_sql, mean_of_exact_sum
from skyledger.layers import gold, silver
from skyledger.operators.numbering import number_rows
from skyledger.sources.feed import Feed
from skyledger.sources.sizing import materialize_with_sized_tasks
from skyledger.sources.warehouse import Warehouse


def number_newest_first(days: DataFrame) -> DataFrame:
    """Add ``row_no`` to gold rows for pagination, by date descending, then city and coordinates."""
    sort_cols = [
        desc("weather_date"),
        *map(asc_nulls_last, ("city", "latitude", "longitude")),
    ]
    return number_rows(days, sort_cols, "row_no")


def scorecards(readings: DataFrame) -> DataFrame:
    """Compute each city's latest conditions and its record high, low and median temperatures.

    Record highs and lows include the time they first occurred. The exact median is computed from
    counts per distinct temperature, so individual readings do not need to be buffered.
    """
    return (
        readings.filter("city IS NOT NULL")
        .groupBy("city", "temperature_celsius")
        .agg(
            expr("count(*) AS readings"),
            expr("min(recorded_at) AS first_at"),
            expr("max(recorded_at) AS last_at"),
            expr("max_by(relative_humidity_pct, recorded_at) AS last_humidity"),
        )
        .groupBy("city")
        .agg(
            expr("sum(readings) AS readings"),
            expr("max(last_at) AS latest_at"),
            expr("max_by(temperature_celsius, last_at) AS latest_temp"),
            expr("max_by(last_humidity, last_at) AS latest_humidity"),
            expr("max(temperature_celsius) AS high_temp"),
            expr("max_by(first_at, temperature_celsius) AS high_at"),
            expr("min(temperature_celsius) AS low_temp"),
            expr("min_by(first_at, temperature_celsius) AS low_at"),
            expr("percentile(temperature_celsius, 0.5, readings) AS median_temp"),
        )
    )


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Aggregate by city and month, by city, by month and overall, weighting readings equally.

    Subtotals are rolled up from exact daily sums to avoid duplicating readings per grouping set.
    """
    daily_stats = (
        readings.filter("city IS NOT NULL")
        .groupBy(*silver.CITY_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            F.min("temperature_celsius").alias("min_temp"),
            F.max("temperature_celsius").alias("max_temp"),
            exact_sum("temperature_celsius").alias("temp_sum"),
            exact_sum("relative_humidity_pct").alias("humidity_sum"),
        )
        .withColumn("month_start", trunc("weather_date", "month"))
    )
    totals = daily_stats.cube("city", "month_start").agg(
        expr(
            "array('city_month', 'city', 'month', 'all')[int(grouping_id())] AS grain"
        ),
        F.sum("readings").alias("record_count"),
        count("*").alias("city_days"),
        F.min("min_temp").alias("min_temp_celsius"),
        F.max("max_temp").alias("max_temp_celsius"),
        mean_of_exact_sum(F.sum("temp_sum"), F.sum("readings")).alias(
            "avg_temp_celsius"
        ),
        mean_of_exact_sum(F.sum("humidity_sum"), F.sum("readings")).alias(
            "avg_humidity_pct"
        ),
    )
    return totals.select("grain", *(name for name in totals.columns if name != "grain"))


def leader_boards(readings: DataFrame, cities: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the hottest and coldest configured cities per day. Each task shuffles only its top N."""
    unpivot_sql = """stack(2, 'hottest', max_temp, -max_temp, 'coldest', min_temp, min_temp)
                AS (board, temperature_celsius, standing)"""
    rank_window = Window.partitionBy("weather_date", "board").orderBy(
        "standing", "city"
    )
    rank = row_number().over(rank_window)
    return (
        gold.aggregate_by_city_day(readings)
        .join(cities, "city", "left_semi")
        .selectExpr(*silver.CITY_DAY_KEY, unpivot_sql)
        .select(
            "weather_date", "board", rank.alias("place"), "city", "temperature_celsius"
        )
        .filter(f"place <= {top_n}")
    )


def map_cells(
    readings: DataFrame, cities: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Aggregate by day and grid cell using configured coordinates, weighting cities equally."""

    def cell_start(coordinate: str) -> Column:
        rounded_down = floor(col(coordinate) / cell_degrees) * cell_degrees
        return when(expr(finite_sql(coordinate)), rounded_down.try_cast("int"))

    cells = cities.withColumns(
        {"cell_lat": cell_start("latitude"), "cell_lon": cell_start("longitude")}
    )
    return (
        gold.aggregate_by_city_day(readings)
        .join(cells, "city")
        .groupBy("weather_date", "cell_lat", "cell_lon")
        .agg(
            count("*").alias("city_count"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            avg("mean_temp").alias("mean_temp"),
            avg("mean_humidity").alias("mean_humidity"),
        )
    )


def gold_newest_first(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return all gold rows with stable row numbers, latest date first."""
    return number_newest_first(
        gold.stored(warehouse or Warehouse.over_history(Feed(spark, data_dir)))
    )


def city_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return one dashboard scorecard row per city."""
    readings = silver.read(Feed(spark, data_dir), warehouse, together_by="city")
    return materialize_with_sized_tasks(scorecards(readings))


def monthly_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate readings by city and month, with subtotals and a grand total."""
    return materialize_with_sized_tasks(
        monthly_totals(silver.read(Feed(spark, data_dir), warehouse))
    )


def daily_city_ranking(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank each day's ten hottest and ten coldest cities."""
    feed = Feed(spark, data_dir)
    return materialize_with_sized_tasks(
        leader_boards(silver.read(feed, warehouse), feed.cities)
    )


def map_grid_daily(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate each day's readings into five-degree grid cells for map rendering."""
    feed = Feed(spark, data_dir)
    return materialize_with_sized_tasks(
        map_cells(silver.read(feed, warehouse), feed.cities)
    )
