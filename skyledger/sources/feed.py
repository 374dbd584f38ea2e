"""Input tables of the weather feed, each stored as ``{name}.parquet`` in a single folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.formats import create_local_df

CITIES = "cities"
RESPONSES = "forecast_responses"
LANDING_FILES = "landing_files"
HISTORY = "raw_weather_hourly"
ARRIVALS = "raw_weather_arrivals"
LOAD_RUNS = "load_runs"
CHECK_RULES = "check_rules"
CITY_ADDITIONS = "city_additions"
LANDING_REPAIRS = "landing_repairs"

SCHEMAS = {
    CITIES: schemas.CITIES,
    RESPONSES: schemas.RESPONSES,
    LANDING_FILES: schemas.LANDING_FILES,
    HISTORY: schemas.BRONZE,
    ARRIVALS: schemas.ARRIVALS,
    LOAD_RUNS: schemas.LOAD_RUNS,
    CHECK_RULES: schemas.CHECK_RULES,
    CITY_ADDITIONS: schemas.CITIES,
    LANDING_REPAIRS: schemas.LANDING_REPAIRS,
}

# Cities to track when no cities table is provided.
_DEFAULT_CITIES = [
    {"city": "hyderabad", "latitude": 17.38, "longitude": 78.48},
    {"city": "bangalore", "latitude": 12.97, "longitude": 77.59},
    {"city": "mumbai", "latitude": 19.08, "longitude": 72.88},
]


@dataclass(frozen=True)
class Feed:
    """Reads the input tables with their declared schemas. A table may be a file or a folder."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_as_delivered(self, table: str) -> DataFrame:
        """Read with the files' merged schema, since the declared schema would hide schema drift."""
        return self.spark.read.option("mergeSchema", True).parquet(self.path(table))

    def stream(self, table: str, batch_bytes: int = 64 << 30) -> DataFrame:
        """Read the table as a file stream, with roughly ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        glob_pattern = f"{self.data_dir}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(glob_pattern)

    @property
    def cities(self) -> DataFrame:
        return self.read(CITIES)

    @property
    def responses(self) -> DataFrame:
        return self.read(RESPONSES)

    @property
    def landing_files(self) -> DataFrame:
        return self.read(LANDING_FILES)

    @property
    def history(self) -> DataFrame:
        return self.read(HISTORY)

    @property
    def arrivals(self) -> DataFrame:
        return self.read(ARRIVALS)

    @property
    def load_runs(self) -> DataFrame:
        return self.read(LOAD_RUNS)

    @property
    def check_rules(self) -> DataFrame:
        return self.read(CHECK_RULES)


def default_cities(spark: SparkSession) -> DataFrame:
    """Return the default cities as a DataFrame."""
    return create_local_df(spark, _DEFAULT_CITIES, schemas.CITIES)


def distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Return sorted distinct non-null dates. Their low cardinality makes them safe to collect."""
    return sorted(day for (day,) in df.select(date_col).distinct().collect() if day)
