"""The landing layout, ``weather/raw/{city}/{date}/weather_{stamp}.json``, built and taken apart."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    locate,
    regexp_extract,
    substring,
    when,
)

from skyledger.functions.times import DATE_PATTERN, to_instant, format_utc_timestamp

CITIES_FOLDER = "weather/raw"

_ROOT = f"{CITIES_FOLDER}/"
_PATH_FORMAT = f"{_ROOT}%s/%s/weather_%s.json"
_FOLDER_PATTERN = rf"^{_ROOT}([^/]+)/({DATE_PATTERN})/"
_FILE_PATTERN = rf"{_FOLDER_PATTERN}weather_((?!0000)\d{{8}}T\d{{6}})\.json\z"


def build_landing_path(city: str, logical_date: str, fetched_at: str) -> Column:
    """Build a document's landing path. The UTC timestamp makes a city's paths sort by time."""
    return format_string(
        _PATH_FORMAT,
        city,
        col(logical_date).cast("string"),
        format_utc_timestamp(fetched_at),
    )


def parse_path_date(path: str) -> Column:
    """Parse the logical date; null unless the path starts with a city folder and a valid date."""
    return expr(f"try_cast(regexp_extract({path}, r'{_FOLDER_PATTERN}', 2) AS DATE)")


def extract_date_folder(path: str) -> Column:
    """Extract the 'yyyy-MM-dd/' segment by position. This is cheap because it skips validation."""
    date_start = locate("/", path, len(_ROOT) + 1) + 1
    return substring(path, date_start, len("yyyy-MM-dd/"))


def parse_path_city(path: str) -> Column:
    """Parse the city folder name; null whenever ``parse_path_date`` is null."""
    return when(
        parse_path_date(path).isNotNull(), regexp_extract(path, _FOLDER_PATTERN, 1)
    )


def parse_path_timestamp(path: str) -> Column:
    """Parse the UTC timestamp in the file name; null unless the whole path matches the layout."""
    raw_ts = f"regexp_extract({path}, r'{_FILE_PATTERN}', 3)"
    iso_ts = (
        f"regexp_replace({raw_ts}, '(....)(..)(..)T(..)(..)(..)', '$1-$2-$3T$4:$5:$6')"
    )
    return when(
        parse_path_date(path).isNotNull(),
        to_instant(f"try_cast({iso_ts} AS TIMESTAMP_NTZ)"),
    )
