"""Parse forecast documents: JSON objects with coordinates and parallel arrays of hourly values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, schema_of_variant, transform, when

from skyledger.functions.binding import once
from skyledger.functions.json_text import is_object, parse_fields, parse_strict
from skyledger.operators.aligned import explode_aligned

ENVELOPE_KEY = "_metadata"

# Unlike other types, VARIANT distinguishes an explicit null from a missing key, and a number
# from a string.
DOCUMENT_SCHEMA = """STRUCT<
    latitude: VARIANT,
    longitude: VARIANT,
    hourly: STRUCT<
        time: VARIANT, temperature_2m: ARRAY<DOUBLE>, relative_humidity_2m: ARRAY<DOUBLE>
    >
>"""

_NUMBER_TYPE_PATTERN = "^(VOID|BIGINT|DOUBLE|DECIMAL)"
_STRING_ARRAY_TYPE_PATTERN = "^(VOID|ARRAY<VOID>|ARRAY<STRING>)"
_WELL_TYPED_SQL = f"""_document IS NOT NULL
    AND coalesce(schema_of_variant(_document.latitude), 'VOID') RLIKE '{_NUMBER_TYPE_PATTERN}'
    AND coalesce(schema_of_variant(_document.longitude), 'VOID') RLIKE '{_NUMBER_TYPE_PATTERN}'
    AND coalesce(schema_of_variant(_document.hourly.time), 'VOID') RLIKE '{_STRING_ARRAY_TYPE_PATTERN}'"""

_CONTENT_EXPRS = (
    "_document.latitude IS NOT NULL AS states_latitude",
    "_document.longitude IS NOT NULL AS states_longitude",
    "try_cast(_document.latitude AS DOUBLE) AS stated_latitude",
    "try_cast(_document.longitude AS DOUBLE) AS stated_longitude",
    "coalesce(try_cast(_document.hourly.time AS ARRAY<STRING>), array()) AS times",
    "coalesce(_document.hourly.temperature_2m, array()) AS temperatures",
    "coalesce(_document.hourly.relative_humidity_2m, array()) AS humidities",
)

_ARRAY_ELEMENT_NAMES = {
    "times": "time",
    "temperatures": "temperature_2m",
    "humidities": "relative_humidity_2m",
}


def parse(
    df: DataFrame, json_col: str = "content", added: Sequence[str] = ()
) -> DataFrame:
    """Parse the document in ``json_col`` and append its fields as columns.

    ``defect`` is 'malformed' if the text is not a single JSON object, 'mistyped' if a declared
    field has the wrong type, and otherwise null. The other new columns are only valid when it is
    null. Missing arrays default to empty. The ``added`` measures never cause a defect.
    """
    defect_type = when(is_object(json_col), "mistyped").otherwise("malformed")
    defect = when(~expr(_WELL_TYPED_SQL), defect_type)
    return (
        df.withColumn("_document", once(parse_strict(json_col, DOCUMENT_SCHEMA)))
        .withColumn("defect", once(defect))
        .selectExpr(*df.columns, "defect", *_CONTENT_EXPRS)
        .withColumns(
            {
                f"{name}_values": _parse_optional_measure(json_col, name)
                for name in added
            }
        )
    )


def _parse_optional_measure(json_col: str, name: str) -> Column:
    """Parse the ``hourly.{name}`` array, replacing non-numeric or non-finite elements with null."""

    def to_finite_double(element: Column) -> Column:
        number = element.try_cast("double")
        is_number = schema_of_variant(element).rlike(_NUMBER_TYPE_PATTERN)
        return when(is_number & (F.abs(number) < float("inf")), number)

    hourly = parse_fields(json_col, f"hourly STRUCT<{name} ARRAY<VARIANT>>")["hourly"]
    return transform(hourly[name], to_finite_double)


def parse_valid_documents(df: DataFrame, json_col: str = "content") -> DataFrame:
    """Parse documents and filter out those with a defect."""
    return parse(df, json_col).filter("defect IS NULL")


def explode_hourly_rows(
    documents: DataFrame, *extra_exprs: str, added: Sequence[str] = ()
) -> DataFrame:
    """Explode ``times`` and the index-aligned measures, preceded by the SQL ``extra_exprs``."""
    array_cols = _ARRAY_ELEMENT_NAMES | {f"{name}_values": name for name in added}
    return explode_aligned(documents.selectExpr(*extra_exprs, *array_cols), array_cols)


def parse_envelope(json_col: str, fields_ddl: str) -> Column:
    """Parse the given fields from the metadata envelope; return null if it is not an object."""
    return parse_fields(json_col, f"{ENVELOPE_KEY} STRUCT<{fields_ddl}>")[ENVELOPE_KEY]
