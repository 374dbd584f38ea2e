"""Chat template rendering, loss masking and parsing in Spark SQL.

Each turn is rendered as ``<|im_start|>{role}\\n{text}<|im_end|>\\n``. To prevent marker injection,
escaping adds a backslash wherever ``<`` and ``|`` are separated by zero or more backslashes, and
unescaping removes it. Other text is unchanged. Roles are percent-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
)

from skyledger.functions.binding import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_turns(
    turns_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per conversation: ``keys``, ``aggregates``, n_turns, formatted and loss_mask.

    ``turns_df`` must contain the keys and (depth, role, text). Turns are sorted by those columns,
    nulls last. The mask lists the assistant's texts as zero-based, half-open (start, end) UTF-8
    byte ranges of ``formatted``. Null roles and texts are treated as empty strings.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(lit(TURN_START), url_encode(role), lit("\n"))
    window = Window.partitionBy(*keys).orderBy(
        *map(asc_nulls_last, ("depth", "role", "text"))
    )
    turn_bytes = octet_length("head") + octet_length("body") + len(TURN_END)
    end = F.sum(turn_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - len(TURN_END)
    turn = struct(
        "end",
        expr("end - octet_length(body) AS start"),
        (role == TRAINED_ROLE).alias("trained"),
        concat("head", "body", lit(TURN_END)).alias("rendered"),
    )
    return (
        turns_df.withColumns({"head": header, "body": escape(text)})
        .withColumn("end", end)
        .groupBy(*keys)
        .agg(*aggregates, sort_array(collect_list(turn)).alias("turns"))
        .selectExpr(
            "* EXCEPT (turns)",
            "bigint(size(turns)) AS n_turns",
            "array_join(turns.rendered, '') AS formatted",
            "transform(filter(turns, t -> t.trained), t -> struct(t.start, t.end)) AS loss_mask",
        )
    )


def parse(formatted: Column | str) -> Column:
    """Parse a formatted conversation into an array of (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role_and_body = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return let(
            role_and_body,
            lambda parts: struct(
                url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
            ),
        )

    turns = F.filter(split(formatted, re.escape(TURN_END)), lambda turn: turn != "")
    return transform(turns, parse_turn)


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each span in the loss mask."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_mask, lambda s: data.substr(s["start"] + 1, s["end"] - s["start"])
        )

    return transform(
        let(formatted.cast("binary"), slice_spans), lambda b: unescape(b.cast("string"))
    )
