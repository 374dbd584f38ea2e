"""Allow or block pages by URL rules, falling back to boosted trees on lexical and suffix features.

All logic uses Spark SQL expressions. Classification needs no shuffle as long as the suffix
statistics are small enough to broadcast; otherwise the join is salted.

A null URL, or one without ``://``, has an empty host and path, matches no rule and is scored by the
trees like any other. URLs are never truncated. Duplicate rows are classified independently, and a
model trained without any blocked URLs allows everything.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from skyledger.llm import boosting
from skyledger.operators.lookup import lookup
from skyledger.sources.scratch import materialize_with_metrics

_CHAR_FREQUENCIES_SQL = """transform(array_distinct(split(url, '')),
    c -> try_divide(length(url) - length(replace(url, c)), length(url)))"""
_ENTROPY_SQL = f"aggregate({_CHAR_FREQUENCIES_SQL}, 0D, (bits, p) -> bits - coalesce(p * log2(p), 0))"

# Lengths are log-scaled and ratios are binned so that the trees get small integer features.
LEXICAL_FEATURES = {
    "url_length": "4 * log2(1 + length(url))",
    "host_length": "8 * log2(1 + length(host))",
    "host_labels": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "host_digit_ratio": "20 * try_divide(regexp_count(host, '[0-9]'), length(host))",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "20 * try_divide(regexp_count(url, '[0-9]'), length(url))",
    "entropy": f"8 * {_ENTROPY_SQL}",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&;]+')",
    "escapes": "regexp_count(url, '%[0-9A-Fa-f]{2}')",
}
# The top-level domain and the file extension, prefixed so that they can share one lookup table.
_SUFFIXES = {
    "domain": "concat('domain:', substring_index(host, '.', -1))",
    "extension": r"concat('extension:', lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})\\z')))",
}
FEATURES = (
    *LEXICAL_FEATURES,
    *(
        f"{suffix}_{statistic}"
        for suffix in _SUFFIXES
        for statistic in ("blocked", "frequency")
    ),
)
# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_PRIOR_URLS = 20
# The feature is this baseline plus the difference from the overall rate, in percentage points.
_USUALLY_BLOCKED = 100


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    suffixes: DataFrame
    trees: boosting.Ensemble


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?``, ``#`` or the end, lower-casing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def train(
    labelled_urls: DataFrame,
    params: boosting.BoostingParams = boosting.BoostingParams(),
) -> UrlModel:
    """Train a model on (url, blocked) rows, ignoring those whose boolean label is null."""
    examples = _parse_urls(
        labelled_urls.filter("blocked IS NOT NULL"), col("blocked").alias("label")
    )
    suffix_counts, metrics = materialize_with_metrics(
        examples.select(explode(array(*_SUFFIXES)).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(expr("count(*) AS urls"), expr("count_if(label) AS blocked")),
        share="coalesce(sum(blocked) / sum(urls), 0)",
    )
    excess_rate_sql = f"(blocked - urls * {metrics['share']}D) / (urls + {_PRIOR_URLS})"
    suffix_stats = suffix_counts.selectExpr(
        "suffix",
        f"int(round({_USUALLY_BLOCKED} + 100 * {excess_rate_sql})) AS blocked",
        "int(2 * log2(1 + urls)) AS frequency",
    )
    return UrlModel(
        suffix_stats,
        boosting.fit(_add_features(examples, suffix_stats), FEATURES, params),
    )


def extract_url_features(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Return each ``url`` with the ``FEATURES`` columns used by the model."""
    return _add_features(_parse_urls(pages), model.suffixes).select("url", *FEATURES)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, score) for each (page_id, url) row.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    ``rule`` is null and the page is blocked if the model's ``score`` exceeds 0.5.
    """
    classified = _classify_parsed_urls(_parse_urls(pages, col("page_id")), model, rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def filter_allowed_pages(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    classified = _classify_parsed_urls(
        _parse_urls(pages, struct("*").alias("page")), model, rules
    )
    return classified.filter("verdict = 'allow'").select("page.*")


def _parse_urls(pages: DataFrame, *passthrough_cols: Column) -> DataFrame:
    return pages.select(
        *passthrough_cols,
        coalesce("url", lit("")).alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    ).withColumns({name: expr(sql) for name, sql in _SUFFIXES.items()})


def _add_features(parsed: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns."""
    lexical_cols = {
        name: expr(f"coalesce(int({sql}), 0)") for name, sql in LEXICAL_FEATURES.items()
    }
    for suffix in _SUFFIXES:
        blocked_col = f"{suffix}_blocked"
        frequency_col = f"{suffix}_frequency"
        renamed_stats = suffix_stats.toDF(suffix, blocked_col, frequency_col)
        parsed = lookup(parsed, renamed_stats, [suffix], spread_by="url", how="left")
        parsed = parsed.fillna({blocked_col: _USUALLY_BLOCKED, frequency_col: 0})
    return parsed.withColumns(lexical_cols)


def _classify_parsed_urls(
    parsed: DataFrame, model: UrlModel, rules: Sequence[Rule]
) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        outcome = lit([rule.host + rule.path, rule.verdict])
        return when(in_domain & col("path").startswith(rule.path), outcome)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    model_verdict = expr("if(score > 0.5, 'block', 'allow')")
    return (
        _add_features(parsed, model.suffixes)
        .withColumns({"score": model.trees.probability(), "ruled": rule_match})
        .withColumn("rule", col("ruled")[0])
        .withColumn("verdict", coalesce(col("ruled")[1], model_verdict))
    )
