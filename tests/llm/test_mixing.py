import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from skyledger.llm import queries
from skyledger.llm.mixing import Mixture, MixConfig, cyclic_weights
from skyledger.llm.splitting_tree import (
    allocate_shard_quotas,
    sample_multivariate_hypergeometric,
)
from tests.llm.corpus import (
    run_duckdb_query,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"
SMALL_RECIPE = MixConfig(block_words=20, shard_blocks=25)


def compute_capped_targets(sizes, weights):
    """Compute per-source targets, redistributing the excess until no target exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts = expr("array(3L, 0L, 5L, 2L)")
    sample = sample_multivariate_hypergeometric(counts, expr("4L"), col("id"))
    frequencies = Counter(
        tuple(row[0]) for row in spark.range(20_000).select(sample).collect()
    )
    assert len(frequencies) == 11
    for (a, empty_category, b, c), frequency in frequencies.items():
        probability = comb(3, a) * comb(5, b) * comb(2, c) / comb(10, 4)
        assert (
            empty_category == 0
            and a + b + c == 4
            and frequency / 20_000 == pytest.approx(probability, abs=0.012)
        )


def test_large_population_samples_have_expected_mean_and_variance(spark):
    counts = expr("array(4000L, 11999996000L)")
    sample = sample_multivariate_hypergeometric(counts, expr("6000000000L"), col("id"))[
        0
    ]
    mean, variance = spark.range(2000).agg(avg(sample), F.variance(sample)).first()
    assert mean == pytest.approx(2000, abs=3) and variance == pytest.approx(
        1000, rel=0.12
    )


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_allocates_exact_quotas_to_balanced_shards(spark, shards):
    quotas = {"a": 1000, "b": 1, "c": 0, "d": 333}
    allocations_df = allocate_shard_quotas(
        table(spark, "source string, quota long", quotas.items()), shards, seed=1
    )
    draws_by_source = defaultdict(list)
    shard_totals = Counter()
    for source, shard, start, blocks in allocations_df.collect():
        draws_by_source[source] += range(start, start + blocks)
        shard_totals[shard] += blocks
    assert all(
        sorted(draws_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert sorted(shard_totals) == list(range(shards))
    assert max(shard_totals.values()) - min(shard_totals.values()) <= 1


def test_mixture_meets_capped_targets_with_balanced_shuffled_shards(
    spark, without_broadcast
):
    rng = random.Random(0)
    sources = ["big"] * 300 + ["mid"] * 100 + ["tiny"] * 5 + [None] * 60
    rows = [
        (n, source, generate_text(rng, rng.randint(1, 12)))
        for n, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "mid", "no id"), (900, "void", None), (901, "void", " ")]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
        "shard", lit("stale")
    )
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    targets = compute_capped_targets(
        sizes, {"big": 1, "mid": 2, "tiny": 3, "void": 1, None: 2}
    )

    mixture = Mixture(docs, cyclic_weights(docs, [1, 2, 3]), SMALL_RECIPE)
    samples = mixture.shards().collect()
    usage = mixture.usage().collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    samples_by_shard = defaultdict(list)
    for sample in samples:
        words_by_source[sample.source] += len(sample.text.split())
        words_by_doc[sample.doc_id] += len(sample.text.split())
        samples_by_shard[sample.shard].append(sample)
    assert all(
        abs(words_by_source[source] - target) <= 12
        for source, target in targets.items()
    )
    assert words_by_source["tiny"] == 3 * sizes["tiny"]
    assert len(samples_by_shard) == mixture.shard_count > 4
    for shard in samples_by_shard.values():
        assert [sample.position for sample in shard] == list(range(len(shard)))
        assert 350 < sum(len(sample.text.split()) for sample in shard) < 550

    source_by_doc = {doc_id: source for doc_id, source, _ in rows}
    reported_words = Counter()
    for row in usage:
        assert row.target == pytest.approx(targets[source_by_doc[row.doc_id]])
        assert row.taken <= 3 * row["size"]
        reported_words[row.doc_id] += row.taken
    assert len(usage) == len(rows) and reported_words == words_by_doc

    rerun_df = Mixture(
        docs.repartition(5), cyclic_weights(docs, [1, 2, 3]), SMALL_RECIPE
    ).shards()
    assert Counter(rerun_df.collect()) == Counter(samples)


def test_excludes_sources_without_valid_weight(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, source, "a b") for n, source in enumerate("abcde")],
    )
    weights = [
        ("a", 0.5),
        ("a", 0.5),
        ("b", None),
        ("c", -1.0),
        ("d", float("nan")),
        ("z", 9.0),
    ]
    usage = sorted(
        Mixture(docs, table(spark, WEIGHTS_SCHEMA, weights)).usage().collect()
    )
    assert [(row.target, row.taken) for row in usage] == [(6, 6)] + [(0, 0)] * 4


def test_empty_table_returns_empty_mixture(spark):
    docs = table(spark, DOCUMENTS_SCHEMA, [])
    mixture = Mixture(docs, cyclic_weights(docs, [1]))
    assert not mixture.shards().collect() and not mixture.usage().collect()


def test_report_matches_targets_without_python_udfs(spark, data_root):
    rows = run_duckdb_query(
        data_root / "sf0.01", "SELECT doc_id, source, text FROM documents"
    )
    docs = {doc_id: (source, text) for doc_id, source, text in rows}
    sizes = Counter()
    max_doc_words = Counter()
    sampled_words = Counter()
    for source, text in docs.values():
        sizes[source] += len(text.encode().split())
        max_doc_words[source] = max(max_doc_words[source], len(text.encode().split()))
    targets = compute_capped_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted(sizes))}
    )

    report = queries.source_mix(spark, str(data_root / "sf0.01"))
    for row in report.collect():
        source, text = docs.pop(row.doc_id)
        assert row[1:3] == (len(text.encode().split()), sizes[source])
        assert row.target == pytest.approx(targets[source])
        sampled_words[source] += row.taken
    assert not docs and all(
        abs(sampled_words[s] - targets[s]) <= max_doc_words[s] / 2 for s in sizes
    )
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
