"""Registry of the jobs that can be run by name.

Each job takes a Spark session and the folder of input tables and returns a DataFrame. Jobs that
read bronze or write data also take a ``warehouse``. If it is omitted, bronze is read from the input
history table, and writes go to a temporary warehouse in shared storage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from skyledger.audits import (
    cleaning,
    coverage,
    deployment,
    landed_files,
    loads,
    revisions,
    rules,
    series,
)
from skyledger.layers import bronze, gold, landing, silver
from skyledger.learning import humidity, next_day, normals, odd_days, zones
from skyledger.plans import (
    batches,
    bootstrap,
    compaction,
    daily,
    object_store,
    publishing,
    refresh,
    reloads,
    replay,
    restore,
    rollback,
    rollout,
)
from skyledger.reports import dashboards, distribution, hourly, regions, trends
from skyledger.streaming import layers, monitors

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "The daily path": [
        daily.daily_run,
        landing.landing_ingest,
        bronze.bronze_load_day,
        silver.silver_hourly,
        silver.silver_checks,
        gold.gold_daily,
        refresh.gold_checks,
        refresh.gated_refresh,
    ],
    "Loads and upkeep": [
        bootstrap.warehouse_bootstrap,
        reloads.landing_backfill,
        reloads.retriggered_loads,
        reloads.bronze_load_resume,
        batches.bronze_append_batches,
        batches.silver_upsert,
        batches.gold_incremental_refresh,
        refresh.silver_only_refresh,
        publishing.gold_publish_with_quarantine,
        publishing.gold_report_export,
        compaction.bronze_compaction,
        compaction.landing_compaction,
        restore.silver_to_documents,
        object_store.object_store_publish,
    ],
    "Repairs and changes": [
        replay.quarantine_replay,
        rollback.bad_file_rollback,
        rollout.new_measure_rollout,
    ],
    "Audits": [
        deployment.full_check_suite,
        deployment.data_dictionary,
        loads.fetch_retry_outcomes,
        landed_files.landing_file_audit,
        landed_files.landing_missing_partitions,
        landed_files.envelope_audit,
        landed_files.landing_schema_drift,
        loads.load_metrics,
        loads.landing_bronze_reconcile,
        loads.file_lineage,
        loads.city_freshness,
        loads.load_lateness,
        coverage.approx_load_coverage,
        rules.declared_checks,
        cleaning.bronze_row_accounting,
        cleaning.silver_null_fallback,
        cleaning.unexpected_cities,
        cleaning.repeated_hours,
        cleaning.out_of_range_readings,
        cleaning.incomplete_days,
        cleaning.layer_preview,
        revisions.reading_versions,
        revisions.gold_restatements,
        revisions.forecast_drift_by_lead,
        series.hourly_gaps,
        series.refetch_plan,
        series.spikes_and_flatlines,
        series.coordinate_history,
    ],
    "Reports": [
        dashboards.gold_newest_first,
        gold.gold_as_of,
        dashboards.city_scorecard,
        dashboards.monthly_rollup,
        dashboards.daily_city_ranking,
        dashboards.map_grid_daily,
        trends.rolling_week_trend,
        trends.diurnal_profile,
        trends.heat_spells,
        trends.dew_point_daily,
        trends.monthly_degree_days,
        hourly.gap_filled_hours,
        hourly.readings_in_utc,
        hourly.union_feeds,
        regions.metro_areas,
        regions.neighbour_check,
        regions.neighbour_gap_fill,
        distribution.approx_reading_quantiles,
        distribution.audit_sample,
    ],
    "Models": [
        normals.clipped_normals,
        normals.daily_cycle_fit,
        next_day.next_day_forecast,
        humidity.humidity_imputation,
        zones.climate_zones,
        odd_days.odd_day_detection,
    ],
    "Streams": [
        layers.stream_landing_to_bronze,
        layers.stream_silver_upsert,
        layers.stream_gold_daily,
        layers.stream_replay_filter,
        monitors.stream_load_monitor,
        monitors.stream_load_bursts,
        monitors.stream_day_completion,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for group in GROUPS.values() for job in group}

# These jobs return results even if checks fail. A row matching the condition indicates a failure.
FAILURE_CONDITIONS: dict[Job, str] = {
    silver.silver_checks: "NOT passed",
    refresh.gold_checks: "NOT passed",
    refresh.gated_refresh: "status = 'failed'",
    deployment.full_check_suite: "NOT passed",
    rules.declared_checks: "status = 'fail'",
}
