"""Roll back the rows loaded from bad files, restoring the readings they superseded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from skyledger.functions.numbers import finite_sql
from skyledger.layers import gold, silver
from skyledger.layers.city_days import prune_to_city_days
from skyledger.operators.latest import greatest_row
from skyledger.operators.lookup import fits_broadcast, lookup
from skyledger.sources.feed import Feed
from skyledger.sources.formats import read_parquet, write_files
from skyledger.sources.scratch import materialize_with_metrics
from skyledger.sources.sizing import materialize_with_sized_tasks, sized_tasks
from skyledger.sources.tables import AppendTable
from skyledger.sources.warehouse import Warehouse

_WRITE_LABEL = "rollback"
# Hidden folder in a rewritten bronze version that stages removed rows for the withdrawn_rows table.
_WITHDRAWN_ROWS_PATH = "_withdrawn/rows"
_BLOOM_FILTER_WORDS = 1 << 20


def withdrawn_rows(warehouse: Warehouse) -> AppendTable:
    """Sync and return the table of rolled-back bronze rows, including interrupted rollbacks."""
    bronze = warehouse.bronze
    table = warehouse.table(AppendTable, "bronze", "withdrawn_rows", bronze.schema)
    for version in _list_rollback_versions(warehouse):
        if not table.has(version):
            table.append(
                read_parquet(
                    bronze.folder / version / _WITHDRAWN_ROWS_PATH, bronze.schema
                ),
                version,
            )
    return table


def _list_rollback_versions(warehouse: Warehouse) -> list[str]:
    """List the bronze versions written by rollbacks, oldest first."""
    return [
        version
        for version in warehouse.bronze.folder.names()
        if version.endswith(_WRITE_LABEL)
    ]


def find_bad_files(bronze_rows: DataFrame) -> DataFrame:
    """Return each ``source_file`` that contains a finite but out-of-range reading."""
    renamed_df = bronze_rows.withColumnsRenamed(
        {raw: new for new, raw in silver.BRONZE_COLUMN_NAMES.items()}
    )
    is_out_of_range = " OR ".join(
        f"{finite_sql(name)} AND NOT {silver.plausible_range_sql(name)}"
        for name in silver.MEASURES
    )
    return renamed_df.filter(is_out_of_range).select("source_file").dropna().distinct()


def roll_back_files(warehouse: Warehouse, files: DataFrame | None = None) -> None:
    """Withdraw all rows of each ``source_file`` (by default, the bad files) and rebuild gold.

    A single rename commits the new bronze version and the withdrawn rows, and gold stays readable
    until it is replaced. Repeating the call completes an interrupted rollback. Archived rows return
    to bronze, since deduplication may select them again. Loads must not run concurrently.
    """
    bronze_table = warehouse.bronze
    bronze_df = bronze_table.read_with_archive()
    if files is None:
        target_files_df = find_bad_files(bronze_df)
    else:
        target_files_df = (
            bronze_df.select("source_file")
            .distinct()
            .join(files, "source_file", "left_semi")
        )
    flags_df, metrics = materialize_with_metrics(
        target_files_df.withColumn("goes", lit(True)), files="count(*)"
    )
    if metrics["files"]:
        with sized_tasks(bronze_df), bronze_table.rewritten(
            _WRITE_LABEL
        ) as staging_dir:
            flagged_df = _flag_withdrawn_rows(
                bronze_table.as_stored(bronze_df), flags_df
            ).fillna({"goes": False})
            write_files(flagged_df, staging_dir / "remaining", partition_by="goes")
            (staging_dir / _WITHDRAWN_ROWS_PATH).parent.make()
            (staging_dir / "remaining/goes=true").make().move_to(
                staging_dir / _WITHDRAWN_ROWS_PATH
            )

    withdrawn_rows(warehouse)
    latest_version = _list_rollback_versions(warehouse)[-1:]
    if latest_version and not warehouse.gold.has(*latest_version):
        gold.build(warehouse, *latest_version)


def _flag_withdrawn_rows(bronze_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Left-join ``bronze_df`` to ``flags_df``, the files flagged for rollback.

    If there are too many files to broadcast, a Bloom filter avoids shuffling most unmatched rows.
    """

    def join_flags(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("row_hash", xxhash64(*df.columns))
        joined_df = lookup(
            hashed_df, flags_df, ["source_file"], spread_by="row_hash", how="left"
        )
        return joined_df.drop("row_hash")

    if fits_broadcast(flags_df):
        return join_flags(bronze_df)
    word_index = pmod(xxhash64("source_file"), lit(_BLOOM_FILTER_WORDS))
    bit_mask = expr("shiftleft(1L, pmod(hash(source_file), 64))")
    bloom_df = broadcast(
        flags_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    might_contain = [word_index == col("_word"), bit_mask.bitwiseAND(col("_bits")) != 0]
    candidates_df, unmatched_df = (
        bronze_df.join(bloom_df, might_contain, how)
        for how in ("left_semi", "left_anti")
    )
    return join_flags(candidates_df).unionByName(unmatched_df, allowMissingColumns=True)


def count_restored_readings(warehouse: Warehouse) -> DataFrame:
    """For each gold row, count the readings that replaced a withdrawn reading."""
    added_measures = warehouse.measure_names
    precedence = [*silver.DEDUP_ORDER, *warehouse.measure_names]
    withdrawn_df = silver.usable(withdrawn_rows(warehouse).read(), added_measures)
    remaining_df = silver.usable(
        prune_to_city_days(withdrawn_df, warehouse.bronze.read()), added_measures
    )
    comparison_df = silver.per_reading(
        withdrawn_df.withColumn("gone", lit(True)).union(
            remaining_df.withColumn("gone", lit(False))
        ),
        greatest_row(precedence, where="gone").alias("before"),
        greatest_row(precedence, where="NOT gone").alias("now"),
    )
    restored_df = comparison_df.filter("before > now").select(
        *silver.CITY_DAY_KEY, "now.*"
    )
    return restored_df.groupBy(*gold.GRAIN).agg(count("*").alias("restored_records"))


def bad_file_rollback(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """Roll back the files that contain out-of-range readings and return the corrected gold."""
    warehouse = warehouse or Warehouse.over_history(Feed(spark, data_dir))
    gold.stored(warehouse)
    roll_back_files(warehouse, files)
    join_key = struct(*gold.GRAIN)
    restored_counts_df = count_restored_readings(warehouse).select(
        join_key.alias("grain"), "restored_records"
    )
    gold_df = warehouse.gold.read().join(
        restored_counts_df, join_key == col("grain"), "left"
    )
    return materialize_with_sized_tasks(
        gold_df.drop("grain").fillna({"restored_records": 0})
    )
