"""Test atomic table writes and warehouse state recovery."""

from datetime import date
from unittest import mock

import pytest
from pyspark import SparkContext, TaskContext

from skyledger import catalog, schemas
from skyledger.layers import gold
from skyledger.plans.bootstrap import bootstrap, list_layers, warehouse_bootstrap
from skyledger.session import session_settings, apply_default_settings
from skyledger.sources import scratch
from skyledger.sources.feed import HISTORY
from skyledger.sources.tables import (
    AppendTable,
    ForeignTableError,
    PartitionedTable,
    SnapshotTable,
)
from skyledger.sources.warehouse import LAYERS, Databases, Warehouse
from tests.rows import make_bronze_df, reading, make_df, values, write_feed, write_table

SCHEMA = schemas.table(
    schemas.column("x", schemas.BIGINT), schemas.column("day", schemas.DATE)
)
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def rows(spark):
    return make_df(spark, "x day", (1, FIRST), (2, SECOND))


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame that fails in one task after others have written their rows."""
    failing_expr = "if(id = 99, raise_error('task failed'), id) AS x"
    return spark.range(100).selectExpr(failing_expr, f"DATE'{FIRST}' AS day")


def test_append_is_idempotent_per_part(warehouse, rows):
    table = warehouse.table(AppendTable, "bronze", "t", SCHEMA)
    assert [table.append(rows, part) for part in ("a", "a", "b")] == [2, 0, 2]
    assert values(table.read(), "x") == [1, 1, 2, 2]


@pytest.mark.parametrize(
    "kind, write, layout",
    [
        (AppendTable, AppendTable.append, {}),
        (SnapshotTable, SnapshotTable.replace, {}),
        (PartitionedTable, PartitionedTable.replace, {"partition_by": "day"}),
    ],
)
def test_failed_write_leaves_table_unchanged(
    warehouse, rows, failing_rows, kind, write, layout
):
    table = warehouse.table(kind, "bronze", "t", SCHEMA, **layout)
    write(table, rows, "good")
    with pytest.raises(Exception, match="task failed"):
        write(table, failing_rows, "bad")
    assert values(table.read(), "x") == [1, 2]
    assert table.has("good") and not table.has("bad")


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id AS x", f"DATE'{FIRST}' AS day"
    )
    table = warehouse.table(AppendTable, "bronze", "t", SCHEMA)
    assert table.append(df.mapInArrow(fail_on_first_attempt, df.schema), "a") == 50_000
    assert values(table.read(), "x") == list(range(50_000))


@pytest.mark.parametrize(
    "columns", [["x"], ["x", "day", "1 AS more"], ["int(x) AS x", "day"]]
)
def test_append_rejects_schema_mismatch(warehouse, rows, columns):
    with pytest.raises(schemas.SchemaMismatchError):
        warehouse.table(AppendTable, "bronze", "t", SCHEMA).append(
            rows.selectExpr(*columns), "a"
        )


def test_snapshot_is_not_published_when_audit_fails(warehouse, rows):
    table = warehouse.table(SnapshotTable, "gold", "t", SCHEMA)
    table.replace(rows)

    def fail_audit(staged_df):
        assert values(staged_df, "x") == [2] and values(table.read(), "x") == [1, 2]
        raise LookupError

    with pytest.raises(LookupError):
        table.replace(rows.filter("x = 2"), audit=fail_audit)
    assert values(table.read(), "x") == [1, 2]


def test_replace_overwrites_or_clears_only_specified_partitions(spark, warehouse, rows):
    table = warehouse.table(PartitionedTable, "silver", "t", SCHEMA, partition_by="day")
    table.replace(rows, "start")
    original_df = table.read()
    original_partitions = table.partitions()

    table.replace(make_df(spark, "x day", (20, SECOND)), "change")
    assert values(table.read(), "x") == [1, 20]
    assert table.partitions()[str(FIRST)] == original_partitions[str(FIRST)]
    assert [partition.uri for partition in table.superseded()] == [
        f"{table.folder.uri}/{original_partitions[str(SECOND)]}/day={SECOND}"
    ]

    table.replace(rows.limit(0), "clear", also_empty=[FIRST])
    assert values(table.read(), "x") == [20]
    assert values(original_df, "x") == [1, 2]


def test_build_does_not_overwrite_foreign_table(spark, warehouse):
    spark.sql(f"CREATE VIEW {warehouse.relation('gold')} AS SELECT 1 AS theirs")
    with pytest.raises(ForeignTableError):
        gold.build(warehouse)


def test_database_names_are_trimmed_and_never_prefixed():
    databases = Databases(bronze=None, silver=" staging ", gold="marts")
    assert [databases.of(layer) for layer in LAYERS] == [
        "weather_raw",
        "staging",
        "marts",
    ]
    with pytest.raises(ValueError):
        Databases(gold="two words").of("gold")


def test_register_all_restores_warehouse_in_empty_catalog(spark, warehouse, tmp_path):
    history_path = tmp_path / "it's history.parquet"
    write_table(history_path, HISTORY, [reading()])
    bootstrap(warehouse, str(history_path))
    warehouse.bronze.append(make_bronze_df(spark, [reading(city="birch")]), "more")
    for layer in LAYERS:
        for table in spark.catalog.listTables(warehouse.databases.of(layer)):
            relation_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {relation_type} {table.database}.{table.name}")

    reopened = Warehouse(spark, warehouse.root.uri, warehouse.databases)
    catalog.register_all(reopened)
    row_counts = values(list_layers(reopened), "layer", "row_count")
    assert row_counts == [("bronze", 2), ("gold", 1), ("silver", 2)]

    bootstrap(reopened, str(history_path))
    assert values(list_layers(reopened), "row_count") == [2, 2, 2]


@pytest.mark.usefixtures("usual_names")
def test_repeated_bootstrap_preserves_bronze_table_and_loaded_rows(spark, tmp_path):
    data_dir = str(write_feed(tmp_path, raw_weather_hourly=[reading()]))
    warehouse_bootstrap(spark, data_dir)
    Warehouse.named(spark, Databases()).bronze.append(
        make_bronze_df(spark, [reading()]), "again"
    )

    layer_summary = values(
        warehouse_bootstrap(spark, data_dir), "layer", "kind", "row_count"
    )
    assert layer_summary == [
        ("bronze", "table", 2),
        ("gold", "table", 1),
        ("silver", "view", 1),
    ]
    with pytest.raises(ForeignTableError):
        bootstrap(Warehouse(spark, f"{tmp_path}/elsewhere"))


def test_all_layer_columns_have_catalog_descriptions(spark, warehouse):
    bootstrap(warehouse)
    for layer in LAYERS:
        columns = spark.catalog.listColumns(warehouse.relation(layer))
        assert all(column.description for column in columns)


def test_materialize_writes_to_shared_checkpoint_dir(spark, rows):
    paths = scratch.materialize(rows).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(sparkContext=mock.Mock(SparkContext, master="yarn"))
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(mock_spark)


def test_defaults_do_not_override_explicit_session_settings(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {key: "5"}):
        apply_default_settings(spark, {key: "9"})
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
