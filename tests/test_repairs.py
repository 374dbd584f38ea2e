"""Test replays, rollbacks, measure rollouts and object store publishing, with crashes and reruns."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from skyledger import catalog, schemas
from skyledger.audits import deployment
from skyledger.layers import bronze, gold, silver
from skyledger.plans import compaction, publishing, replay, rollback, rollout
from skyledger.plans.batches import Batch
from skyledger.plans.object_store import ObjectStoreWarehouse
from skyledger.plans.refresh import build_refresh_run
from skyledger.sources.folders import Folder
from skyledger.sources.tables import AppendTable
from skyledger.sources.warehouse import Warehouse
from tests.rows import (
    DAY,
    make_bronze_df,
    make_cities_df,
    city,
    make_weather_json,
    files_of,
    make_hourly_times,
    make_landing_file,
    reading,
    make_df,
    parse_utc,
    values,
    write_feed,
)
from tests.stops import stopped_at

LATER = "2024-04-01 00:00"
FIRST, SECOND, THIRD = make_hourly_times(count=3)


def test_interrupted_replay_releases_each_repaired_file_once(
    spark, warehouse, tmp_path
):
    # The truncated and mistyped documents are synthetic test data.
    valid_file = make_landing_file(make_weather_json())
    unknown_city_file = make_landing_file(make_weather_json(), "birch")
    repaired_file = make_landing_file("{", stamp="1")
    still_invalid_file = make_landing_file("{", stamp="2")
    repairs = [
        (repaired_file, make_weather_json([SECOND])),
        (still_invalid_file, make_weather_json([1])),
        (valid_file, make_weather_json([THIRD])),
    ]
    data_dir = write_feed(
        tmp_path,
        cities=[city("alder")],
        city_additions=[city("birch", 1.0, 2.0), city("alder", 5.0, 5.0)],
        landing_files=[
            valid_file,
            unknown_city_file,
            repaired_file,
            still_invalid_file,
        ],
        landing_repairs=[
            file
            | {
                "repair_id": repair_id,
                "content": content,
                "repaired_at": parse_utc(LATER),
            }
            for repair_id, (file, content) in enumerate(repairs)
        ],
    )
    with stopped_at(replay, "_append_released"):
        replay.quarantine_replay(spark, str(data_dir), warehouse)
    released_df = replay.quarantine_replay(spark, str(data_dir), warehouse)

    assert values(released_df, "city", "time", "latitude", "reason") == [
        ("alder", SECOND, 10.0, "malformed"),
        ("birch", FIRST, 1.0, "unknown_city"),
    ]
    assert replay.quarantine_replay(spark, str(data_dir), warehouse).isEmpty()
    assert warehouse.bronze.read().count() == 3
    quarantined = values(bronze.quarantine(warehouse).read(), "file_path", "reason")
    assert quarantined == [(still_invalid_file["file_path"], "mistyped")]


def test_interrupted_rollback_restores_superseded_readings_from_archive(
    spark, warehouse
):
    bad_rows = [
        reading(FIRST, 25.0, loaded=LATER, source_file="bad"),
        reading(SECOND, -99.9, None, loaded=LATER, source_file="bad"),
        reading(FIRST, city="birch", source_file="bad"),
    ]
    good_rows = [reading(FIRST, 60.0), reading(THIRD, 70.0, source_file=None)]
    warehouse.bronze.append(
        make_bronze_df(spark, bad_rows + bad_rows + good_rows), "all"
    )
    compaction.compact_bronze(warehouse, parse_utc("2025-01-01 00:00"))
    gold.build(warehouse)
    for crash_point in [(AppendTable, "append"), (gold, "build")]:
        with stopped_at(*crash_point):
            rollback.roll_back_files(warehouse)
        assert values(warehouse.gold.read(), "city") == ["alder", "birch"]

    for _ in range(2):
        daily_df = rollback.bad_file_rollback(spark, "unused", warehouse)
        assert values(daily_df, "city", "avg_temp_celsius", "restored_records") == [
            ("alder", 65.0, 1)
        ]
        assert (
            values(rollback.withdrawn_rows(warehouse).read(), "source_file")
            == ["bad"] * 6
        )

    rollback.roll_back_files(
        warehouse, make_df(spark, "source_file", ("a.json",), ("unknown",))
    )
    assert values(warehouse.gold.read(), "avg_temp_celsius") == [70.0]


def test_new_measure_propagates_to_all_layers_and_persists(spark, warehouse):
    def make_cloud_cover_file(times, cloud_cover, **file_kwargs):
        content = json.loads(make_weather_json(times))
        content["hourly"]["cloud_cover"] = cloud_cover
        return make_landing_file(json.dumps(content), at=LATER, **file_kwargs)

    cities_df = make_cities_df(spark, "alder", "birch")
    warehouse.bronze.append(make_bronze_df(spark, [reading(f"{DAY}T23:00")]), "history")
    gold.build(warehouse)
    history_files = set(warehouse.bronze.read().inputFiles())
    files = [
        make_cloud_cover_file(make_hourly_times(count=6), [10, "20", 15.01, True, None])
    ]
    files += [make_cloud_cover_file([FIRST], 7, city="birch")]
    for _ in range(2):
        rollout.roll_out(
            warehouse, rollout.CLOUD_COVER, files_of(spark, files), cities_df
        )

    added_columns = ["min_cloud_pct", "max_cloud_pct", "avg_cloud_pct", "cloud_count"]
    assert warehouse.gold.read().columns == schemas.GOLD.names + added_columns
    assert values(warehouse.gold.read(), "record_count", *added_columns) == [
        (1, None, None, None, 0),
        (7, 10.0, 15.01, 12.51, 2),
    ]
    assert history_files < set(warehouse.bronze.read().inputFiles())
    assert warehouse.bronze.read().count() == 8

    reopened = Warehouse(spark, warehouse.root.uri, warehouse.databases)
    bronze.load(
        reopened,
        files_of(spark, [make_cloud_cover_file([FIRST], [99], city="birch")]),
        cities_df,
    )
    compaction.compact_bronze(reopened, parse_utc("2999-01-01 00:00"))
    build_refresh_run(reopened, cities_df).execute()
    catalog.register_all(reopened)
    assert silver.published(reopened).columns == [*schemas.SILVER.names, "cloud_cover"]
    exported_df = publishing.gold_report_export(spark, "unused", reopened)
    assert values(exported_df, "avg_cloud_pct") == [12.51, 99.0]


@pytest.mark.parametrize(
    "measure", [("city", "c", "u"), ("x", "temp", "celsius"), ("a b", "c", "u")]
)
def test_add_measure_rejects_invalid_or_conflicting_names(warehouse, measure):
    with pytest.raises(ValueError):
        warehouse.add_measure(schemas.Measure(*measure))


def test_object_store_publish_is_atomic_without_renames(spark, folder):
    root = Path(urlparse(folder.uri).path)
    store = ObjectStoreWarehouse(folder)
    store.publish(
        Batch(make_bronze_df(spark, [reading(), reading(city="birch")]), "history")
    )
    batch = Batch(
        make_bronze_df(spark, [reading(temp=5.0, loaded=LATER), reading(None)]), "batch"
    )

    for call_number in (2, 4):
        with stopped_at(Folder, "write_text_in_place", call_number):
            store.publish(batch, DAY)
        for file in root.glob("*/*/data/*.parquet"):
            if not (file.parents[2] / "done" / file.parents[1].name).exists():
                file.write_bytes(file.read_bytes()[:20])
        assert store.bronze().count() == 2 and values(
            store.gold(), "avg_temp_celsius"
        ) == [20, 20]
    for _ in range(2):
        ObjectStoreWarehouse(folder).publish(batch, DAY)

    assert len(list(root.glob("bronze/batch.*"))) == 2
    assert values(store.gold(), "avg_temp_celsius") == [5, 20]
    assert values(store.log(), *store.log().columns) == [
        (0, None, 2, 2, 2, parse_utc(f"{DAY} 00:30")),
        (1, DAY, 4, 2, 2, parse_utc(LATER)),
    ]


def test_data_dictionary_preserves_descriptions_across_loads_and_rebuilds(
    spark, warehouse
):
    gold.build(warehouse)
    rows = [reading(), reading(), reading(SECOND, city=None), reading("", float("nan"))]
    warehouse.bronze.append(make_bronze_df(spark, rows), "load")
    gold.refresh_incremental(warehouse)
    entries = deployment.data_dictionary(spark, "unused", warehouse).collect()

    for layer, column_count, row_count in [
        ("bronze", 8, 4),
        ("silver", 10, 2),
        ("gold", 12, 2),
    ]:
        layer_entries = sorted(entry for entry in entries if entry.layer == layer)
        assert [entry.position for entry in layer_entries] == list(
            range(column_count + 1)
        )
        assert {entry.row_count for entry in layer_entries} == {row_count}
        assert (
            len({entry.description for entry in layer_entries} - {None, ""})
            == column_count + 1
        )
        assert layer_entries[0].description.startswith("One row per") and set(
            layer_entries[0][5:]
        ) == {None}
    profiles = {(entry.layer, entry.column_name): entry[6:] for entry in entries}
    assert profiles["bronze", "time"] == ("string", 0, 0, 3)
    assert profiles["bronze", "temperature_2m"] == ("double", 0, 0, 2)
    assert profiles["silver", "city"] == ("string", 2, 1, 1)
    assert profiles["silver", "recorded_at"] == ("timestamp_ntz", 1, 0, 2)
    assert profiles["gold", "record_count"] == ("bigint", 1, 0, 1)


def test_run_all_checks_raises_when_warehouse_is_not_deployed(spark, warehouse):
    with pytest.raises(deployment.NotDeployedError):
        deployment.run_all_checks(warehouse, make_cities_df(spark, "alder"))
