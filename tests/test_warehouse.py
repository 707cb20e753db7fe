"""Tests for the persisted warehouse: reruns, interruptions, incremental loads, corrections and maintenance."""

import re
import shutil
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from brackish.operators import sizes
from brackish.operators.integrity import IntegrityError
from brackish.session import session_settings
from brackish.sources.store import Draft, TableStore
from brackish.warehouse import (
    alerts,
    build,
    corrections,
    incremental,
    layers,
    maintenance,
    snapshot,
    views,
)
from brackish.warehouse.batch import Batch
from brackish.warehouse.layers import read_warehouse
from brackish.warehouse.recalibration import UNMATCHED_CORRECTIONS, correct_warehouse
from brackish.warehouse.staging import materialize_staged_readings
from tests.awkward import csv_field
from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    column,
    get_executed_plan,
    make_df,
    oxygen,
    make_reading,
    collect_rows,
)

READINGS = [
    make_reading(),
    make_reading(),
    make_reading(mooring="float", lease="0012", depth="1.234"),
    make_reading(waterbody="Other Bay", sensor="probe-2"),
    make_reading(units=None),
    make_reading(lease="pending", sensor="probe"),
    oxygen("27.004", timestamp=None),
    oxygen("75.005"),
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("warehouse")))
    with store.draft() as draft:
        tables = build.write_warehouse(
            draft, Batch.from_source(make_df(spark, READINGS, "readings"))
        )
        alerts.write_flags(draft, alerts.enrich_measurements(tables))
    return store


@pytest.fixture
def warehouse(spark, built, tmp_path):
    """Return a copy of the built warehouse that a test can safely modify."""
    return TableStore(spark, shutil.copytree(built.root, tmp_path / "copy"))


def make_delivery_df(spark, files: dict[int, list[tuple]]):
    lines = {
        file_id: ["header", *(",".join(map(csv_field, row)) for row in rows)]
        for file_id, rows in files.items()
    }
    rows = [
        (file_id, *line)
        for file_id in lines
        for line in enumerate(lines[file_id], start=1)
    ]
    return make_df(spark, rows, "reading_lines")


def published(store, operation, *args):
    with store.draft() as draft:
        return operation(draft, *args)


def stop(*_):
    raise InterruptedError


def test_rerun_overwrites_staged_and_quarantined_rows(spark, store):
    for _ in range(2):
        staged_df = materialize_staged_readings(
            store, make_df(spark, READINGS, "readings")
        )
    (quarantined_row,) = store.read(layers.QUARANTINE).collect()
    assert staged_df.count() == len(READINGS) - 1
    assert [tuple(fault) for fault in quarantined_row.faults] == [
        ("lease", "malformed"),
        ("sensor", "malformed"),
    ]


def test_normalization_drops_only_incomplete_rows_without_fan_out(spark, built):
    wide_rows = collect_rows(views.wide_view(read_warehouse(built)))
    assert len(wide_rows) == 6
    assert_same_rows(
        wide_rows, views.build_wide_from_source(make_df(spark, READINGS, "readings"))
    )
    assert collect_rows(built.read(layers.RECONCILIATION)) == [(7, 1, 6)]


def test_build_that_loses_rows_is_not_published(spark, warehouse, monkeypatch):
    original_fn = build.measurement_rows
    monkeypatch.setattr(
        build, "measurement_rows", lambda *args: original_fn(*args).limit(1)
    )
    with pytest.raises(
        IntegrityError, match="don't add up"
    ), warehouse.draft() as draft:
        build.write_warehouse(
            draft, Batch.from_source(make_df(spark, READINGS, "readings"))
        )
    assert read_warehouse(TableStore(spark, warehouse.root))["measurement"].count() == 6


def test_incremental_load_preserves_existing_rows_and_loads_each_file_once(
    spark, warehouse, monkeypatch
):
    before = {
        name: set(collect_rows(df)) for name, df in read_warehouse(warehouse).items()
    }
    lines_df = make_delivery_df(
        spark,
        {
            1: [
                make_reading(),
                oxygen(5, station="Cove", lease="12", sensor="gauge-1"),
            ],
            2: [("bad",)],
        },
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(incremental, "append_staged", stop)
        published(warehouse, incremental.append_files, lines_df)

    counts = published(warehouse, incremental.append_files, lines_df).collect()
    added_by_table = {row.table_name: row.n_added for row in counts if row.n_added}
    single_row_counts = dict.fromkeys(
        ["station", "location", "deployment", "model", "indicant", "alert"], 1
    )
    assert added_by_table == {**single_row_counts, "measurement": 2}
    assert all(
        before[name] <= set(collect_rows(df))
        for name, df in read_warehouse(warehouse).items()
    )
    assert set(
        column(published(warehouse, incremental.append_files, lines_df), "n_added")
    ) == {0}
    assert column(warehouse.read(layers.LOADED_FILES), "file_id") == ["1"]
    assert column(warehouse.read(layers.REJECTED_LINES), "file_id") == [2]


def test_incremental_load_checks_integrity_of_new_rows_only(
    spark, warehouse, monkeypatch
):
    fact_table = layers.destination("measurement")
    warehouse.save(
        fact_table,
        warehouse.read(fact_table).withColumn("u_id_fk", F.col("u_id_fk") + 100),
    )
    published(
        warehouse,
        incremental.append_files,
        make_delivery_df(spark, {1: [make_reading()]}),
    )

    original_fn = incremental.measurement_rows
    orphan_fk = F.col("dpt_id_fk") + 100
    monkeypatch.setattr(
        incremental,
        "measurement_rows",
        lambda *args: original_fn(*args).withColumn("dpt_id_fk", orphan_fk),
    )
    with pytest.raises(
        IntegrityError, match="^depth has 0 null, 0 repeated and 1 missing keys$"
    ):
        published(
            warehouse,
            incremental.append_files,
            make_delivery_df(spark, {2: [make_reading()]}),
        )


def test_corrections_preserve_ids_and_raise_revise_and_withdraw_flags(spark, warehouse):
    def correct_and_get_flags(value: str) -> tuple:
        corrections_df = make_df(
            spark,
            [oxygen(value), oxygen(1, timestamp=None), oxygen(1, depth=9)],
            "readings",
        )
        changes_df = published(
            warehouse,
            correct_warehouse,
            corrections_df.selectExpr("*", "1 AS file_id", "2 AS line_no"),
        )
        tables = read_warehouse(warehouse)
        stored_flags = (
            dict(collect_rows(tables[name].select("ind_id", "ind_value_p")))
            for name in ("indicant", "alert")
        )
        return (
            collect_rows(changes_df.select("indicator_change", "alert_change")),
            *stored_flags,
        )

    rows_before = collect_rows(
        read_warehouse(warehouse)["measurement"].drop("mes_value")
    )
    assert correct_and_get_flags("20") == (
        [("raised", "raised")],
        {1: 27, 3: 20},
        {2: 27, 4: 20},
    )
    assert correct_and_get_flags("20.004") == ([], {1: 27, 3: 20}, {2: 27, 4: 20})
    assert correct_and_get_flags("50") == (
        [("revised", "withdrawn")],
        {1: 27, 3: 50},
        {2: 27},
    )
    assert correct_and_get_flags("10") == (
        [("revised", "raised")],
        {1: 27, 3: 10},
        {2: 27, 5: 10},
    )
    assert_same_rows(
        read_warehouse(warehouse)["measurement"].drop("mes_value"), rows_before
    )
    assert warehouse.read(UNMATCHED_CORRECTIONS).count() == 2


def test_appended_indicators_get_unused_ids_and_same_load_timestamp(spark, warehouse):
    existing_rows = collect_rows(warehouse.read(layers.destination("indicant")))
    batch_df = make_df(
        spark, [("7.125", 1), ("6", 1)], "ind_value_p string, lc_id_fk int"
    )
    published(warehouse, alerts.append_rows, "indicant", batch_df)
    old_row, *new_rows = sorted(read_warehouse(warehouse)["indicant"].collect())
    assert [tuple(old_row)] == existing_rows and old_row.ind_timestamp is None
    assert [row.ind_id for row in new_rows] == [3, 4]
    assert {row.ind_value_p for row in new_rows} == {Decimal("7.13"), Decimal("6")}
    assert new_rows[0].ind_timestamp == new_rows[1].ind_timestamp > datetime(2024, 1, 1)


def test_deletions_are_idempotent(spark, warehouse):
    edits_df = make_df(
        spark,
        [(1, "delete_station", "Other Bay", "Ledge", None, None)],
        "warehouse_edits",
    )
    first_run_df, second_run_df = (
        published(warehouse, maintenance.apply_deletions, edits_df).filter(
            "n_deleted > 0"
        )
        for _ in range(2)
    )
    assert column(first_run_df, "table_name") == [
        "deployment",
        "location",
        "measurement",
        "station",
    ]
    assert second_run_df.isEmpty()


def test_validate_rekeys_reports_rejection_reasons(spark):
    rekeys = [(1, 2), (2, 9), (3, 9), (4, 1), (4, 8), (4, None), (99, 8)]
    edits_df = make_df(
        spark,
        [(n, "rekey_sensor", None, None, *rekey) for n, rekey in enumerate(rekeys)],
        "warehouse_edits",
    )
    validated_df = maintenance.validate_rekeys(
        spark.range(1, 5).toDF("sns_id"), edits_df
    ).select("serial_no", "refusal")
    assert dict(collect_rows(validated_df)) == {
        1: "serial_in_use",
        2: "serial_contested",
        3: "serial_contested",
        4: None,
    }


def test_corrections_are_idempotent(spark, store):
    existing_rows = [
        make_reading(value=1),
        make_reading(value=2),
        make_reading(depth=5),
        make_reading(depth=None),
    ]
    corrections.store_current_values(store, make_df(spark, existing_rows, "readings"))
    corrections_df = make_df(
        spark, [make_reading(value=None), make_reading(depth=9)], "readings"
    ).selectExpr("*", "1 file_id", "1 line_no")
    for expected_outcomes in (["inserted", "updated"], ["unchanged", "unchanged"]):
        assert (
            column(corrections.apply_corrections(store, corrections_df), "outcome")
            == expected_outcomes
        )
        assert dict(
            collect_rows(
                corrections.CURRENT_VALUES.read(store).select("depth", "value")
            )
        ) == {2: None, 5: 10, 9: 10}
    assert store.read(corrections.NULL_KEY_READINGS).count() == 1


def test_current_values_shuffle_excludes_name_keys_and_bounds_partition_size(
    spark, store, monkeypatch
):
    written_dfs, original_replace = {}, Draft.replace

    def spy_replace(draft: Draft, name: str, df):
        written_dfs[name] = df
        return original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", spy_replace)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 10)
    existing_df = make_df(
        spark, [make_reading(depth=depth) for depth in range(60)], "readings"
    )
    corrections_df = make_df(
        spark,
        [make_reading(depth=depth, value=1) for depth in range(55, 65)],
        "readings",
    )
    with session_settings(spark, LARGE_INPUT_CONF):
        corrections.store_current_values(store, existing_df)
        outcomes_df = corrections.apply_corrections(
            store, corrections_df.selectExpr("*", "1 file_id", "1 line_no")
        )
        for name, n_tasks in {
            corrections.CURRENT_VALUES.name: 6,
            corrections.OUTCOMES: 7,
        }.items():
            shuffles = re.findall(
                r"Exchange hashpartitioning\((.*), (\d+)\),",
                get_executed_plan(written_dfs[name]),
            )
            assert not any("station" in key for key, _ in shuffles)
            assert max(int(n) for _, n in shuffles) == n_tasks
    assert column(outcomes_df, "outcome") == ["inserted"] * 5 + ["updated"] * 5


def test_corrections_above_broadcast_threshold_read_only_affected_ranges(spark, store):
    timestamps = [datetime(2018, 6, 1) + timedelta(seconds=37 * n) for n in range(2000)]
    existing_rows = [
        make_reading(timestamp=ts, depth=depth)
        for ts in timestamps[:1500]
        for depth in (2, 5)
    ]
    corrections.store_current_values(store, make_df(spark, existing_rows, "readings"))
    corrections_df = make_df(
        spark, [make_reading(timestamp=ts) for ts in timestamps], "readings"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert (
            corrections._read_current_values(store, corrections_df)[0].count() == 1500
        )
        outcomes_df = corrections.apply_corrections(
            store, corrections_df.selectExpr("*", "1 file_id", "1 line_no")
        )
    assert column(outcomes_df, "outcome") == ["inserted"] * 500 + ["unchanged"] * 1500


def test_failed_refresh_preserves_previous_snapshot(spark, store):
    wide_df = views.build_wide_from_source(make_df(spark, READINGS, "readings"))
    snapshot.define_snapshot(store, wide_df)
    assert (
        snapshot.read_snapshot(store).dtypes == wide_df.dtypes
        and snapshot.read_snapshot(store).isEmpty()
    )
    snapshot.refresh_snapshot(store, wide_df)
    with pytest.raises(Exception, match="stopped"):
        snapshot.refresh_snapshot(
            store, wide_df.withColumn("u_name", F.raise_error("stopped").cast("string"))
        )
    snapshot.define_snapshot(store, wide_df)
    assert_same_rows(snapshot.read_snapshot(TableStore(spark, store.root)), wide_df)


def test_snapshot_lookup_prunes_files_by_waterbody(spark, store):
    names = ["Shad Bay", "SHAD BAY", "Shad Bay ", "", "a/b=c%20", "é" * 250]
    wide_df = views.build_wide_from_source(
        make_df(spark, [make_reading(waterbody=name) for name in names], "readings")
    )
    snapshot.refresh_snapshot(store, wide_df)
    file_by_waterbody = dict(
        collect_rows(
            snapshot.read_snapshot(store).select("wb_name", F.input_file_name())
        )
    )
    assert sorted(file_by_waterbody) == sorted(names)
    # Deliberately corrupt this file so the lookup fails unless it is pruned.
    Path(file_by_waterbody["Shad Bay"].removeprefix("file://")).write_text(
        "not Parquet"
    )
    assert column(snapshot.read_snapshot(store, *names[1:]), "wb_name") == sorted(
        names[1:]
    )
