"""End-to-end tests that run the jobs through the CLI on real files."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from brackish.cli import main
from brackish.monitoring.oxygen import filter_oxygen_readings
from brackish.plain_sql import load_plain_sql
from brackish.plans import models, roster, social_text, water_quality
from brackish.plans.steps import run_steps
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table, table_path
from brackish.streaming.readings import RAISED_ALERTS
from brackish.warehouse.corrections import CURRENT_VALUES, OUTCOMES
from brackish.warehouse.layers import QUARANTINE, SOURCE_READINGS
from tests.awkward import csv_field
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    connect_duckdb,
    make_df,
    oxygen,
    collect_rows,
)


def write_line_files(data_dir: str, table: str, directory: Path) -> str:
    files = defaultdict(str)
    rows = parquet.read_table(table_path(data_dir, table)).to_pylist()
    for file_id, _, line in sorted(tuple(row.values()) for row in rows):
        files[file_id] += f"{line}\n"
    return write_files(files, directory)


def write_files(files: dict[int, str], directory: Path) -> str:
    directory.mkdir(exist_ok=True)
    for file_id, content in files.items():
        (directory / f"{file_id:06d}.txt").write_bytes(content.encode())
    return str(directory)


def stop(*_):
    raise InterruptedError


def test_completed_steps_are_skipped_only_for_same_input_version(store):
    steps = dict.fromkeys(["first", "second"], lambda draft: None)
    with pytest.raises(InterruptedError):
        run_steps(store, "job", {**steps, "second": stop}, "monday")
    executed_steps = [
        run_steps(store, "job", steps, version)
        for version in ("monday", "monday", "tuesday", None, None)
    ]
    assert executed_steps == [["second"], [], *[["first", "second"]] * 3]


def test_warehouse_build_resumes_then_supports_incremental_loads_edits_and_queries(
    spark, tmp_path, awkward_dir, monkeypatch
):
    input_dir = write_line_files(awkward_dir, "reading_lines", tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(water_quality, "write_warehouse", stop)
        main(["water-quality", input_dir, output_dir])
    monkeypatch.setattr(water_quality, "load_files", stop)
    main(["water-quality", input_dir, output_dir])

    store = TableStore(spark, output_dir)
    assert_matches_sql(
        water_quality.count_table_rows(store), awkward_dir, "water_quality_job"
    )
    with connect_duckdb(awkward_dir) as connection:
        for report in (water_quality.DEPLOYMENT_REPORT, water_quality.BAY_REPORT):
            statement = f"WITH readings AS ({load_plain_sql('load_reading_files')}) FROM ({load_plain_sql(Path(report).name)})"
            assert_same_rows(store.read(report), connection.sql(statement).fetchall())

    late_line = ",".join(map(csv_field, oxygen(5, station="Late", sensor="probe-808")))
    write_files({999: f"header\r\n{late_line}"}, Path(input_dir))
    main(["add-deliveries", input_dir, output_dir])
    edits_path = str(tmp_path / "edits")
    make_df(
        spark, [(1, "rekey_sensor", None, None, 808, 909)], "warehouse_edits"
    ).write.parquet(edits_path)
    main(["apply-edits", edits_path, output_dir])
    late_station_query = "SELECT sns_id, alert FROM snapshot JOIN alert_locations USING (st_name) WHERE st_name = 'Late'"
    assert collect_rows(
        water_quality.query_views(spark, output_dir, late_station_query)
    ) == [(909, "algae bloom")]


def test_correction_files_update_current_values(spark, store, tmp_path):
    store.save(SOURCE_READINGS, make_df(spark, [oxygen(5)], "readings"))
    correction_csv = "header\n" + ",".join(map(csv_field, oxygen(6)))
    main(
        [
            "correct",
            write_files({1: correction_csv, 2: "header\nbad"}, tmp_path / "inbox"),
            store.root,
        ]
    )
    corrected_store = TableStore(spark, store.root)
    assert column(CURRENT_VALUES.read(corrected_store), "value") == [6]
    assert column(corrected_store.read(water_quality.REJECTED_CORRECTIONS), "line") == [
        "bad"
    ]


def test_readings_loaded_after_a_correction_can_be_corrected(spark, tmp_path):
    def write_readings(dir_name: str, **values: int) -> str:
        lines = (
            ",".join(map(csv_field, oxygen(value, station=station)))
            for station, value in values.items()
        )
        return write_files({1: "\n".join(["header", *lines])}, tmp_path / dir_name)

    output_dir = str(tmp_path / "output")
    water_quality.run(spark, write_readings("first", A=5), output_dir)
    water_quality.correct_readings(spark, write_readings("resent", A=95), output_dir)
    water_quality.add_deliveries(spark, write_readings("later", B=50, C=50), output_dir)
    water_quality.correct_readings(
        spark, write_readings("resent later", B=60), output_dir
    )

    store = TableStore(spark, output_dir)
    expected = [("A", 95), ("B", 60), ("C", 50)]
    assert collect_rows(
        store.read(OUTCOMES).select("old_value", "new_value", "outcome")
    ) == [(50, 60, "updated")]
    assert_same_rows(CURRENT_VALUES.read(store).select("station", "value"), expected)
    assert_same_rows(
        water_quality.query_views(
            spark, output_dir, "SELECT st_name, mes_value FROM snapshot"
        ),
        expected,
    )
    assert water_quality.query_views(
        spark, output_dir, "FROM alert_locations"
    ).isEmpty()


def test_saved_forecast_model_returns_one_prediction_per_station(
    spark, store, awkward_dir
):
    with pytest.raises(ValueError, match="train one first"):
        main(["outlook", awkward_dir, store.root])
    main(["train", "bloom_forecast", awkward_dir, store.root, "--cutoff", "2020-01-01"])
    predictions = models.bloom_outlook(spark, awkward_dir, store.root)
    stations = filter_oxygen_readings(
        read_table(spark, awkward_dir, "readings")
    ).groupBy("waterbody", "station")
    assert_same_rows(
        predictions.drop("probability"), stations.agg(F.expr("date(max(timestamp))"))
    )
    assert all(
        0 < probability < 1 for probability in column(predictions, "probability")
    )


def test_read_posts_from_csv_directory(store, tmp_path):
    (posts_dir := tmp_path / "posts").mkdir()
    (posts_dir / "2020.csv").write_text('user.name,description\na,"two\nlines"\nb,NA\n')
    (posts_dir / "2021.csv").write_text("description\nthree\n")
    with store.draft() as draft:
        posts = sorted(social_text.read_posts(draft, str(posts_dir)).collect())
    assert [post.description for post in posts] == ["two\nlines", None, "three"]


def test_roster_job_rerun_overwrites_text_manifest(spark, tmp_path, awkward_dir):
    input_dir = write_line_files(awkward_dir, "roster_lines", tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    for _ in range(2):
        main(["roster", input_dir, output_dir])
    store = TableStore(spark, output_dir)
    (manifest_dir,) = store.folders(roster.MANIFEST)
    parts = [
        path.read_text(encoding="utf-8") for path in Path(manifest_dir).glob("part-*")
    ]
    manifest_rows = [(line,) for part in parts for line in part.splitlines()]
    with connect_duckdb(awkward_dir) as connection:
        expected = connection.sql(
            f"SELECT manifest_line FROM ({load_plain_sql('roster_accounts')})"
        ).fetchall()
    assert_same_rows(manifest_rows, expected)
    assert sum(
        row.n_accounts for row in store.read(roster.ACCOUNTS_PER_LIST).collect()
    ) == len(manifest_rows)
    assert (
        not store.read(roster.DUPLICATES).isEmpty()
        and not store.read(roster.MALFORMED_LINES).isEmpty()
    )


def test_cli_runs_queries_and_streams(spark, tmp_path, awkward_dir, capsys):
    main(["list"])
    assert "post_hashtags: The hashtags" in capsys.readouterr().out
    main(
        ["query", "post_hashtags", awkward_dir, "--output", str(tmp_path / "hashtags")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "hashtags")), awkward_dir, "post_hashtags"
    )
    main(
        [
            "query",
            "reading_violations",
            awkward_dir,
            "--keep-tables",
            str(tmp_path / "kept"),
        ]
    )
    assert [
        TableStore(spark, str(store_dir)).names()
        for store_dir in (tmp_path / "kept").iterdir()
    ] == [[QUARANTINE]]

    make_df(spark, [oxygen(5)] * 2, "readings").write.parquet(str(tmp_path / "inbox"))
    main(["stream", "alerts", str(tmp_path / "inbox"), str(tmp_path / "output")])
    assert TableStore(spark, str(tmp_path / "output")).read(RAISED_ALERTS).count() == 1
