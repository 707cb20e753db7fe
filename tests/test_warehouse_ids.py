"""Tests for queries with surrogate keys: rows must match the reference SQL; IDs must be consecutive and consistent."""

from collections import Counter

import pytest

from brackish.plain_sql import load_plain_sql
from brackish.session import session_settings
from brackish.warehouse import queries
from brackish.warehouse.model import VALUE_DIMENSIONS
from tests.support import (
    LARGE_INPUT_CONF,
    assert_matches_sql,
    assert_same_rows,
    column,
    connect_duckdb,
)


@pytest.fixture(
    autouse=True, params=[{}, LARGE_INPUT_CONF], ids=["as small", "as if huge"]
)
def plan_settings(request, spark):
    with session_settings(spark, request.param):
        yield


def select(data_dir: str, columns: str, statement_name: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({load_plain_sql(statement_name)})"
        ).fetchall()


def assert_consecutive_ids(ids: list[int], first: int = 1) -> None:
    assert ids and sorted(ids) == list(range(first, first + len(ids)))


def assert_one_to_one_ids(rows: list, id_col: str, *natural_key_cols: str) -> None:
    pairs = {
        (row[id_col], tuple(row[name] for name in natural_key_cols)) for row in rows
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({values for _, values in pairs})
    )


def test_value_dimensions(spark, awkward_dir):
    dimensions_df = queries.value_dimensions(spark, awkward_dir)
    assert_matches_sql(dimensions_df.drop("value_id"), awkward_dir, "dimension_labels")
    rows = dimensions_df.collect()
    for name in VALUE_DIMENSIONS:
        assert_consecutive_ids([row.value_id for row in rows if row.dimension == name])


def test_location_register(spark, awkward_dir):
    rows = queries.location_register(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in rows], select(awkward_dir, "*", "locations"))
    assert_consecutive_ids([row.lc_id for row in rows])
    assert_one_to_one_ids(rows, "wb_id", "wb_name")
    assert_one_to_one_ids(rows, "st_id", "wb_name", "st_name")


def test_sensor_register(spark, awkward_dir):
    sensors_df = queries.sensor_register(spark, awkward_dir)
    assert_matches_sql(sensors_df.drop("m_id"), awkward_dir, "sensor_models")
    assert_one_to_one_ids(sensors_df.collect(), "m_id", "m_name")


def test_measurement_facts(spark, data_dir):
    rows = queries.measurement_facts(spark, data_dir).collect()
    value_cols = (
        "sns_id, mes_value, mes_timestamp, st_name, var_name, u_name, dpt_value_mt"
    )
    deployment_key = "wb_name, st_name, lc_latitude, lc_longitude, mo_type, dpl_start_date, dpl_end_date"
    counts_by_deployment = Counter(row.dpl_id_fk for row in rows)
    assert_same_rows(
        [
            (row.sns_id_fk, *row[6:], counts_by_deployment[row.dpl_id_fk])
            for row in rows
        ],
        select(
            data_dir,
            f"{value_cols}, count(*) OVER (PARTITION BY {deployment_key})",
            "measured_rows",
        ),
    )
    assert_consecutive_ids([row.mes_id for row in rows])
    for id_col, key_col in {
        "var_id_fk": "var_name",
        "u_id_fk": "u_name",
        "dpt_id_fk": "dpt_value_mt",
    }.items():
        assert_one_to_one_ids(rows, id_col, key_col)


def test_deployment_sites_and_other_published_views(spark, awkward_dir):
    rows = queries.deployment_sites(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [row[:4] for row in select(awkward_dir, "*", "deployments")],
    )
    assert_consecutive_ids([row.dpl_id for row in rows])
    for view in ("wide_readings", "alert_locations"):
        assert_matches_sql(spark.sql(f"SELECT * FROM {view}"), awkward_dir, view)


def test_low_oxygen_indicators(spark, awkward_dir):
    indicators_df = queries.low_oxygen_indicators(spark, awkward_dir)
    assert_matches_sql(indicators_df.drop("ind_id"), awkward_dir, "low_oxygen_rows")
    assert_consecutive_ids(column(indicators_df, "ind_id"))


def test_bloom_alert_ids_continue_indicator_sequence(spark, awkward_dir):
    alerts_df = queries.bloom_alerts(spark, awkward_dir)
    assert_matches_sql(alerts_df.drop("ind_id"), awkward_dir, "bloom_alert_rows")
    assert_consecutive_ids(
        column(alerts_df, "ind_id"),
        first=len(select(awkward_dir, "*", "low_oxygen_rows")) + 1,
    )


def test_indicators_with_alerts(spark, awkward_dir):
    combined_df = queries.indicators_with_alerts(spark, awkward_dir)
    assert combined_df.columns[:2] == ["ind_id", "stored_in"]
    rows = combined_df.collect()
    indicators, alerts = (
        [row for row in rows if row.stored_in == name] for name in ("indicant", "alert")
    )
    assert_same_rows(
        [row[2:] for row in indicators], select(awkward_dir, "*", "low_oxygen_rows")
    )
    assert_same_rows(
        [row[2:] for row in alerts],
        select(awkward_dir, "* EXCLUDE (al_type)", "bloom_alert_rows"),
    )
    assert_consecutive_ids([row.ind_id for row in indicators])
    assert_consecutive_ids([row.ind_id for row in alerts], first=len(indicators) + 1)
