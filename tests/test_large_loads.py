"""Test the optimizations that keep the per-row cost of a full warehouse load low."""

import re

import pytest

from brackish.operators.integrity import TableKeys, summarize_key_violations
from brackish.operators.profile import row_counts
from brackish.session import session_settings
from brackish.sources.tables import read_table
from brackish.warehouse import layers, staging
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)


@pytest.mark.parametrize(("settings", "n_lookups"), [({}, 2), (NO_BROADCAST_CONF, 0)])
def test_staging_output_matches_with_and_without_label_lookups(
    spark, store, awkward_dir, settings, n_lookups
):
    readings = read_table(spark, awkward_dir, "readings")
    with session_settings(spark, settings):
        assert len(staging.build_label_lookups(readings)) == n_lookups
        assert_same_rows(
            staging.materialize_staged_readings(store, readings),
            staging.stage(readings),
        )
    assert_same_rows(
        store.read(layers.QUARANTINE), staging.get_quarantined_rows(readings)
    )


def test_label_lookups_avoid_per_row_parsing(spark, awkward_dir):
    readings = read_table(spark, awkward_dir, "readings")
    with session_settings(spark, {"spark.sql.debug.maxToStringFields": "100"}):
        plan = get_executed_plan(
            staging.build_transformed_layer(
                readings, staging.build_label_lookups(readings)
            ).rows
        )
    assert (
        set(re.findall(r"RLIKE\((\w+)", plan)) == {"lease"}
        and "hashpartitioning" not in plan
    )


def test_staging_uses_whole_stage_codegen(spark, awkward_dir):
    plan = get_executed_plan(
        staging.build_transformed_layer(read_table(spark, awkward_dir, "readings")).rows
    )
    assert plan.startswith("*(1) Project")


def test_foreign_keys_are_deduplicated_before_unpivot(spark):
    model = {"bay": TableKeys("id"), "visit": TableKeys("id", {"bay_fk": "bay"})}
    violations = summarize_key_violations(
        {
            "bay": spark.range(2),
            "visit": spark.range(300).selectExpr("id", "id % 3 AS bay_fk"),
        },
        model,
    )
    assert re.search(
        r"Generate stack.*\n.*HashAggregate\(keys=\[bay_fk",
        get_executed_plan(violations),
    )
    assert collect_rows(violations) == [("bay", 0, 0, 1)]


def test_row_counts_avoid_hashing_table_names(spark):
    plan = get_executed_plan(
        row_counts({"bay": spark.range(2), "visit": spark.range(3)})
    )
    assert set(re.findall(r"HashAggregate\(keys=\[(\w+)", plan)) == {"table_no"}
