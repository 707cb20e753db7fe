"""Tests for physical plan properties that determine cost at scale but have no visible effect on small tables."""

import re

from brackish.monitoring import queries as monitoring
from brackish.monitoring.series import pair_oxygen_with_temperature
from brackish.operators import sizes
from brackish.session import session_settings
from brackish.social import queries as social
from brackish.social import mood, wordlists
from brackish.sources.tables import read_table
from brackish.warehouse import queries as warehouse
from brackish.warehouse.staging import build_transformed_layer
from tests.support import (
    LARGE_INPUT_CONF,
    NO_BROADCAST_CONF,
    get_executed_plan,
    make_df,
    oxygen,
    make_reading,
)


def test_bay_comparison_uses_one_filtered_scan_and_no_join(spark, awkward_dir):
    plan = get_executed_plan(monitoring.bay_temperature_by_depth(spark, awkward_dir))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*), ReadSchema", plan)
    assert (
        "EqualTo(variable,Temperature)" in pushed_filters
        and "In(waterbody" in pushed_filters
    )
    assert "Join" not in plan


def test_temperature_lookup_is_never_broadcast(spark, awkward_dir):
    plan = get_executed_plan(monitoring.oxygen_with_temperature(spark, awkward_dir))
    assert re.findall(r"(\w+Join) .*Inner", plan) == ["SortMergeJoin"]


def test_temperature_pairing_scales_shuffle_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 10)
    for n_tasks in (6, 12):
        rows = [
            row
            for depth in range(5 * n_tasks)
            for row in (make_reading(depth=depth), oxygen(80, depth=depth))
        ]
        with session_settings(spark, LARGE_INPUT_CONF):
            plan = get_executed_plan(
                pair_oxygen_with_temperature(make_df(spark, rows, "readings"))
            )
        assert set(re.findall(r"Exchange hashpartitioning.*, (\d+)\),", plan)) == {
            str(n_tasks)
        }
        assert "coalesced" not in plan


def test_word_lists_are_broadcast_only_when_small(spark, awkward_dir, monkeypatch):
    with session_settings(spark, NO_BROADCAST_CONF):
        small_plan = get_executed_plan(social.term_frequencies(spark, awkward_dir))
        monkeypatch.setattr(wordlists, "MAX_BROADCAST_BYTES", 0)
        large_plan = get_executed_plan(social.term_frequencies(spark, awkward_dir))
    assert small_plan.count("BroadcastHashJoin") == 2 and "Broadcast" not in large_plan


def test_comments_are_partially_deduplicated_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(social.community_sentiment_trend(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_scoring_avoids_sort_aggregate_and_excludes_body_from_aggregation(
    spark, awkward_dir
):
    comments = mood.deduplicate_comments(
        read_table(spark, awkward_dir, "forum_comments")
    )
    plan = get_executed_plan(
        mood.score_comments(comments, wordlists.WordLists(spark, awkward_dir))
    )
    assert "SortAggregate" not in plan and not re.search(r"Aggregate.*body", plan)


def test_preview_pushes_down_row_range_filters(spark, awkward_dir):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        get_executed_plan(social.comment_preview(spark, awkward_dir)),
    )
    assert len(scans) == 2 and all(
        "LessThanOrEqual(row_no" in pushed_filters for pushed_filters in scans
    )


def test_staging_and_quarantining_share_one_scan(spark, awkward_dir):
    plan = get_executed_plan(
        build_transformed_layer(read_table(spark, awkward_dir, "readings")).rows
    )
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_wide_readings_joins_fact_table_only_once(spark, awkward_dir):
    with session_settings(spark, LARGE_INPUT_CONF):
        node = (
            warehouse.wide_readings(spark, awkward_dir)
            ._jdf.queryExecution()
            .optimizedPlan()
        )
    fact_scan_ancestors = []
    while node.children().size():
        fact_scan_ancestors.append(node.nodeName())
        children = map(node.children().apply, range(node.children().size()))
        node = next(
            child for child in children if "timestamp" in child.output().toString()
        )
    assert fact_scan_ancestors.count("Join") == 1
