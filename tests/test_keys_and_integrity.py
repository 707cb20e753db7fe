import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from brackish.operators import keys
from brackish.operators.integrity import (
    IntegrityError,
    TableKeys,
    cascade_delete,
    cascade_rekey,
    summarize_key_violations,
    find_key_violations,
    find_orphan_rows,
    require_integrity,
)
from brackish.operators.keys import (
    assign_keys,
    assign_keys_after,
    keep_latest_per_key,
    assign_keys_by_group,
)
from brackish.operators.profile import profile_table, row_counts, get_rows_at
from brackish.operators.sets import conform_to_schema, scan_with_children
from brackish.session import session_settings
from tests.support import assert_same_rows, column, make_df, collect_rows

MODEL = {
    "bay": TableKeys("bay_id"),
    "buoy": TableKeys("buoy_id", {"bay_fk": "bay"}),
    "visit": TableKeys("visit_id", {"buoy_fk": "buoy", "home_fk": "bay"}),
}


@pytest.fixture
def tables(spark):
    return {
        "bay": make_df(spark, [(1,), (2,)], "bay_id bigint"),
        "buoy": make_df(
            spark, [(10, 1), (20, 2), (30, None)], "buoy_id bigint, bay_fk bigint"
        ),
        "visit": make_df(
            spark,
            [(1, 10, 1), (2, 20, 1), (3, 20, 2), (4, None, None)],
            "visit_id bigint, buoy_fk bigint, home_fk bigint",
        ),
    }


def test_distinct_rows_get_same_contiguous_keys_regardless_of_partitioning(spark):
    rows = [
        (group, value) for group in "ab" for value in [None, "", *map(str, range(6000))]
    ]
    df = make_df(spark, rows, "kind string, value string")
    first, second = (
        collect_rows(
            assign_keys_by_group(df.repartition(n), "id", "kind", {"a": 0, "b": 2**40})
        )
        for n in (1, 7)
    )
    assert set(first) == set(second)
    assert sorted(key for key, _, _ in first) == [
        *range(1, 6003),
        *range(2**40 + 1, 2**40 + 6003),
    ]


@pytest.mark.parametrize("broadcast_files", [0, keys.MAX_BROADCAST_FILES])
def test_duplicate_rows_get_unique_keys_across_file_splits(
    spark, monkeypatch, broadcast_files
):
    monkeypatch.setattr(keys, "MAX_BROADCAST_FILES", broadcast_files)
    df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS value"
    )
    with session_settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": "10k", "parquet.block.size": "4096"},
    ):
        keyed_df = assign_keys(df, "id", last_used=5)
        assert column(keyed_df, "id") == list(range(6, 30_006))
        assert_same_rows(keyed_df.drop("id"), df)


def test_keys_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    keyed_df = assign_keys(spark.range(2000).repartition(3), "key")
    assert_same_rows(keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema), keyed_df)


def test_keys_continue_after_existing_max_or_start_at_one(spark):
    new_df = spark.range(2).toDF("value")
    existing_df = make_df(spark, [(3,), (9,)], "id bigint")
    assert column(assign_keys_after(new_df, existing_df, "id"), "id") == [10, 11]
    assert column(assign_keys_after(new_df, existing_df.limit(0), "id"), "id") == [1, 2]
    assert assign_keys(new_df.limit(0), "id").count() == 0


def test_keeps_latest_row_per_key_even_with_null_value(spark):
    df = make_df(
        spark,
        [("a", 2, None), ("a", 1, "x"), (None, 1, "y")],
        "id string, position int, value string",
    )
    assert_same_rows(
        keep_latest_per_key(df, ["id"], ["position"]), [("a", 2, None), (None, 1, "y")]
    )


def test_detects_null_duplicate_and_missing_keys(spark, tables):
    require_integrity(tables, MODEL)
    bays = make_df(
        spark,
        [(None,), (-1,), (-1,), (-1,), (63,), (63,), (65,), (2,)],
        "bay_id bigint",
    )
    invalid_tables = {**tables, "bay": bays}
    assert collect_rows(summarize_key_violations(invalid_tables, MODEL)) == [
        ("bay", 1, 3, 1)
    ]
    assert_same_rows(
        find_key_violations(bays, ["bay_id"]), [(None, 1), (-1, 3), (63, 2)]
    )
    assert collect_rows(
        find_orphan_rows(tables["buoy"], bays, {"bay_fk": "bay_id"})
    ) == [(10, 1)]
    with pytest.raises(
        IntegrityError, match="bay has 1 null, 3 repeated and 1 missing"
    ):
        require_integrity(invalid_tables, MODEL)


def test_delete_cascades_to_all_descendants_but_not_parents(tables):
    remaining = cascade_delete(
        tables, MODEL, {"bay": tables["bay"].filter("bay_id = 1")}
    )
    remaining_keys = {
        name: column(df, MODEL[name].primary) for name, df in remaining.items()
    }
    assert remaining_keys == {"bay": [2], "buoy": [20, 30], "visit": [3, 4]}
    assert list(cascade_delete(tables, MODEL, {"visit": tables["visit"]})) == ["visit"]


def test_swapped_keys_cascade_to_all_foreign_keys(spark, tables):
    rekeyed = cascade_rekey(
        tables,
        MODEL,
        "bay",
        make_df(spark, [(1, 2), (2, 1)], "old_key bigint, new_key bigint"),
    )
    assert_same_rows(rekeyed["buoy"], [(10, 2), (20, 1), (30, None)])
    assert_same_rows(
        rekeyed["visit"], [(1, 10, 2), (2, 20, 2), (3, 20, 1), (4, None, None)]
    )


def test_parent_table_scan_optionally_includes_child_tables(spark):
    hierarchy = {
        "parent": spark.range(1),
        "child": spark.range(1, 2).withColumn("extra", F.lit("x")),
    }
    assert_same_rows(
        scan_with_children(hierarchy, "parent", ["child"]),
        [("parent", 0), ("child", 1)],
    )
    assert_same_rows(scan_with_children(hierarchy, "parent"), [("parent", 0)])


def test_conform_to_schema_matches_columns_by_name(spark):
    schema = make_df(spark, [], "a bigint, b string, c string").schema
    conformed_df = conform_to_schema(
        make_df(spark, [("7",)], "a string"), schema, {"a": F.lit(0), "b": F.lit(1)}
    )
    assert collect_rows(conformed_df) == [(7, "1", None)]
    with pytest.raises(ValueError, match="no columns"):
        conform_to_schema(spark.range(1), schema)


def test_empty_tables_are_counted_and_profiled(spark):
    empty_df = spark.range(0).toDF("with.dot")
    assert_same_rows(
        row_counts({"none": empty_df, "some": spark.range(3)}),
        [("none", 0), ("some", 3)],
    )
    assert collect_rows(profile_table(empty_df)) == [("with.dot", 1, "bigint", 0, 0)]


def test_get_rows_at_selects_by_position_across_blocks(spark):
    numbers = random.Random(2).sample(range(-(2**23), 2**23), 500)
    result = get_rows_at(
        make_df(spark, [(number,) for number in numbers], "n bigint"),
        "n",
        [0, 1, 77, 499, 500],
    )
    assert_same_rows(
        result, [(position, sorted(numbers)[position]) for position in (0, 1, 77, 499)]
    )
