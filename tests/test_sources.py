import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from brackish.functions.csv import leaves_quote_open, split_records
from brackish.scratch import CHECKPOINT_SETTING, get_checkpoint_root, materialize
from brackish.session import session_settings
from brackish.sources.files import (
    folder_fingerprint,
    read_numbered_lines,
    read_typed_csv,
)
from brackish.sources.headers import load_by_header
from brackish.sources.inference import infer_folder, read_inferred_csv
from brackish.sources.keyed import KeyedTable
from brackish.sources.multiline import read_csv_records
from brackish.sources.store import MultiTableRows, TableStore
from tests.support import (
    assert_same_rows,
    column,
    evaluate_expression,
    get_executed_plan,
    make_df,
    collect_rows,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(spark.conf.get(CHECKPOINT_SETTING) in path for path in files)


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_draft_commits_atomically(spark, store):
    original_df = store.save("layer/a", spark.range(1))
    with pytest.raises(InterruptedError), store.draft() as draft:
        draft.replace_all({"layer/a": spark.range(2), "b": spark.range(2)})
        draft.set_note("done", True)
        raise InterruptedError
    for reader in (store, TableStore(spark, store.root)):
        assert (
            reader.names(),
            reader.read("layer/a").count(),
            reader.note("done"),
        ) == (["layer/a"], 1, None)

    store.save("layer/a", original_df.union(original_df))
    assert (
        original_df.count(),
        TableStore(spark, store.root).read("layer/a").count(),
    ) == (1, 2)
    assert len(store.unused_folders()) == 2
    assert all(Path(folder).exists() for folder in store.unused_folders())


def test_stale_writer_cannot_commit(spark, store):
    stale_writer = TableStore(spark, store.root)
    store.save("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.save("a", spark.range(5))
    assert TableStore(spark, store.root).read("a").count() == 1


def test_append_keeps_existing_rows_and_rejects_schema_mismatch(spark, store):
    with store.draft() as draft:
        draft.append("a", spark.range(2))
        assert column(draft.append("a", spark.range(5, 6)), "id") == [5]
        with pytest.raises(ValueError, match="Cannot append"):
            draft.append("a", spark.range(1).toDF("other"))
    assert column(store.read("a"), "id") == [0, 1, 5]


@pytest.mark.parametrize(("version", "winner"), [(None, (1, 2)), ("version", (1, 9))])
def test_upserts_replace_rows_by_key_before_and_after_compaction(
    spark, store, version, winner
):
    table = KeyedTable("t", ["id"], version, max_folders=3)
    steps = [
        ([(1, 1), (2, 1), (None, 1)], [(1, 1), (2, 1), (None, 1)]),
        ([(1, 9), (3, 1)], [(1, 9), (2, 1), (3, 1), (None, 1)]),
        ([], [(1, 9), (2, 1), (3, 1), (None, 1)]),
        ([(1, 2), (None, 2)], [winner, (2, 1), (3, 1), (None, 2)]),
        ([(1, 2)], [winner, (2, 1), (3, 1), (None, 2)]),
    ]
    for changes, expected in steps:
        with store.draft() as draft:
            table.upsert(draft, make_df(spark, changes, "id int, version int"))
        assert len(store.folders("t")) < 3
        assert_same_rows(table.read(store), expected)


def test_small_upserts_neither_rewrite_nor_shuffle_a_large_table(spark, store):
    table = KeyedTable("t", ["id"], max_folders=3)
    base_folders = set()
    for batch_id, n_rows in enumerate([50_000, 1, 1, 1]):
        with store.draft() as draft:
            table.upsert(
                draft, spark.range(n_rows).withColumn("upsert", F.lit(batch_id))
            )
        base_folders.add(store.folders("t")[0])
    assert len(base_folders) == 1
    assert_same_rows(table.read(store).groupBy("upsert").count(), [(0, 49_999), (3, 1)])
    plan_above_base_scan, _ = get_executed_plan(table.read(store)).split(
        Path(base_folders.pop()).name
    )
    assert not re.search("Exchange|Window", plan_above_base_scan)


def test_replace_routed_writes_multiple_tables_including_empty_ones(spark, store):
    df = spark.range(4).selectExpr("id", "-id AS negated", "int(id % 2) AS table_no")
    with store.draft() as draft:
        draft.replace_routed(
            MultiTableRows(df, {"a/even": ["id"], "b/odd": ["negated"], "none": ["id"]})
        )
    reopened = TableStore(spark, store.root)
    assert [sorted(collect_rows(reopened.read(name))) for name in reopened.names()] == [
        [(0,), (2,)],
        [(-3,), (-1,)],
        [],
    ]
    assert reopened.unused_folders() == []


def test_only_files_with_changed_rows_are_rewritten(spark, store):
    store.save("t", spark.range(0, 40, numPartitions=4))
    for deleted_id in (3, 4):
        with store.draft() as draft:
            draft.rewrite_files(
                "t",
                spark.range(deleted_id, deleted_id + 1),
                lambda df: df.filter(F.col("id") != deleted_id),
            )
    assert column(TableStore(spark, store.root).read("t"), "id") == [
        0,
        1,
        2,
        *range(5, 40),
    ]
    assert store.read_folders("t", store.folders("t")[-1:]).count() == 8


def test_skipped_files_are_not_opened(spark, tmp_path):
    # Deliberately corrupted for the test: opening this file would fail.
    (tmp_path / "loaded one.gz").write_text("not gzip")
    loaded = make_df(spark, [(f"file:{tmp_path}/loaded one.gz",)], "file_id string")
    assert read_numbered_lines(spark, str(tmp_path), skipped=loaded).isEmpty()
    (tmp_path / "new one.txt").write_text("a")
    assert column(
        read_numbered_lines(spark, str(tmp_path), skipped=loaded), "line"
    ) == ["a"]


def test_lines_are_numbered_in_order_across_file_splits(spark, tmp_path):
    many_lines = [f"é {number}" if number % 7 else "" for number in range(3000)]
    files = {"long.txt": many_lines, "short one.txt": ["a\rb", "c"]}
    (tmp_path / "long.txt").write_bytes(
        "".join(f"{line}\n" for line in files["long.txt"]).encode()
    )
    (tmp_path / "short one.txt").write_bytes(b"a\rb\r\nc")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_numbered_lines(spark, str(tmp_path)).withColumn(
            "file_id", F.substring_index("file_id", "/", -1)
        )
        expected = [
            (name, *line)
            for name, content in files.items()
            for line in enumerate(content, start=1)
        ]
        assert_same_rows(lines, expected)


def test_typed_csv_distinguishes_empty_string_from_null_and_fails_on_malformed_value(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('name,n\n"a ""b"", c",1\n"",\n,2\nNA,3\n')
    df = read_typed_csv(spark, str(tmp_path), "name string, n int")
    assert collect_rows(df) == [('a "b", c', 1), ("", None), (None, 2), ("NA", 3)]
    (tmp_path / "b.csv").write_text("name,n\nx,many\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_typed_csv(spark, str(tmp_path), "name string, n int").collect()


def test_inferred_csv_reads_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'community.name,votes\n"two\nlines",1\nNA,NA\n"",2\n'
    )
    df = read_inferred_csv(spark, str(tmp_path))
    assert df.dtypes == [("community_name", "string"), ("votes", "bigint")]
    assert_same_rows(df, [("two\nlines", 1), (None, None), (None, 2)])


def test_schema_is_inferred_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,x,"",t\n+1,9223372036854775808,NA,1\n"-2",2,,1e3\ntoo,few\n'
    )
    (tmp_path / "b.csv").write_text("n\n")
    (tmp_path / "c.csv").write_text('"never closed\n1\n')
    columns = [
        (1, "n", "bigint", 2, 2),
        (2, "x", "double", 2, 2),
        (3, "", None, 2, 0),
        (4, "t", "string", 2, 2),
    ]
    assert collect_rows(infer_folder(spark, str(tmp_path)).drop("file_id")) == [
        *columns,
        (1, "n", None, 0, 0),
    ]


def test_columns_are_selected_by_header_across_file_splits(spark, store, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    records = "".join(
        f'"line\r\n""{number}""","x,y",{number},other\r\n' for number in range(500)
    )
    (input_dir / "long.csv").write_bytes(
        f'"body",extra,id,id\r\n{records}too,few\r\n"open'.encode()
    )
    (input_dir / "plain.csv").write_text('id,body\nNA,5" of rain')
    (input_dir / "lacking.csv").write_text("id,text\n1,a")
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "2000"}
    ), store.draft() as draft:
        assert spark.read.text(str(input_dir / "long.csv")).rdd.getNumPartitions() > 5
        loaded = load_by_header(
            draft,
            str(input_dir),
            {"id": "key", "body": "text"},
            "loaded",
            "bad/records",
        )
    expected = [(str(number), f'line\r\n"{number}"') for number in range(500)]
    assert_same_rows(loaded.select("key", "text"), [*expected, (None, '5" of rain')])
    assert column(store.read("bad/records"), "fault") == [
        "field_count",
        "missing_column",
        "quoting",
    ]


def test_folder_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a.txt").write_text("a")
    before = folder_fingerprint(spark, str(tmp_path))
    assert folder_fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.txt").write_text("ab")
    assert folder_fingerprint(spark, str(tmp_path)) != before


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_blockwise_csv_parsing_matches_whole_file_parsing(spark, tmp_path, block_lines):
    # Deliberately corrupted for the test: quotes and line endings appear at random positions.
    rng = random.Random(9)
    tokens = ["a", "é", ",", ',"', '"', '""', "\n", "\n", "\r\n", "\r"]
    contents = [
        "".join(rng.choices(tokens, k=rng.choice([0, 5, 40, 200]))) + rng.choice("a\n")
        for _ in range(150)
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / str(file_index)).write_bytes(content.encode())
    expected = evaluate_expression(spark, split_records, contents)
    unclosed_flags = evaluate_expression(
        spark,
        leaves_quote_open,
        [records[-1] if records else "" for records in expected],
    )

    actual = sorted(read_csv_records(spark, str(tmp_path), block_lines).collect())
    for file_index, (records, has_unclosed_quote) in enumerate(
        zip(expected, unclosed_flags)
    ):
        rows = [row for row in actual if Path(row.file_id).name == str(file_index)]
        assert [row.record for row in rows if not row.unclosed] == records[
            1 : -1 if has_unclosed_quote else None
        ]
        if len(records) > 1:
            tail = (
                [line.removesuffix("\r") for line in records[-1].split("\n")]
                if has_unclosed_quote
                else []
            )
            assert [row.record for row in rows if row.unclosed] == list(
                filter(None, tail)
            )
