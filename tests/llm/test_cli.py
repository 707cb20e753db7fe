"""End-to-end tests for every CLI command. All text, pages and chat turns are synthetic."""

import pytest

from brackish.llm.cli import main
from tests.llm.support import document, table
from tests.support import assert_same_rows, column


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that writes corpus rows to 'in', runs a command on them and returns the 'out' path."""

    def run_command(
        command: str, table_name: str, rows: list[tuple], *options: str
    ) -> str:
        table(spark, rows, table_name).write.parquet(str(tmp_path / "in"))
        main([command, str(tmp_path / "in"), str(tmp_path / "out"), *options])
        return str(tmp_path / "out")

    return run_command


def test_languages_drops_unrecognized_documents(spark, run):
    output_path = run(
        "languages",
        "documents",
        [document(1, "some words"), document(2, "12 34")],
        "--min-score",
        "0.5",
    )
    assert column(spark.read.parquet(output_path), "doc_id") == [1]


def test_boilerplate_accepts_custom_site_column(spark, run):
    rows = [document(1, "Home\none", lang="en"), document(2, "two\nHome", lang="fr")]
    output_path = run(
        "boilerplate", "documents", rows, "--min-sites", "2", "--site", "lang"
    )
    assert column(spark.read.parquet(output_path), "text") == ["one", "two"]


def test_dedup_accepts_threshold_and_shingle_size(spark, run):
    rows = [document(1, "a b c"), document(2, "d c b"), document(3, "a e f")]
    output_path = run(
        "dedup", "documents", rows, "--threshold", "0.5", "--n-words", "1"
    )
    assert column(spark.read.parquet(output_path), "doc_id") == [1, 3]


def test_score_covers_training_and_held_out_documents(spark, run):
    output_path = run(
        "score",
        "documents",
        [document(doc_id, "two words") for doc_id in range(8)],
        "--folds",
        "2",
    )
    scored_rows = spark.read.parquet(output_path).collect()
    assert len(scored_rows) == 8 and {row.held_out for row in scored_rows} == {
        False,
        True,
    }
    assert all(row.n_tokens == 3 and row.score < 0 for row in scored_rows)


def test_mix_interleaves_sources_by_weight(spark, run):
    rows = [
        document(doc_id, "word", source)
        for doc_id, source in enumerate(["a=1", "b", "unlisted"] * 9)
    ]
    mixed_df = spark.read.parquet(
        run("mix", "documents", rows, "a=1=2", "b=1", "--budget", "6")
    )
    assert_same_rows(
        mixed_df.select("position", "source"), enumerate(["a=1", "a=1", "b"] * 2)
    )


def test_pack_fills_sequences_to_given_capacity(spark, run):
    rows = [document(1, "a a"), document(2, None), document(3, "a"), document(4, "a")]
    assert column(
        spark.read.parquet(run("pack", "documents", rows, "--capacity", "4")), "length"
    ) == [4, 4]


def test_format_chats_enables_loss_only_for_given_roles(spark, run):
    turns = [(1, 0, "user", "ping"), (1, 1, "assistant", "pong")]
    (chat,) = spark.read.parquet(
        run("format-chats", "conversations", turns, "--loss-roles", "user")
    ).collect()
    assert [
        chat.formatted[span.text_start : span.text_end]
        for span in chat.spans
        if span.loss
    ] == ["ping"]


VECTORS = [(1, [1.0, 0.0], 1), (2, [1.0, 0.3], 2), (3, [0.0, 1.0], 1)]


def test_group_embeddings_compares_across_labels_by_default(spark, run):
    groups_df = spark.read.parquet(
        run("group-embeddings", "embeddings", VECTORS, "--threshold", "0.9")
    )
    assert_same_rows(
        groups_df.select("vec_id", "component_id"), [(1, 1), (2, 1), (3, 3)]
    )


def test_search_finds_nearest_neighbors_for_query_table(spark, run, tmp_path):
    neighbors_df = spark.read.parquet(
        run("search", "embeddings", VECTORS, str(tmp_path / "in"), "-k", "1")
    )
    assert_same_rows(
        neighbors_df.select("query_id", "vec_id"), [(1, 2), (2, 1), (3, 2)]
    )


def test_archived_pages_round_trip(spark, run, tmp_path):
    archive_dir = run("archive", "pages", [(1, "https://example.org/", "<p>é</p>")])
    main(["unarchive", archive_dir, str(tmp_path / "records")])
    records_df = spark.read.parquet(str(tmp_path / "records"))
    assert_same_rows(
        records_df.selectExpr("string(payload)", "fault"), [("<p>é</p>", None)]
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [(["web=1"], "exists already"), (["web"], "SOURCE=WEIGHT")],
)
def test_reports_invalid_arguments_before_reading_input(
    spark, tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        main(["mix", str(tmp_path / "missing"), str(tmp_path), *options])
    assert complaint in capsys.readouterr().err.splitlines()[-1]
