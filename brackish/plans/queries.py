"""End-to-end jobs run against a data directory whose tables hold the lines and contents of the input files."""

from pyspark.sql import DataFrame, SparkSession

from brackish.operators.sets import union_labelled
from brackish.operators.sizes import repartition_if_small
from brackish.plans import roster, social_text, water_quality
from brackish.scratch import new_scratch_path
from brackish.social.exports import parse_export_records, load_exports
from brackish.social.wordlists import WordLists
from brackish.sources.store import TableStore
from brackish.sources.tables import read_table
from brackish.warehouse import publishing
from brackish.warehouse.deliveries import load_files


def water_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the input files through all three layers and return the row count of each table."""
    lines = repartition_if_small(
        read_table(spark, data_dir, "reading_lines"), "file_id", "line_no"
    )
    return water_quality.process(TableStore.fresh(spark), lambda: lines)


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog row counts seen by a separate session, after loading the readings and after adding the files."""
    store = TableStore.fresh(spark)
    dashboard_session = spark.newSession()

    def publish_and_count(source: DataFrame) -> DataFrame:
        water_quality.process_readings(store, source)
        publishing.publish(store)
        counts_path = new_scratch_path(spark, "published")
        publishing.count_published_rows(dashboard_session).write.parquet(counts_path)
        return spark.read.parquet(counts_path)

    readings = read_table(spark, data_dir, "readings")
    with TableStore.fresh(spark).draft() as draft:
        ingested = load_files(
            draft,
            repartition_if_small(
                read_table(spark, data_dir, "reading_lines"), "file_id", "line_no"
            ),
        )
    sources = {
        "first": readings,
        "reloaded": readings.unionByName(ingested.select(readings.columns)),
    }
    return union_labelled(
        {phase: publish_and_count(source) for phase, source in sources.items()}, "phase"
    )


def social_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the forum exports and microblog posts, and return the sentiment distribution and top terms."""
    return social_text.process(
        TableStore.fresh(spark),
        lambda draft: load_exports(
            draft, parse_export_records(read_table(spark, data_dir, "comment_exports"))
        ),
        lambda draft: read_table(spark, data_dir, "microblog_posts"),
        WordLists(spark, data_dir),
    )


def roster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate account names for every staff list that has no duplicates, and write the manifest."""
    return roster.process(
        TableStore.fresh(spark), read_table(spark, data_dir, "roster_lines")
    )
