"""A five-stage pipeline that turns raw documents into a layout of packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, and all but the last preserve their input columns. Each stage's output is
materialized in the shared checkpoint directory before the next starts, so losing an executor only recomputes part of
one stage. Stages that run Python lower the session's Arrow batch size, and the setting must stay in effect until their
output is written. `run` restores it afterwards.

Edge cases: the first stage drops documents whose text is null or has no letters, and drops all documents if no row has
a language label to train on. A null source is treated like any other source. The third stage deduplicates repeated
rows. An empty corpus produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm.batches import BATCH_BYTES_SETTING, CHUNK_BYTES
from brackish.llm.boilerplate import remove_boilerplate
from brackish.llm.frames import unique_column_name
from brackish.llm.jaccard import drop_near_duplicates
from brackish.llm.language import train_identifier
from brackish.llm.mixing import cyclic_weights, mix_sources
from brackish.llm.packing import build_packing_layout
from brackish.llm.tables import read_corpus
from brackish.llm.words import WORD_PATTERN
from brackish.scratch import materialize
from brackish.session import session_settings


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set(BATCH_BYTES_SETTING, str(CHUNK_BYTES))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus and drop documents that aren't mainly in one of its languages."""
    _use_small_batches(spark)
    return train_identifier(docs).keep_recognised(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop documents left without words, and update `n_chars`.

    An article mirrored exactly by many sources is not treated as boilerplate: the next stage deduplicates it.
    """
    count_column = unique_column_name(docs, "lines_removed")
    cleaned_df = remove_boilerplate(
        docs, count_column=count_column, spare_mirrors=True
    ).drop(count_column)
    return cleaned_df.filter(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight (cycling through 1, 2, 3)."""
    return mix_sources(docs, cyclic_weights()).apply(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every sampled copy of each document into sequences of 2,048 tokens."""
    _use_small_batches(spark)
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus(spark, sf_dir, "documents")
    with session_settings(spark, {BATCH_BYTES_SETTING: str(CHUNK_BYTES)}):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
