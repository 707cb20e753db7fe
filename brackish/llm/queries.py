"""Queries that run each operator with its production parameters on a full table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from brackish.llm.audits import compute_page_digests
from brackish.llm.boilerplate import remove_boilerplate
from brackish.llm.embedding_dedup import embedding_components
from brackish.llm.jaccard import jaccard_components
from brackish.llm.language import train_identifier
from brackish.llm.mixing import cyclic_weights, mix_sources
from brackish.llm.neighbours import nearest_neighbours
from brackish.llm.packing import build_packing_layout
from brackish.llm.scoring import score_documents
from brackish.llm.tables import in_fold, read_corpus
from brackish.llm.warc import read_archives, write_archives
from brackish.scratch import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    return mix_sources(
        read_corpus(spark, data_dir, "documents"), cyclic_weights()
    ).report()


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with the same label, linked by a cosine similarity of at least 0.98."""
    return embedding_components(read_corpus(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an attention model and a unigram baseline, holding out one seventh from training."""
    return score_documents(
        read_corpus(spark, data_dir, "documents").withColumn("held_out", in_fold(2, 7))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third from training."""
    docs = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, 3)
    )
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identifier.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with lines shared by five or more sources removed."""
    return remove_boilerplate(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "text", "lines_removed"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_components(read_corpus(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicates once, then read them back and return the page digests."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return compute_page_digests(read_archives(spark, archive_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece when packed into 2,048-token training sequences."""
    return build_packing_layout(read_corpus(spark, data_dir, "documents"))
