"""CLI for preparing training data. Each command reads one input and writes a new directory.

Inputs and outputs are Parquet, except for web archives. An output directory is never overwritten, and the cleaning
commands preserve the input columns, so that commands can be chained.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from brackish.llm import jaccard, packing
from brackish.llm.batches import BATCH_BYTES_SETTING, CHUNK_BYTES
from brackish.llm.boilerplate import MIN_SITES, remove_boilerplate
from brackish.llm.chat import format_conversations
from brackish.llm.embedding_dedup import embedding_components
from brackish.llm.language import train_identifier
from brackish.llm.lattice import LatticeHash
from brackish.llm.mixing import MAX_EPOCHS, fixed_weights, mix_sources
from brackish.llm.neighbours import nearest_neighbours
from brackish.llm.scoring import score_documents
from brackish.llm.tables import in_fold
from brackish.llm.warc import read_archives, write_archives
from brackish.scratch import materialize_to_parquet
from brackish.session import build_session
from brackish.sources.filesystem import SharedPath


def identify_languages(
    docs: DataFrame, labelled: str | None, min_score: float | None
) -> DataFrame:
    """Add each document's predicted language and its probability, or filter documents by a minimum probability."""
    identifier = train_identifier(
        docs.sparkSession.read.parquet(labelled) if labelled else docs
    )
    return (
        identifier.predict(docs)
        if min_score is None
        else identifier.keep_recognised(docs, min_score)
    )


def score(docs: DataFrame, folds: int, tokenizer_file: str | None) -> DataFrame:
    """Score every document with a language model trained on all but one fold of the input."""
    return score_documents(
        docs.withColumn("held_out", in_fold(0, folds)), tokenizer_file=tokenizer_file
    )


def mix(
    docs: DataFrame,
    weights: list[tuple[str, float]],
    budget: int | None,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Sample and interleave documents so that the source weights hold throughout the output."""
    return mix_sources(
        docs, fixed_weights(dict(weights)), budget, max_epochs, seed
    ).in_order(docs)


def group_embeddings(
    vectors: DataFrame, threshold: float, within: str | None
) -> DataFrame:
    """Group near-duplicate embeddings and flag the one to keep in each group."""
    return embedding_components(vectors, LatticeHash(threshold), within)


def search(vectors: DataFrame, queries: str, k: int) -> DataFrame:
    """Find the k nearest neighbours of each query embedding."""
    return nearest_neighbours(vectors, vectors.sparkSession.read.parquet(queries), k)


def archive(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write pages as WARC files, deduplicating identical content."""
    return write_archives(spark.read.parquet(input_path), output_dir)


def unarchive(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Read and verify all records in a directory of WARC files."""
    return materialize_to_parquet(read_archives(spark, input_path), output_dir)


def source_weight(argument: str) -> tuple[str, float]:
    """Read `SOURCE=WEIGHT`. The source's name may itself hold an equals sign."""
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _make_parquet_action(
    transform: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    def action(
        spark: SparkSession, input_path: str, output_dir: str, **options: object
    ) -> DataFrame:
        return materialize_to_parquet(
            transform(spark.read.parquet(input_path), **options), output_dir
        )

    action.__doc__ = transform.__doc__
    return action


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m brackish.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., DataFrame]
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=action.__doc__.splitlines()[0], description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("input_path")
        subparser.add_argument("output_dir")
        return subparser.add_argument

    add_argument = add_command("languages", _make_parquet_action(identify_languages))
    add_argument(
        "--labelled", help="documents to learn from; by default, the input itself"
    )
    add_argument(
        "--min-score",
        type=float,
        help="keep the documents whose language has at least this probability",
    )

    add_argument = add_command("boilerplate", _make_parquet_action(remove_boilerplate))
    add_argument("--min-sites", type=int, default=MIN_SITES)
    add_argument(
        "--site", default="source", help="the column that names a document's site"
    )
    add_argument(
        "--spare-mirrors",
        action="store_true",
        help="count the exact copies of a whole text as one site",
    )

    add_argument = add_command(
        "dedup", _make_parquet_action(jaccard.drop_near_duplicates)
    )
    add_argument(
        "--threshold",
        type=float,
        default=jaccard.THRESHOLD,
        help="the least Jaccard similarity of a link",
    )
    add_argument(
        "--n-words",
        type=int,
        default=jaccard.SHINGLE_WORDS,
        help="the words in a shingle",
    )

    add_argument = add_command("score", _make_parquet_action(score))
    add_argument(
        "--folds",
        type=int,
        default=7,
        help="hold one in so many documents out of training",
    )
    add_argument("--tokenizer-file")

    add_argument = add_command("mix", _make_parquet_action(mix))
    add_argument("weights", nargs="+", type=source_weight, metavar="SOURCE=WEIGHT")
    add_argument(
        "--budget",
        type=int,
        help="the words to draw; by default, as many as the input has",
    )
    add_argument(
        "--max-epochs",
        type=int,
        default=MAX_EPOCHS,
        help="how often a document may be drawn",
    )
    add_argument("--seed", type=int, default=0)

    add_argument = add_command("pack", _make_parquet_action(packing.pack_sequences))
    add_argument(
        "--capacity",
        type=int,
        default=packing.CAPACITY,
        help="the tokens in a sequence",
    )
    add_argument("--tokenizer-file")

    add_argument = add_command(
        "format-chats", _make_parquet_action(format_conversations)
    )
    add_argument(
        "--loss-roles",
        nargs="+",
        default=["assistant"],
        help="the roles whose texts are learned",
    )

    add_argument = add_command(
        "group-embeddings", _make_parquet_action(group_embeddings)
    )
    add_argument(
        "--threshold",
        type=float,
        default=LatticeHash.threshold,
        help="the least cosine of a link",
    )
    add_argument("--within", help="compare only the vectors that agree in this column")

    add_argument = add_command("search", _make_parquet_action(search))
    add_argument("queries", help="a table of the same form as the input")
    add_argument(
        "-k", type=int, default=5, help="the neighbours to find for each query"
    )

    add_command("archive", archive)
    add_command("unarchive", unarchive)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session(
        settings={BATCH_BYTES_SETTING: str(CHUNK_BYTES)}
    )
    # Fail fast: Spark only checks for an existing path at write time, after most of the work is done.
    if SharedPath(spark, arguments["output_dir"]).exists():
        parser.error(f"{arguments['output_dir']} exists already")
    arguments.pop("action")(spark, **arguments).show(5, truncate=60)
