"""Helpers for building small test corpora and computing brute-force reference results. All text is synthetic."""

import re
import string
from collections.abc import Callable, Iterable, Sequence

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brackish.llm.tables import SCHEMAS
from brackish.plain_sql import load_plain_sql
from brackish.sources.tables import table_path
from tests.support import make_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Value",
    "size",
    "lines",
    "verdict",
    "count",
    "bucket",
    "group",
    "position",
    "content",
    "row",
)
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Iterable[tuple], table_name: str) -> DataFrame:
    """Create a DataFrame with a corpus table's schema, plus a column for each of `CONFLICTING_COLUMN_NAMES`."""
    return make_df(spark, rows, SCHEMAS[table_name]).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "web",
    lang: str | None = "en",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def sample_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in parquet.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "documents")).create_view(
            "documents"
        )
        return connection.sql(load_plain_sql(query_name)).fetchall()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each node's degree and the minimum id in its connected component. `has_edge` takes indices into `ids`."""
    nodes = range(len(ids))
    neighbors = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    min_ids, previous_ids = list(ids), None
    while min_ids != previous_ids:
        previous_ids, min_ids = min_ids, [
            min(min_ids[i] for i in [node, *neighbors[node]]) for node in nodes
        ]
    return list(zip(map(len, neighbors), min_ids))
