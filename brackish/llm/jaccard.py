"""Exact Jaccard similarity self-join of a corpus, computed as a blocked sparse product of its shingle incidence matrix.

Multiplying the matrix by its transpose gives all overlaps. Set sizes bound which blocks can contain a link:

- Prefix filtering: with columns ordered by ascending frequency, the first column shared by two linked sets lies in a
  prefix of each, whose length depends on the set size (Xiao et al., "Efficient Similarity Joins for Near Duplicate
  Detection", 2008). Sets whose prefix has only unique shingles are pruned: most of a corpus, regardless of boilerplate.
- The remaining rows are bucketed by a min-hash of the sets they share a prefix column with. A row is indexed in its own
  bucket (`HOST`), and probes (`GUEST`) each other bucket that has a smaller row, within the size bound, with one of its
  prefix columns.
- Buckets are split into tiles. Each tile is multiplied over all columns, and emits link counts and connected components
  rather than pairs. In an oversized bucket, rows close to a common pivot need not be multiplied with each other.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brackish.llm.arrays import from_list_column
from brackish.llm.batches import Batches
from brackish.llm.frames import as_ratio, repartition_small_corpus, materialize_lookup
from brackish.llm.incidence import HOT_SETS, build_shingle_matrix
from brackish.llm.shingles import SparseRows
from brackish.llm.tiles import (
    GUEST,
    HOST,
    LINK_SUMMARY_SCHEMA,
    SETTLED,
    assign_tiles,
    assign_class_components,
    map_tiles,
    summarise_links,
)
from brackish.operators.keys import keep_latest_per_key
from brackish.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SLICE_ROWS = 1024
# A row with more entries than this counts as multiple rows when sizing a slice.
ENTRIES_PER_ROW = 512

Ratio = tuple[int, int]


def jaccard_components(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    n_words: int = SHINGLE_WORDS,
    count_links: bool = True,
    slice_rows: int = SLICE_ROWS,
    hot_sets: int = HOT_SETS,
) -> DataFrame:
    """Find connected components of `(doc_id, text)` rows, linking pairs with shingle Jaccard similarity >= `threshold`.

    Returns `(doc_id, n_shingles, component_id, n_links)`, where a component is labelled by its smallest id. Counting
    links can be quadratic in the size of a near-duplicate cluster; if `count_links` is false, `n_links` is omitted.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text of fewer than `n_words` words is one shingle.
    Null texts and texts without words have no shingles and no links. Rows with a null id are dropped. Every other row
    gets a result, and duplicate rows link to each other. Texts are not truncated, extra columns are ignored, and empty
    input returns no rows. Shingles and sets are identified by 64-bit hashes.
    """
    ratio = as_ratio(threshold)
    texts = repartition_small_corpus(
        docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    )
    profiles, entries = build_shingle_matrix(texts, n_words, hot_sets)
    distinct_sets = (
        profiles.filter("n_shingles > 0")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.max("n_shingles").alias("size"),
        )
    )
    distinct_sets = materialize(distinct_sets, "copies")
    rows = materialize(_candidate_rows(entries, distinct_sets, ratio), "sparse-rows")

    pivot_matches = materialize(
        _find_pivot_matches(rows, ratio, slice_rows, count_links), "settled"
    )
    indexed = rows.filter("bucket IS NOT NULL").join(
        pivot_matches.select("key", F.lit(SETTLED).alias("side")), "key", "left"
    )
    indexed = indexed.select(
        "key", "load", "bucket", F.coalesce("side", F.lit(HOST)).alias("side")
    )
    members = materialize(indexed.unionByName(_probe_rows(rows, ratio)), "members")
    tiled = assign_tiles(members, slice_rows).join(
        rows.drop("bucket", "load", "n_indexed", "n_probed"), "key"
    )
    summaries = map_tiles(
        tiled, partial(_multiply_tile, ratio), LINK_SUMMARY_SCHEMA
    ).union(_summarise_pivot_links(pivot_matches))

    components = profiles.join(
        assign_class_components(distinct_sets, summaries), "key", "left"
    )
    count_exprs = ["zeroifnull(n_links) AS n_links"] if count_links else []
    return components.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *count_exprs
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Documents with no words or a null id have no links and are kept. Rows sharing a kept id are deduplicated to one.
    """
    components = jaccard_components(docs, threshold, n_words, count_links=False)
    id_stats = components.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("rows")
    )
    duplicates = materialize_lookup(
        id_stats.filter("component_id < doc_id OR rows > 1"), "near-duplicates"
    )
    unique_docs = docs.join(
        duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti"
    )
    repeated_ids = duplicates.filter("component_id = doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
    )
    row_structs = versions.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        keep_latest_per_key(row_structs, ["doc_id"], ["version"]).select("row.*")
    )


def _candidate_rows(
    entries: DataFrame, distinct_sets: DataFrame, ratio: Ratio
) -> DataFrame:
    """Return the rows that pass the prefix filter, with their columns sorted by ascending frequency.

    At threshold t, a link to a smaller set needs an overlap of t times the row's size, so the first shared column is
    among the first `n_probed`. A link to a larger set needs 2t / (1 + t) times the size, so that column is among the
    first `n_indexed`.
    """
    numerator, denominator = ratio
    suffix_window = Window.partitionBy("key").orderBy(
        F.desc("n_sets"), F.desc("column")
    )
    in_probe_prefix = F.col("remaining") * denominator >= F.col("size") * numerator
    in_index_prefix = (
        F.col("remaining") * (numerator + denominator) >= F.col("size") * 2 * numerator
    )
    return (
        entries.repartition("key")
        .groupBy("key", "n_sets", "column", "anchor")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("remaining", F.sum("weight").over(suffix_window))
        .join(distinct_sets, "key")
        .groupBy(*distinct_sets.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("n_sets", "column", "weight"))).alias(
                "entries"
            ),
            F.count_if(in_probe_prefix).cast("int").alias("n_probed"),
            F.count_if(in_index_prefix).cast("int").alias("n_indexed"),
            F.min(F.when(in_index_prefix, F.col("anchor"))).alias("bucket"),
            F.ceil(F.count("*") / ENTRIES_PER_ROW).alias("load"),
        )
        .filter("n_probed > 0")
        .withColumns(
            {"columns": F.col("entries.column"), "weights": F.col("entries.weight")}
        )
        .drop("entries")
    )


def _probe_rows(rows: DataFrame, ratio: Ratio) -> DataFrame:
    """Return `(key, load, bucket, side)` for each other bucket in which a row could link to a smaller row."""
    numerator, denominator = ratio
    prefix_index = (
        rows.selectExpr(
            "bucket", "size", "explode(slice(columns, 1, n_indexed)) AS column"
        )
        .groupBy("column", "bucket")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    probes = rows.selectExpr(
        "key",
        "load",
        "size",
        "bucket AS home",
        "explode(slice(columns, 1, n_probed)) AS column",
    )
    size_filter = (F.col("smallest") <= F.col("size")) & (
        F.col("largest") * denominator >= F.col("size") * numerator
    )
    matches = probes.join(materialize(prefix_index, "prefix-index"), "column").filter(
        size_filter & ~F.expr("home <=> bucket")
    )
    return matches.select(
        "key", "load", "bucket", F.lit(GUEST).alias("side")
    ).distinct()


def _find_pivot_matches(
    rows: DataFrame, ratio: Ratio, slice_rows: int, count_links: bool
) -> DataFrame:
    """Return `(bucket, key, node, copies)` for the rows of oversized buckets that need no comparison with each other.

    For connected components, linking to the bucket's pivot is sufficient. To count links, rows must be within half that
    distance of the pivot: Jaccard distance is a metric, so by the triangle inequality they all link to each other.
    """
    numerator, denominator = (sum(ratio), 2 * ratio[1]) if count_links else ratio
    indexed = rows.filter("bucket IS NOT NULL")
    bucket_stats = indexed.groupBy("bucket").agg(
        F.sum("load").alias("load"), F.expr("max_by(key, (n_indexed, key)) AS key")
    )
    pivots = indexed.join(
        bucket_stats.filter(F.col("load") > slice_rows), "key", "left_semi"
    )
    pivots = materialize(
        pivots.selectExpr("bucket", "size AS pivot_size", "columns AS pivot_columns"),
        "pivots",
    )

    @F.arrow_udf("long")
    def compute_overlap(
        columns: pa.Array, weights: pa.Array, pivot_columns: pa.Array
    ) -> pa.Array:
        numpy_rows = (
            (row.values.to_numpy() for row in arrays)
            for arrays in (columns, weights, pivot_columns)
        )
        return pa.array(
            [
                weight[np.isin(cols, pivot)].sum()
                for cols, weight, pivot in zip(*numpy_rows)
            ],
            pa.int64(),
        )

    overlap = compute_overlap("columns", "weights", "pivot_columns")
    matches_pivot = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("pivot_size")) * numerator
    )
    return (
        indexed.join(pivots, "bucket")
        .filter(matches_pivot)
        .select("bucket", "key", "node", "copies")
    )


def _summarise_pivot_links(pivot_matches: DataFrame) -> DataFrame:
    cliques = pivot_matches.groupBy("bucket").agg(
        F.min("node").alias("root"), F.sum("copies").alias("members")
    )
    joined = pivot_matches.join(materialize(cliques, "cliques"), "bucket")
    return joined.selectExpr("key", "node", "root", "members - copies AS n_links")


def _multiply_tile(
    ratio: Ratio, rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Batches:
    numerator, denominator = ratio
    keys, sizes, sides = (rows[name].to_numpy() for name in ("key", "size", "side"))
    overlaps = SparseRows(
        from_list_column(rows["columns"])[0], *from_list_column(rows["weights"])
    ).overlaps(left, right)
    src, dst = np.nonzero(
        overlaps * (numerator + denominator)
        >= (sizes[left, None] + sizes[right]) * numerator
    )
    src, dst = left[src], right[dst]
    if left[0] == right[0] or sides[right[0]] == GUEST:
        # A self-joined slice yields each pair twice, and a cross-bucket pair belongs to the bucket of its smaller row.
        ranks = np.argsort(np.lexsort([keys, sizes]))
        is_ordered = ranks[src] < ranks[dst]
        src, dst = src[is_ordered], dst[is_ordered]
    return summarise_links(rows, src, dst)
