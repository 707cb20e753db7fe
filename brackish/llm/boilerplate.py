"""Remove boilerplate lines shared by many sites, such as navigation, notices and signatures.

Lines are flagged by distinct site count rather than frequency, so a line repeated within one site is kept. The count
is estimated with a HyperLogLog sketch, which has a fixed size and is merged before the shuffle, however common the
line. Only lines whose estimate is within the error margin of the threshold get an exact count.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brackish.llm.frames import (
    join_lookup,
    materialize_lookup,
    unique_column_name,
    version_key,
)
from brackish.operators.costly import with_column_once
from brackish.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12
MARGIN_IN_STANDARD_ERRORS = 5


def _lines() -> Column:
    return F.split("text", "\n")


def line_occurrences(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return `(document, site, position, line)` for each non-blank line; `line` and `site` are 64-bit hashes."""
    site = F.col(site) if isinstance(site, str) else site
    keyed = docs.select(
        version_key().alias("document"),
        F.xxhash64(site, site.isNull()).alias("site"),
        "text",
    )
    lines = keyed.select(
        "document", "site", F.posexplode(_lines()).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter(
        "line != ''"
    )
    return trimmed.withColumn("line", F.xxhash64("line"))


def _assign_canonical_site(occurrences: DataFrame) -> DataFrame:
    """Return `(line, site)`, attributing all exact duplicates of a text to one canonical site."""
    canonical = occurrences.groupBy("document.text_hash", "line").agg(
        F.min("site").alias("site")
    )
    return materialize(canonical.select("line", "site"), "credited-lines")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return the `line` values that occur on at least `min_sites` distinct sites."""
    margin = math.ceil(
        min_sites * MARGIN_IN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    n_sites = F.col("sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(estimate.alias("sites"))
    estimates = materialize(
        estimates.filter(n_sites >= min_sites - margin), "line-spread"
    )
    borderline = occurrences.join(
        estimates.filter(n_sites < min_sites + margin), "line", "left_semi"
    )
    # Materialize first: Spark would skip skew join handling for a hot line if a groupBy on it directly followed.
    borderline = materialize(borderline.select("line", "site"), "doubtful-lines")
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("sites")
    )
    return (
        estimates.filter(n_sites >= min_sites + margin)
        .union(exact_counts.filter(n_sites >= min_sites))
        .select("line")
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    sketch_bits: int = SKETCH_BITS,
    count_column: str = "lines_removed",
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove every line that occurs on at least `min_sites` sites from documents `(doc_id, text, ...)`.

    Returns all rows and columns, with the cleaned `text` and the number of removed lines in `count_column`. Lines are
    split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are kept. Null text
    stays null, and text that is all boilerplate becomes empty. Null sites count as one site. Duplicate rows, null ids
    and texts of any length are processed normally. Extra columns may have any name. Empty input gives empty output.

    An article mirrored on enough sites loses all its lines in every copy. With `spare_mirrors`, exact duplicates of a
    whole text count as one site, leaving it to document deduplication to keep one of them.
    """
    occurrences = materialize(line_occurrences(docs, site), "lines")
    line_sites = _assign_canonical_site(occurrences) if spare_mirrors else occurrences
    boilerplate = materialize_lookup(
        find_boilerplate_lines(line_sites, min_sites, sketch_bits), "boilerplate"
    )
    removals = occurrences.join(boilerplate, "line", "left_semi").groupBy("document")
    removals = materialize_lookup(
        removals.agg(F.collect_set("position").alias("at")),
        "doomed-lines",
        F.size("at") * 4,
    )

    joined, positions_col = join_lookup(docs, version_key(), removals)
    lines_col = unique_column_name(joined, "lines")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.get(lines_col, position)),
        "\n",
    )
    has_boilerplate = F.col(positions_col).isNotNull()
    with_lines = joined.withColumn(lines_col, F.when(has_boilerplate, _lines()))
    # With a plain `withColumn`, a downstream filter on the text would inline the split into the per-line transform.
    cleaned = with_column_once(
        with_lines,
        "text",
        F.when(has_boilerplate, cleaned_text).otherwise(F.col("text")),
    )
    n_removed = F.when(has_boilerplate, F.size(positions_col)).otherwise(0).cast("long")
    return cleaned.withColumn(count_column, n_removed).drop(positions_col, lines_col)
