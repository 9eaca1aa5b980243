"""Line deduplication: remove boilerplate lines that appear on many different sites.

Lines are flagged by distinct site count rather than frequency, so a line repeated a million times on a single site
is kept. Only built-in DataFrame functions are used.

Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank lines are never boilerplate.
Documents with a null site together count as one additional site. Duplicate rows do not affect site counts.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editlake.functions import sketches
from editlake.llm.columns import (
    all_columns,
    join_lookup,
    pack_other_columns,
    row_key,
    unique_column_name,
)
from editlake.sources.scratch import materialize, materialized

_WHITESPACE = " \t\r\v\f"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = 5,
    precision: int = 12,
    keep_originals: bool = False
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each ``text``.

    Adds ``n_lines`` and ``n_removed_lines``. Text without boilerplate, including null, is returned unchanged; null
    text has zero lines. Aggregation and matching use only line hashes. The text is scanned twice and shuffled at
    most once, for the join with the line numbers to remove.

    A document duplicated in full across ``min_sites`` sites is entirely boilerplate. With ``keep_originals``, the
    copy with the lowest ``doc_id`` is left intact, at the cost of one extra scan.
    """
    with materialized(_explode_line_hashes(docs, site), "lines") as line_hashes:
        row_count = line_hashes.count()
        # Both sides are materialized, so adaptive query execution can split partitions skewed by very common lines.
        occurrences = line_hashes.join(
            _find_frequent_lines(line_hashes, min_sites, precision, row_count),
            "line",
            "left_semi",
        )
        line_numbers = F.sort_array(F.collect_set("number"))
        removals = occurrences.groupBy("key").agg(line_numbers.alias("numbers"))
        if keep_originals:
            removals = removals.join(
                _find_canonical_docs(docs, site, min_sites), "key", "left_anti"
            )
        removals_by_doc = materialize(removals, "lost-lines", row_count)

    temp_name = unique_column_name(docs, "lost")
    removed_indices = F.col(temp_name)
    lines = F.split("text", "\n")
    output_cols = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            _join_lines_excluding(lines, removed_indices)
        ),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("long"),
        "n_removed_lines": F.zeroifnull(F.array_size(removed_indices)).cast("long"),
    }
    return (
        join_lookup(docs, row_key(), removals_by_doc, temp_name)
        .withColumns(output_cols)
        .drop(temp_name)
    )


def strip_boilerplate(
    docs: DataFrame, *, site: str = "source", **options: int
) -> DataFrame:
    """Like :func:`remove_boilerplate`, but keep the input columns and drop documents that are entirely boilerplate.

    If a document is duplicated in full across ``min_sites`` sites, the copy with the lowest ``doc_id`` is kept intact.
    """
    packed_docs = docs.select(
        "doc_id", "text", F.col(site).alias("source"), pack_other_columns()
    )
    cleaned = remove_boilerplate(packed_docs, keep_originals=True, **options)
    filtered = cleaned.filter(
        (F.col("n_removed_lines") == 0)
        | (F.btrim("text", F.lit(_WHITESPACE + "\n")) != "")
    )
    return filtered.select("others.*", "text").select(*all_columns(docs))


def find_boilerplate_lines(
    docs: DataFrame, *, site: str = "source", min_sites: int = 5, precision: int = 12
) -> DataFrame:
    """Find lines that occur on at least ``min_sites`` sites.

    Returns the hash ``line``, ``n_sites``, and whether that count is ``exact``. Distinct sites are estimated by
    merging per-task HyperLogLog sketches with ``2**precision`` registers. Only lines whose estimate is too close to
    the threshold are recounted exactly, and those have few distinct sites.
    """
    return _find_frequent_lines(_explode_line_hashes(docs, site), min_sites, precision)


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, precision: int, row_count: int | None = None
) -> DataFrame:
    margin = max(1.0, _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision) * min_sites)
    site_sketches = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", precision).alias("sketch")
    )
    estimates = site_sketches.select(
        "line", sketches.estimate_distinct("sketch").alias("n_sites")
    )
    candidates = materialize(
        estimates.filter(F.col("n_sites") >= min_sites - margin),
        "line-spread",
        row_count,
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = lines.join(candidates.filter(~is_above_margin), "line", "left_semi")
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact")
    )
    site_counts = (
        candidates.filter(is_above_margin)
        .withColumn("exact", F.lit(False))
        .unionByName(exact_counts)
    )
    return materialize(
        site_counts.filter(F.col("n_sites") >= min_sites), "boilerplate", row_count
    )


def _explode_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    keyed_docs = docs.select(
        row_key().alias("key"), F.xxhash64(site).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "key", "site", F.posexplode(F.split("text", "\n")).alias("number", "content")
    )
    content = F.btrim("content", F.lit(_WHITESPACE))
    return lines.filter(content != "").select(
        "key", "site", "number", F.xxhash64(content).alias("line")
    )


def _find_canonical_docs(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Return the lowest row ``key`` for each text duplicated line for line across at least ``min_sites`` sites."""
    lines = F.array_remove(
        F.transform(
            F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
        ),
        "",
    )
    doc_hashes = docs.select(
        row_key().alias("key"),
        F.xxhash64(site).alias("site"),
        F.xxhash64(lines).alias("whole"),
    )
    by_site = doc_hashes.groupBy("whole", "site").agg(F.min("key").alias("key"))
    site_counts = by_site.groupBy("whole").agg(
        F.min("key").alias("key"), F.count("*").alias("n_sites")
    )
    return site_counts.filter(F.col("n_sites") >= min_sites).select("key")


def _join_lines_excluding(lines: Column, removed_indices: Column) -> Column:
    """Concatenate ``lines`` in linear time, skipping ``removed_indices``, which must be sorted in ascending order."""
    gaps = F.transform(
        removed_indices,
        lambda line_index, i: line_index
        - F.coalesce(F.get(removed_indices, i - 1), F.lit(-1))
        - 1,
    )
    removal_mask = F.flatten(
        F.transform(
            gaps, lambda gap: F.array_append(F.array_repeat(F.lit(False), gap), True)
        )
    )
    return F.array_join(
        F.zip_with(
            lines,
            removal_mask,
            lambda line, is_removed: F.when(~is_removed.eqNullSafe(True), line),
        ),
        "\n",
    )
