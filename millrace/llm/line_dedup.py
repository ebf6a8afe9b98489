"""Remove boilerplate lines based on how many distinct sites contain them, regardless of repeats within a site."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.execution import materialize
from millrace.llm.columns import row_key, temp_column_name, join_lookup
from millrace.operators.hot_keys import BROADCAST_THRESHOLD_BYTES, LookupTable

MIN_SITES = 10
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are verified with an exact count.
_MARGIN_STD_ERRORS = 6


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def hash_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source"
) -> DataFrame:
    """Return each non-blank line's zero-based ``line_no`` and ``line_hash``, with its document's ``key`` and ``site``.

    ``n_lines`` is the number of non-blank lines in the document. Texts are read once, and 8 bytes are stored per line.
    """

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\v\f\r"))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    site_hash = F.when(F.col(site).isNotNull(), F.xxhash64(site))
    hashes = docs.select(
        row_key(doc_id, text), site_hash, F.transform(_split_lines(text), hash_line)
    )
    materialized = materialize(hashes.toDF("key", "site", "hashes"))
    with_counts = materialized.withColumn(
        "n_lines", F.array_size(F.array_compact("hashes"))
    )
    lines = with_counts.select(
        "key", "site", "n_lines", F.posexplode("hashes").alias("line_no", "line_hash")
    )
    return lines.filter("line_hash IS NOT NULL")


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites for each ``line_hash``.

    Sketches are partially aggregated within each task, so even a line on every page is shuffled only once per task.
    """
    lines_with_site = lines.filter("site IS NOT NULL")
    return lines_with_site.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def find_boilerplate_lines(
    lines: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each ``line_hash`` found on at least ``min_sites`` sites, with ``n_sites`` and an ``is_exact`` flag.

    Sketch estimates are used for lines well above or below the threshold. Only borderline lines are counted exactly.
    """
    margin = 1 + min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimated = build_site_sketches(lines, sketch_bits).select(
        "line_hash", F.hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = materialize(estimated.filter(F.col("n_sites") >= min_sites - margin))
    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = LookupTable(
        candidates.filter(~is_above_margin).select("line_hash"),
        ["line_hash"],
        broadcast_bytes,
    )
    exact_counts = (
        borderline.join_to(lines.select("line_hash", "site"))
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.union(exact_counts.withColumn("is_exact", F.lit(True)))


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    count_as: str | None = None,
    spare_whole_copies: bool = False,
    sketch_bits: int = SKETCH_BITS,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    count_copies_once: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` distinct sites.

    Lines are split on line feeds, trimmed of ASCII whitespace and compared by 64-bit hash. The remaining lines,
    including blank ones, are unchanged. All rows are preserved, even if every line is removed, and null text stays
    null. Documents with a null site are cleaned but don't contribute to site counts. ``count_as`` names a column to
    add or overwrite with the number of lines removed. Duplicate rows get the same result, and other columns are kept.

    A document consisting entirely of such lines is a widely copied text rather than a page with boilerplate.
    ``spare_whole_copies`` leaves it unchanged so that downstream deduplication can keep one copy.
    ``count_copies_once`` exempts no documents. Instead, it requires a line to also appear in ``min_sites`` distinct
    texts, so copying a text doesn't turn its lines into boilerplate, and exact and near duplicates lose the same lines.
    """
    lines = hash_lines(docs, doc_id, text, site)
    boilerplate = find_boilerplate_lines(
        lines, min_sites, sketch_bits, broadcast_bytes
    ).select("line_hash")
    matched_lines = LookupTable(boilerplate, ["line_hash"], broadcast_bytes).join_to(
        lines
    )
    if count_copies_once:
        by_text = matched_lines.withColumn("site", F.col("key.of_text"))
        boilerplate = find_boilerplate_lines(
            by_text, min_sites, sketch_bits, broadcast_bytes
        ).select("line_hash")
        matched_lines = LookupTable(
            boilerplate, ["line_hash"], broadcast_bytes
        ).join_to(lines)
    line_numbers = matched_lines.groupBy("key").agg(
        F.collect_set("line_no").alias("fact"), F.max("n_lines").alias("n_lines")
    )
    if spare_whole_copies:
        line_numbers = line_numbers.filter("size(fact) < n_lines")

    removed_col = temp_column_name()
    lines_col = temp_column_name()
    joined = join_lookup(
        docs, row_key(doc_id, text), line_numbers, removed_col, broadcast_bytes
    )
    has_boilerplate = F.col(removed_col).isNotNull()
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    cleaned = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.col(lines_col)[line_no]),
        "\n",
    )
    columns = {text: F.when(has_boilerplate, cleaned).otherwise(F.col(text))}
    if count_as:
        columns[count_as] = F.zeroifnull(F.array_size(removed_col)).cast("long")
    return (
        joined.withColumn(lines_col, F.when(has_boilerplate, _split_lines(text)))
        .withColumns(columns)
        .drop(removed_col, lines_col)
    )
