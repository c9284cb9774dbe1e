"""Remove boilerplate lines that appear on many sites, using only DataFrame functions.

Line frequency is measured in distinct sites, so a line repeated within a single site is never
boilerplate. Documents copied across many sites, with or without edits, also keep their body text;
choosing which copy to retain is left to deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.llm.documents import digest, pack_keyed_rows, row_key
from weirline.operators.partitioning import broadcast_if_small, join_lookup
from weirline.storage.scratch import materialize, materialize_result

MIN_SITES = 10
# Shared lines totalling less than a paragraph are boilerplate, even if there is little other text.
MIN_BODY_CHARS = 400
_WHITESPACE = " \t\r\f\v"
# Skip the exact count when an estimate is this many standard errors from the threshold.
_SKETCH_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 10,
) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``n_lines`` and ``n_removed`` for each input row.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace. A line is considered
    shared, and is removed, if it occurs with at least ``min_sites`` distinct ``site_col`` values
    and in at least that many distinct texts. All other lines, including blank ones, are unchanged.

    A text is a near-duplicate if shared lines make up most of it and, ignoring repeats, total at
    least ``MIN_BODY_CHARS`` characters. In that case, only lines that mostly occur outside
    near-duplicates, such as footers, are removed.

    Null text stays null and has zero lines; text that is all boilerplate becomes empty. Texts are
    never truncated. Null sites do not count towards ``min_sites``, but their documents are still
    cleaned. Duplicate rows and rows with null or duplicate ids each get the result for their own
    text. Empty input returns no rows, and other columns are ignored.
    """
    cleaned = _strip_boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def clean_documents(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 10,
) -> DataFrame:
    """Clean ``text`` as in :func:`remove_boilerplate`, preserving all other columns.

    Documents that become blank are dropped; those that were already blank or null are kept.
    """
    cleaned = _strip_boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    remaining = cleaned.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_key`` with at least ``min_sites`` distinct ``site`` values.

    Each task builds partial sketches that the aggregation merges, so even the most frequent line
    costs one HyperLogLog of ``2 ** sketch_bits`` registers per task. Only lines with an estimate
    near the threshold are counted exactly, and those have low site cardinality.
    """
    margin = _SKETCH_MARGIN_SIGMAS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    candidates = materialize(
        lines.groupBy("line_key")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
                "estimate"
            )
        )
        .filter(F.col("estimate") >= min_sites - margin - 1),
        "estimates",
    )
    above_margin = F.col("estimate") > min_sites + margin
    confirmed = (
        join_lookup(lines, candidates.filter(~above_margin), ["line_key"], "left_semi")
        .groupBy("line_key")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(above_margin)
        .select("line_key")
        .union(confirmed.select("line_key"))
    )


def _find_boilerplate_lines(lines: DataFrame, min_texts: int) -> DataFrame:
    """Return ``text_key`` and ``line_key`` for frequent ``lines``, excluding copied body text."""
    line_counts = materialize(
        lines.groupBy("text_key", "text_chars", "line_key", "line_chars").agg(
            F.count_distinct("line_no").alias("times")
        ),
        "printed",
    )
    shared_keys = (
        line_counts.groupBy("line_key").count().filter(F.col("count") >= min_texts)
    )
    by_text = Window.partitionBy("text_key")
    is_long = F.sum("line_chars").over(by_text) >= MIN_BODY_CHARS
    is_majority = 2 * F.sum(F.col("line_chars") * F.col("times")).over(by_text) > F.col(
        "text_chars"
    )
    shared_lines = materialize(
        join_lookup(
            line_counts, materialize(shared_keys, "varied"), ["line_key"], "left_semi"
        ).select("text_key", "line_key", (is_long & is_majority).alias("in_copy")),
        "shared",
    )
    in_copy = F.col("in_copy")
    copy_ratios = shared_lines.groupBy("line_key").agg(
        F.avg(in_copy.cast("int")).alias("in_copies")
    )
    template_lines = materialize(copy_ratios.filter(F.col("in_copies") < 0.5), "frames")
    boilerplate_in_copies = join_lookup(
        shared_lines.filter(in_copy), template_lines, ["line_key"], "left_semi"
    )
    return (
        shared_lines.filter(~in_copy).unionByName(boilerplate_in_copies).drop("in_copy")
    )


def _strip_boilerplate_lines(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    def find_lines_to_remove() -> DataFrame:
        lines = materialize(_hash_lines(docs, site_col), "lines").select(
            "*", "row_key.text_key"
        )
        frequent = materialize(
            find_frequent_lines(lines, min_sites, sketch_bits), "widespread"
        )
        candidates = materialize(
            join_lookup(lines, frequent, ["line_key"], "left_semi"), "suspects"
        )
        boilerplate = materialize(
            _find_boilerplate_lines(candidates, min_sites), "boilerplate"
        )
        matches = join_lookup(
            candidates, boilerplate, ["text_key", "line_key"], "left_semi"
        )
        return matches.groupBy("row_key").agg(F.collect_set("line_no").alias("removed"))

    removals = materialize_result(docs.sparkSession, find_lines_to_remove, "removals")
    joined = pack_keyed_rows(docs).join(broadcast_if_small(removals), "row_key", "left")
    lines, removed = F.col("lines"), F.col("removed")
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    return joined.withColumn("lines", F.split("row.text", "\n")).select(
        "row",
        F.when(removed.isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        _array_size_or_zero(lines).alias("n_lines"),
        _array_size_or_zero(removed).alias("n_removed"),
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return the hash, line number and length of each non-blank line, dropping its text."""
    keyed = docs.select(row_key(), F.col(site_col).cast("string").alias("site"), "text")
    lines = keyed.withColumn("text_chars", F.length("text")).select(
        "row_key",
        "site",
        "text_chars",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(_WHITESPACE))
    line_columns = {"line_key": digest(trimmed), "line_chars": F.length(trimmed)}
    return lines.filter(trimmed != "").withColumns(line_columns).drop("line")


def _array_size_or_zero(array_col: Column) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")
