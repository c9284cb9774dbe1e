"""Audit the health of the source using its landed pages.

Window partitions here hold one feed's distinct pages, of which there is one per run.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.clock import HOUR, SECOND, elapsed
from weirline.operators.html_tables import pages_with_html, table_layouts, table_rows
from weirline.operators.timeline import assign_group_ids
from weirline.operators.units import is_delivered
from weirline.schemas import FEED_KEY, LEVEL, PAGE_KEY, UNIT_KEY
from weirline.sources.requests import add_collection_windows


def summarise_outcomes(pages: DataFrame) -> DataFrame:
    """Return the page count, bytes and page share of each fetch outcome, per run and metric."""
    status = F.col("http_status")
    n_bytes = F.zeroifnull(F.octet_length("html"))
    outcome = (
        F.when(F.col("fetch_error").isNotNull() | status.isNull(), "transport_error")
        .when(status != 200, F.concat(F.lit("http_"), status.cast("string")))
        .when(n_bytes == 0, "empty")
        .otherwise("delivered")
    )
    run_metric_window = Window.partitionBy("run_id", "metric")
    return (
        pages.select(*PAGE_KEY, outcome.alias("outcome"), n_bytes.alias("n_bytes"))
        .distinct()
        .groupBy("run_id", "metric", "outcome")
        .agg(F.count("*").alias("n_pages"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn(
            "page_share", F.col("n_pages") / F.sum("n_pages").over(run_metric_window)
        )
    )


def find_stale_pages(
    pages: DataFrame, runs: DataFrame, min_duration: timedelta = 12 * HOUR
) -> DataFrame:
    """Find streaks of runs that received an identical level page for a station.

    Pages are compared by SHA-256, so the HTML itself is never shuffled.
    """
    digests = (
        pages.filter((F.col("metric") == LEVEL) & is_delivered())
        .select(*UNIT_KEY, F.sha2("html", 256).alias("digest"))
        .distinct()
        .join(runs.select("run_id", "as_of"), "run_id")
    )
    feed_window = Window.partitionBy("station_id").orderBy("run_id")
    is_unchanged = F.col("digest") == F.lag("digest").over(feed_window)
    duration = elapsed(F.min_by("as_of", "run_id"), F.max_by("as_of", "run_id"))
    return (
        assign_group_ids(digests, feed_window, is_unchanged, "streak")
        .groupBy("station_id", "streak")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("n_pages"),
            duration.alias("frozen_seconds"),
        )
        .filter(F.col("frozen_seconds") >= min_duration // SECOND)
        .drop("streak")
    )


def find_layout_changes(pages: DataFrame) -> DataFrame:
    """Find pages whose header or column count differs from their feed's previous table.

    Columns are mapped by position, so a load would not detect two swapped columns.
    """
    page_layouts = table_layouts(pages_with_html(pages))
    layouts = page_layouts.select(
        *FEED_KEY, "run_id", "n_cols", "header_text"
    ).distinct()
    feed_window = Window.partitionBy(FEED_KEY).orderBy("run_id")
    lag_columns = {
        f"prev_{name}": F.lag(name).over(feed_window)
        for name in layouts.drop(*FEED_KEY).columns
    }
    return layouts.withColumns(lag_columns).filter(
        (F.col("n_cols") != F.col("prev_n_cols"))
        | (F.col("header_text") != F.col("prev_header_text"))
    )


def recover_damaged_rows(pages: DataFrame, only_damaged: bool = True) -> DataFrame:
    """Recover parseable rows from pages that are truncated (``cut_off``) or have a misnested table.

    ``suspect`` flags the last row of a truncated page, because its last cell may have lost digits
    and still look valid. Unmatched or out-of-order end tags lose no text and do not count as
    ``damage``; set ``only_damaged=False`` to include rows from those pages too.
    """
    is_suspect = F.col("damage").eqNullSafe("cut_off") & (
        F.col("row_no") == F.col("n_rows") - 1
    )
    rows = table_rows(pages_with_html(pages), only_damaged=only_damaged)
    return rows.select(
        *PAGE_KEY, "row_no", "cells", "damage", is_suspect.alias("suspect")
    ).distinct()


def plan_refetches(units: DataFrame, runs: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the date ranges to backfill per station: days no successful unit fully covered.

    A run fully covers only the day before its run date. The expected range spans the first to the
    last day fully covered by any of ``runs``.
    """
    run_days = add_collection_windows(runs).select(
        "run_id", F.unix_date("start_date").alias("day")
    )
    bounds = run_days.agg(F.min("day") - 1, F.max("day") + 1).first()
    # Add a sentinel day just outside each end, so every missing range lies between two covered days.
    sentinel_days = F.array([F.lit(day).cast("int") for day in bounds])
    covered_days = (
        units.filter(F.col("status") == "ok")
        .join(run_days, "run_id")
        .select("station_id", "day")
        .unionByName(
            stations.select("station_id", F.explode(sentinel_days).alias("day"))
        )
    )
    station_window = Window.partitionBy("station_id").orderBy("day")
    day = F.col("day")
    next_covered_day = F.lead("day").over(station_window)
    return covered_days.select(
        "station_id",
        F.date_from_unix_date(day + 1).alias("start_date"),
        F.date_from_unix_date(next_covered_day - 1).alias("end_date"),
        (next_covered_day - day - 1).alias("n_days"),
    ).filter(F.col("n_days") > 0)
