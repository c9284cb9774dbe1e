"""Compute unit statuses. A unit is one station's run, which succeeds or fails as a whole.

Statuses are aggregated and joined back, because a window partitioned by unit would put all rows
of the largest station into one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.schemas import METRICS, UNIT_KEY

# Possible unit statuses, in order of precedence.
STATUSES = ("fetch_error", "missing_page", "no_table", "bad_width", "bad_number", "ok")
_STATS_COLUMNS = ("n_rows", "first_at", "last_at")


def is_delivered() -> Column:
    """Return whether a landed page has HTTP 200, no fetch error and non-empty HTML. Never null."""
    delivered = (
        F.col("fetch_error").isNull()
        & (F.col("http_status") == 200)
        & (F.octet_length("html") > 0)
    )
    return F.coalesce(delivered, F.lit(False))


def delivery_status() -> Column:
    """Derive a landed page's status from its fetch result, without parsing it."""
    return (
        F.when(F.col("fetch_error").isNotNull(), "fetch_error")
        .when(~is_delivered(), "missing_page")
        .otherwise("ok")
    )


def page_statuses(pages: DataFrame) -> DataFrame:
    """Derive each unit's ``status`` from its two pages. An absent page is a ``missing_page``."""
    missing_rank = F.lit(STATUSES.index("missing_page"))
    ranks = [
        F.min(F.when(F.col("metric") == metric, _status_rank())) for metric in METRICS
    ]
    return pages.groupBy(UNIT_KEY).agg(
        _status_from_rank(F.least(*(F.coalesce(rank, missing_rank) for rank in ranks)))
    )


def pair_statuses(pairs: DataFrame) -> DataFrame:
    """Aggregate each unit's joined rows into a ``status``, row count and time range."""
    return pairs.groupBy(UNIT_KEY).agg(
        F.when(F.bool_or("bad_number"), "bad_number").otherwise("ok").alias("status"),
        F.sum("n_pairs").alias("n_rows"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )


def unit_outcomes(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Derive each unit's status from its pages, then its pairs, with stats for successful units."""
    status = F.col("status")
    pair_status = F.when(status == "ok", F.col("pair_status"))
    return (
        page_statuses(pages)
        .join(
            pair_statuses(pairs).withColumnRenamed("status", "pair_status"),
            UNIT_KEY,
            "left",
        )
        .withColumn("status", F.coalesce(pair_status, status))
        .withColumns(
            {name: F.when(status == "ok", F.col(name)) for name in _STATS_COLUMNS}
        )
        .fillna({"n_rows": 0})
        .drop("pair_status")
    )


def isolate_failures(
    rows: DataFrame, units: DataFrame, *extra_columns: str
) -> DataFrame:
    """Keep the rows of units whose ``status`` is ok, adding ``extra_columns`` from ``units``."""
    return rows.join(
        units.filter(F.col("status") == "ok").select(*UNIT_KEY, *extra_columns),
        UNIT_KEY,
    )


def require_all_feeds(pages: DataFrame) -> DataFrame:
    """Keep the pages of units for which both level and rain were delivered."""
    return isolate_failures(
        pages, page_statuses(pages.withColumn("status", delivery_status()))
    )


def _status_rank() -> Column:
    return F.array_position(F.lit(list(STATUSES)), F.col("status")).cast("int") - 1


def _status_from_rank(rank: Column) -> Column:
    return F.get(F.lit(list(STATUSES)), rank).alias("status")
