"""Prune scans of a large table to the data that a batch can affect."""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.clock import date_of, start_of_day, start_of_month
from weirline.schemas import DATE, MONTH, STATION_DAY_KEY
from weirline.storage.scratch import materialize

_MAX_LISTED_RUNS = 1000
_DAY_RANGES = 16

# Inclusive (start, end) date ranges.
DayRanges = list[tuple[Column, Column]]


def run_ids(rows: DataFrame) -> list[int]:
    """Collect the sorted, distinct run ids in ``rows``. The schedule bounds their number."""
    return sorted(row.run_id for row in rows.select("run_id").distinct().collect())


def run_id_predicate(rows: DataFrame) -> Column:
    """Build a predicate for the runs in ``rows``. With few runs, it is pushed down to Parquet."""
    runs = rows.select("run_id").distinct()
    collected_ids = [row.run_id for row in runs.take(_MAX_LISTED_RUNS + 1)]
    return F.col("run_id").isin(
        collected_ids if len(collected_ids) <= _MAX_LISTED_RUNS else runs
    )


def station_days(batch: DataFrame, margin_days: int = 0) -> DataFrame:
    """Return the distinct station-days in the batch, plus those within ``margin_days`` of them."""
    day_offset = F.explode(F.sequence(F.lit(-margin_days), F.lit(margin_days)))
    expanded = batch.withColumn("shift", day_offset if margin_days else F.lit(0))
    return expanded.select(
        "station_name", F.date_add(date_of(), "shift").alias(DATE)
    ).distinct()


def filter_to_station_days(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``existing`` to exactly the station-days on which the batch has readings.

    A few stations always send late data, so pruning by date alone keeps weeks of every station.
    """
    batch_days = materialize(station_days(batch), "touched-days")
    pruned = prune_to_batch_dates(
        existing, batch_days.withColumn("observed_at", start_of_day(F.col(DATE)))
    )
    matching = pruned.withColumn(DATE, date_of()).join(
        batch_days, STATION_DAY_KEY, "left_semi"
    )
    return matching.select(existing.columns)


def prune_to_batch_dates(
    existing: DataFrame, batch: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Filter ``existing`` to ranges that cover the batch's dates and may include other dates.

    Date-partitioned tables skip the remaining data. Other tables are filtered right after the scan.
    """
    ranges = day_ranges(batch, margin_days)
    if MONTH in existing.columns:
        return existing.filter(date_range_predicate(ranges))
    return existing.filter(matches_any_range(ranges, date_of().between))


def day_ranges(batch: DataFrame, margin_days: int = 0) -> DayRanges:
    """Return a few ranges covering the batch's distinct dates, which are few enough to collect.

    Ranges are split at the largest gaps, so a logger whose clock was reset adds one day in 2000
    rather than the decades since.
    """
    days = sorted(
        day for (day,) in batch.select(F.unix_date(date_of())).distinct().collect()
    )
    gaps = [gap for gap in pairwise(days) if gap[1] - gap[0] > 2 * margin_days + 1]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _DAY_RANGES - 1]
    bounds = sorted(
        [*days[:1], *days[-1:], *(day for gap in largest_gaps for day in gap)]
    )
    return [
        (_date_literal(start - margin_days), _date_literal(end + margin_days))
        for start, end in zip(bounds[::2], bounds[1::2])
    ]


def date_range_predicate(ranges: DayRanges) -> Column:
    """Build a predicate that prunes both partitions and Parquet pages of a date-partitioned table."""
    month_predicate = matches_any_range(
        ranges, lambda start, end: F.col(MONTH).between(start_of_month(start), end)
    )
    return month_predicate & matches_any_range(ranges, F.col(DATE).between)


def matches_any_range(
    ranges: DayRanges, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return whether ``predicate`` holds for the start and end date of any range."""
    return reduce(or_, (predicate(start, end) for start, end in ranges), F.lit(False))


def _date_literal(unix_day: int) -> Column:
    return F.date_from_unix_date(F.lit(unix_day))
