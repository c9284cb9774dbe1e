"""Transform landed pages or cells into cleaned, joined readings with station metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.operators.html_tables import (
    bind_columns,
    table_rows,
    deduplicated_page_rows,
)
from weirline.operators.pairing import label_station, materialize_pairs
from weirline.operators.partitioning import is_small, spread
from weirline.operators.units import (
    delivery_status,
    is_delivered,
    isolate_failures,
    pair_statuses,
    unit_outcomes,
)
from weirline.schemas import CELL_COLUMNS, METRICS, PAGE_KEY, UNIT_KEY
from weirline.storage.scratch import materialize

_STATION_COLUMNS = ("station_name", "station_order")


@dataclass(frozen=True)
class ExtractionResult:
    """Readings and unit statuses extracted from a set of pages.

    ``readings`` holds the rows of successful units. ``units`` holds each landed unit's ``status``,
    reading count (``n_rows``) and time range (``first_at`` to ``last_at``).
    """

    readings: DataFrame
    units: DataFrame

    def report(self, planned_units: DataFrame) -> DataFrame:
        """Return the outcome of each of the ``planned_units``, even those with no landed pages."""
        outcomes = planned_units.join(self.units, UNIT_KEY, "left")
        return outcomes.fillna({"status": "missing_page", "n_rows": 0})


def readings_from_cells(
    rows: DataFrame,
    stations: DataFrame,
    decimal_comma: bool = False,
    first_rain: bool = False,
) -> DataFrame:
    """Build readings for registered stations, including their load order columns.

    Numbers are validated after the join: one invalid number in a pair rejects its whole unit,
    while invalid values in unmatched rain rows or rows with an invalid timestamp are ignored.

    Jobs that need one reading per timestamp, or only the statuses, should set ``first_rain``. This
    returns one reading per level row, while statuses and counts still reflect all pairs.
    """
    pairs = materialize_pairs(rows, decimal_comma, first_rain)
    return _filter_accepted_pairs(
        pairs, materialize(label_station(pair_statuses(pairs), stations), "units")
    )


def extract_readings(
    pages: DataFrame,
    stations: DataFrame,
    first_rain: bool = False,
    in_place: bool = False,
) -> ExtractionResult:
    """Parse landed pages into readings, following the rules of :func:`readings_from_cells`.

    A unit also requires both of its pages, each with a three-column table. An empty table is
    valid, since that is what a station without a rain gauge returns.

    By default, pages are sampled for skew and repartitioned evenly. Prefer ``in_place`` for pages
    that are expensive to read twice and already evenly distributed.
    """
    rows = materialize(_page_rows(pages, stations, in_place), "page-rows")
    pairs = materialize_pairs(rows, first_rain=first_rain, has_copies=in_place)
    first_row_per_page = rows.filter(F.col("row_no").isNull() | (F.col("row_no") == 0))
    units = materialize(
        label_station(unit_outcomes(first_row_per_page, pairs), stations), "units"
    )
    return ExtractionResult(
        _filter_accepted_pairs(pairs, units), units.drop(*_STATION_COLUMNS)
    )


def _filter_accepted_pairs(pairs: DataFrame, units: DataFrame) -> DataFrame:
    """Filter pairs and add station columns in a single join to a table with one row per unit."""
    return isolate_failures(
        pairs.drop("bad_number", "n_pairs"), units, *_STATION_COLUMNS
    )


def _page_rows(
    pages: DataFrame, stations: DataFrame, in_place: bool = False
) -> DataFrame:
    """Return each page's cells and status. A page without rows yields one row of null cells."""
    metric_pages = pages.filter(F.col("metric").isin(*METRICS)).select(
        *PAGE_KEY,
        delivery_status().alias("status"),
        F.when(is_delivered(), F.col("html")).alias("html"),
    )
    if in_place:
        metric_pages = spread(metric_pages)
    # A registry too large to broadcast is joined after parsing to avoid sorting the HTML.
    if is_small(stations):
        metric_pages = metric_pages.join(
            F.broadcast(stations), "station_id", "left_semi"
        )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.col("has_table"), "no_table")
        .when(F.col("n_cols").isNull(), "bad_width")
        .otherwise("ok")
    )
    parse = table_rows if in_place else deduplicated_page_rows
    rows = parse(metric_pages, width=len(CELL_COLUMNS), outer=True)
    return bind_columns(
        rows.select(*PAGE_KEY, status.alias("status"), "row_no", "cells")
    )
