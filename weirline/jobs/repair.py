"""Fill gaps left by failed runs by refetching the affected days from the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analytics.series import compute_daily_summaries
from weirline.audits.pages import plan_refetches
from weirline.jobs.collection import Source
from weirline.jobs.corrections import CorrectedHistory
from weirline.operators.readings import extract_readings
from weirline.schemas import STATION_DAY_KEY, UNIT_KEY
from weirline.sources.fetching import fetch_and_land, get_landing_table
from weirline.sources.requests import build_metric_requests, build_request_url
from weirline.storage.scratch import materialize, scratch_scope
from weirline.storage.tables import VERSION, KeyedTable, Table

_REPORT_SCHEMA = (
    "attempt string, run_id bigint, station_id string, start_date date, end_date date, "
    "status string, n_rows bigint"
)
_SUMMARY_SCHEMA = (
    "station_name string, observed_date date, n_readings bigint, n_inserted bigint, "
    "n_updated bigint, first_level_m double, last_level_m double, min_level_m double, "
    "max_level_m double, max_at timestamp_ntz, median_level_m double, rain_mm double, n_rain bigint"
)
# All date ranges are fetched at the same time, so precedence is not based on recency.
_PRECEDENCE_COLUMNS = ("station_order", "run_id", "level_row_no", "rain_row_no")


class Repair(CorrectedHistory):
    """Applies repairs as corrections to a target's history while collection keeps appending."""

    @property
    def repair_report(self) -> KeyedTable:
        """The status and row count of each date range in each attempt."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/repair_report",
            _REPORT_SCHEMA,
            ["attempt", *UNIT_KEY],
        )

    @scratch_scope()
    def refetch(
        self,
        runs: DataFrame,
        stations: DataFrame,
        source: Source,
        attempt: str = "first",
    ) -> DataFrame:
        """Refetch, apply and report on days that no successful unit of ``runs`` fully covered.

        Each date range is its own unit, with a ``run_id`` that encodes its start and end dates.
        Rerunning an attempt resumes from its landed responses. A new attempt refetches the ranges
        that no other attempt has repaired.
        """
        if not attempt.replace("-", "").isalnum():
            raise ValueError("An attempt is named by letters, digits and dashes.")
        in_attempt = F.col("attempt") == attempt
        dates = (F.date_format(name, "yyyyMMdd") for name in ("start_date", "end_date"))
        ranges = materialize(
            plan_refetches(self.report.current(), runs, stations)
            .withColumn("run_id", F.concat(*dates).cast("bigint"))
            .join(
                self.repair_report.current(~in_attempt).filter("status = 'ok'"),
                UNIT_KEY,
                "left_anti",
            ),
            "ranges",
        )
        pages = fetch_and_land(
            build_metric_requests(ranges, build_request_url(source.address)),
            source.transport,
            get_landing_table(self.spark, f"{self.folder}/repair_landing/{attempt}"),
            source.max_concurrency,
        )
        result = extract_readings(pages, stations, first_rain=True)
        self.apply_corrections(result.readings, _PRECEDENCE_COLUMNS)
        self.repair_report.upsert(
            result.report(ranges).withColumn("attempt", F.lit(attempt))
        )
        return self.repair_report.current(in_attempt)

    def summarise(self) -> DataFrame:
        """Store and return the daily summary of the full history, with insert and update counts."""
        is_insert = F.col("action") == "insert"
        counts = (
            self.amendments()
            .groupBy(STATION_DAY_KEY)
            .agg(
                F.count_if(is_insert).alias("n_inserted"),
                F.count_if(~is_insert).alias("n_updated"),
            )
        )
        daily = compute_daily_summaries(self.corrections.over(self.history.readings()))
        daily = daily.join(counts, STATION_DAY_KEY, "left").fillna(
            0, ["n_inserted", "n_updated"]
        )
        summary = Table(self.spark, f"{self.folder}/daily_summary", _SUMMARY_SCHEMA)
        return summary.read([summary.append(daily)]).drop(VERSION)
