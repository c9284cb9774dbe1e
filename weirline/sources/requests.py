"""Plan the source requests for each run."""

from datetime import datetime
from string import Formatter
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.functions.clock import date_of
from weirline.operators.partitioning import cross_join_schedule
from weirline.schemas import METRICS, PAGE_KEY, UNIT_KEY

# Query string template for the source's export endpoint.
EXPORT_QUERY = "id={station_id}&data1={start_date}&data2={end_date}&tipo={metric}"


def create_single_run_schedule(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Create a one-run schedule. The run ID encodes the start time, so IDs sort chronologically."""
    return spark.range(1, numPartitions=1).select(
        F.lit(int(f"{as_of:%Y%m%d%H%M%S}")).alias("run_id"),
        F.lit(f"{as_of:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz").alias("as_of"),
    )


def add_collection_windows(runs: DataFrame) -> DataFrame:
    """Add each run's date range, from the day before ``as_of`` through the ``as_of`` date."""
    run_date = date_of("as_of")
    return runs.withColumns(
        {"start_date": F.date_sub(run_date, 1), "end_date": run_date}
    )


def plan_units(runs: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one unit of work per run and station."""
    return cross_join_schedule(
        stations.select("station_id"), runs.select("run_id")
    ).select(UNIT_KEY)


def plan_requests(
    runs: DataFrame,
    stations: DataFrame,
    base_url: str,
    query_template: str = EXPORT_QUERY,
) -> DataFrame:
    """Return one request per run, station and metric, with its date range and URL."""
    url = build_request_url(base_url, query_template)
    windows = add_collection_windows(runs).select("run_id", "start_date", "end_date")
    return build_metric_requests(
        cross_join_schedule(stations.select("station_id"), windows), url
    )


def build_metric_requests(units: DataFrame, url: Column) -> DataFrame:
    """Explode each unit into one request per metric, covering ``start_date`` to ``end_date``."""
    requests = units.withColumn("metric", F.explode(F.lit(list(METRICS))))
    return requests.select(*PAGE_KEY, "start_date", "end_date", url.alias("url"))


def build_request_url(base_url: str, query_template: str = EXPORT_QUERY) -> Column:
    """Build the request URL column from ``base_url`` and ``query_template``."""
    parts = urlsplit(base_url)
    if parts.scheme not in ("http", "https") or "@" in parts.netloc:
        raise ValueError(
            "The source address must be an http(s) URL without a login in it."
        )
    return F.concat(
        F.lit(base_url + ("&" if parts.query else "?")),
        _render_template(query_template),
    )


def _render_template(template: str) -> Column:
    """Replace each ``{column}`` placeholder with that column's value, cast to string."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(F.col(column).cast("string"))
    return F.concat(*parts)
