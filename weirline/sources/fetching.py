"""Fetch pages and write them to the landing table before any downstream read.

Spark may evaluate a lazy plan more than once. Persisting first ensures that the readings and the
report use the same responses, and that a rerun does not request them from the source again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline import schemas
from weirline.functions.text import decode_body
from weirline.operators.pruning import run_id_predicate
from weirline.schemas import PAGE_KEY
from weirline.sources.transports import Transport
from weirline.storage.tables import VERSION, Table

DEFAULT_CONCURRENCY = 32


def get_landing_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table for raw pages at ``path``, partitioned by ``run_id``."""
    return Table(spark, path, schemas.RAW_PAGES, ["run_id"])


def fetch_pages(
    requests: DataFrame, transport: Transport, max_concurrency: int
) -> DataFrame:
    """Fetch one page per request. Failures are returned as rows; only status 200 has ``html``."""
    if max_concurrency < 1:
        raise ValueError("max_concurrency must be at least 1")
    status = F.when(F.col("transport_error").isNull(), F.col("http_status"))
    body = F.when(status == 200, F.coalesce("body", F.lit(b"")))
    decoded_df = transport(requests.select(*PAGE_KEY, "url"), max_concurrency).select(
        *PAGE_KEY,
        status.alias("http_status"),
        decode_body(body, F.col("content_type")).alias("html"),
        "transport_error",
    )
    decode_failed = (F.col("http_status") == 200) & F.col("html").isNull()
    error = F.coalesce(
        "transport_error", F.when(decode_failed, "body is not valid in its charset")
    )
    return decoded_df.withColumn("fetch_error", error).drop("transport_error")


def fetch_and_land(
    requests: DataFrame,
    transport: Transport,
    landing_table: Table,
    max_concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Fetch and append missing pages, then return all landed pages for the requested runs."""
    run_filter = run_id_predicate(requests)
    version = landing_table.next_version()
    pending_df = requests.join(
        landing_table.read().filter(run_filter).select(PAGE_KEY), PAGE_KEY, "left_anti"
    )
    landing_table.append(fetch_pages(pending_df, transport, max_concurrency), version)
    return landing_table.read().filter(run_filter).drop(VERSION)
