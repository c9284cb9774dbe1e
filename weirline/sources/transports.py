"""Transports that fetch live HTTP responses or replay recorded ones.

A transport takes a DataFrame with a ``url`` column and a limit on concurrent requests. It returns
the same rows with ``http_status``, ``content_type``, ``body`` and ``transport_error``. A failed
request is returned as a regular row, so it never affects other requests.
"""

import base64
import threading
import time
import urllib.request
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from weirline import __version__
from weirline.operators.partitioning import split_by_hash
from weirline.session import ship_with_tasks
from weirline.sources.web import (
    MAX_REDIRECTS,
    REDIRECT_STATUSES,
    HttpClient,
    decompress,
    resolve_redirect,
)
from weirline.storage.scratch import materialize

ship_with_tasks(__name__)

Transport = Callable[[DataFrame, int], DataFrame]

_RESPONSE_SCHEMA = pa.schema(
    {
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "body": pa.binary(),
        "transport_error": pa.string(),
    }
)
# A task yields a batch after this many requests per thread, which bounds its memory usage.
_REQUESTS_PER_THREAD = 16
TIMEOUT_S = 300.0


@dataclass(frozen=True)
class RecordedSource:
    """Transport that replays a table of recorded responses. Unknown URLs return 404."""

    responses: DataFrame

    def __call__(self, requests: DataFrame, max_concurrency: int) -> DataFrame:
        """Look up responses by URL. ``max_concurrency`` is ignored, as no server is contacted."""
        # Force a sort-merge join: bodies compress so well that Spark would try to broadcast them.
        recorded_df = self.responses.withColumn("recorded", F.lit(True)).hint("merge")
        status = F.when(F.col("recorded"), F.col("http_status")).otherwise(404)
        return (
            requests.join(recorded_df, "url", "left")
            .withColumn("http_status", status)
            .select(*requests.columns, *_RESPONSE_SCHEMA.names)
        )


@dataclass(frozen=True)
class RecordedExchanges:
    """Transport that replays a network capture, emulating an authenticated :class:`HttpSource`.

    The capture has one raw response per URL. Redirects are resolved by joins that exclude bodies.
    """

    exchanges: DataFrame
    timeout_s: float = TIMEOUT_S

    def __call__(self, requests: DataFrame, max_concurrency: int) -> DataFrame:
        """Return each request's final response after redirects. Unknown URLs return 404."""
        responses = self.exchanges.fillna({"needs_login": False, "delay_ms": 0})
        responses = responses.withColumnRenamed("url", "at")
        resolved_requests = materialize(
            self._redirected(requests, responses), "reached"
        )
        # Filter before the join: most of a capture is never requested, and bodies dominate its size.
        url_hashes = materialize(
            resolved_requests.select(F.xxhash64("at").alias("key_hash")).distinct(),
            "urls",
        )
        matched_responses, _ = split_by_hash(responses, F.xxhash64("at"), url_hashes)
        final_responses = resolved_requests.join(
            matched_responses.hint("merge"), "at", "left"
        )
        is_unauthorized = F.col("needs_login") & ~F.col("has_login")
        elapsed_ms = F.col("waited") + F.zeroifnull("delay_ms")
        error = (
            F.when(F.col("n_hops") == MAX_REDIRECTS, "TooManyRedirects")
            .when(F.col("at").isNull(), "ValueError")
            .when(elapsed_ms > 1000 * self.timeout_s, "TimeoutError")
            .when(~is_unauthorized, F.col("transport_error"))
        )
        status = F.when(F.col("needs_login").isNull(), 404).when(is_unauthorized, 401)
        body = F.when(F.col("http_status") == 200, F.coalesce("body", F.lit(b"")))
        is_corrupt = (F.col("http_status") == 200) & F.col("body").isNull()
        return (
            final_responses.withColumn(
                "http_status", status.otherwise(F.col("http_status"))
            )
            .withColumn(
                "body",
                F.arrow_udf(_decompress_batch, "binary")(body, "content_encoding"),
            )
            .withColumn(
                "transport_error",
                F.coalesce(error, F.when(is_corrupt, "BadContentEncoding")),
            )
            .select(*requests.columns, *_RESPONSE_SCHEMA.names)
        )

    def _redirected(self, requests: DataFrame, responses: DataFrame) -> DataFrame:
        """Follow redirects, adding the final URL (``at``), auth state, delay and redirect count."""
        is_redirect = F.col("http_status").isin(*REDIRECT_STATUSES) & (
            F.col("location") != ""
        )
        redirect_target = F.arrow_udf(
            _resolve_redirect_batch, "url string, same_origin boolean"
        )("at", "location")
        redirects = responses.where(
            is_redirect & F.col("transport_error").isNull()
        ).select(
            F.col("at").alias("origin"),
            "needs_login",
            "delay_ms",
            redirect_target.alias("onward"),
        )
        # Force a sort-merge join: URLs compress so well that Spark would broadcast all redirects.
        redirects = materialize(redirects, "redirects").hint("merge")
        has_redirect = F.col("origin").isNotNull()
        state_updates = {
            "at": F.when(has_redirect, F.col("onward.url")).otherwise(F.col("at")),
            "has_login": F.col("has_login")
            & (~has_redirect | F.col("onward.same_origin")),
            "waited": F.col("waited") + F.zeroifnull("delay_ms"),
            "n_hops": F.col("n_hops") + has_redirect.cast("int"),
        }
        join_condition = F.expr("origin = at AND (has_login OR NOT needs_login)")
        state_df = requests.selectExpr(
            "*", "url at", "true has_login", "0L waited", "0 n_hops"
        )
        for _ in range(MAX_REDIRECTS):
            state_df = (
                state_df.join(redirects, join_condition, "left")
                .withColumns(state_updates)
                .drop(*redirects.columns)
            )
        return state_df


@dataclass(frozen=True)
class BasicAuthCredentials:
    """A user and password for HTTP Basic authentication, kept out of logs and tracebacks."""

    user: str = field(repr=False)
    password: str = field(repr=False)

    def header(self) -> str:
        """Return the ``Authorization`` header value."""
        return (
            "Basic "
            + base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        )


@dataclass(frozen=True)
class HttpSource:
    """Transport that sends requests to the live source from the executors.

    Each thread reuses its connection and accepts compressed responses. Credentials are forwarded
    only on same-origin redirects (same scheme, host and port). The timeout spans all redirects.
    ``handlers`` are factories for extra ``urllib`` handlers, e.g. for a proxy or a private CA.
    """

    login: BasicAuthCredentials | None = None
    user_agent: str = f"weirline/{__version__}"
    timeout_s: float = TIMEOUT_S
    handlers: tuple[Callable[[], urllib.request.BaseHandler], ...] = ()
    clock: Callable[[], float] = time.monotonic

    def __call__(self, requests: DataFrame, max_concurrency: int) -> DataFrame:
        """Fetch responses, dividing ``max_concurrency`` across tasks and their threads."""
        n_tasks = min(
            max_concurrency, requests.sparkSession.sparkContext.defaultParallelism
        )
        schema = StructType([*requests.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
        fetch_partition = partial(
            self._answer_batches, threads=max_concurrency // n_tasks
        )
        return requests.repartition(n_tasks, "url").mapInArrow(fetch_partition, schema)

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch], threads: int
    ) -> Iterator[pa.RecordBatch]:
        clients: dict[int, HttpClient] = defaultdict(self._client)
        batch_size = threads * _REQUESTS_PER_THREAD
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    request_batch = batch.slice(start, batch_size)
                    responses = pool.map(
                        partial(_fetch_response, clients),
                        request_batch["url"].to_pylist(),
                    )
                    response_batch = pa.RecordBatch.from_pylist(
                        list(responses), _RESPONSE_SCHEMA
                    )
                    yield pa.RecordBatch.from_arrays(
                        request_batch.columns + response_batch.columns,
                        request_batch.schema.names + _RESPONSE_SCHEMA.names,
                    )
        for client in clients.values():
            client.hang_up()

    def _client(self) -> HttpClient:
        headers = {"User-Agent": self.user_agent}
        if self.login:
            headers["Authorization"] = self.login.header()
        return HttpClient(
            headers,
            self.timeout_s,
            [factory() for factory in self.handlers],
            self.clock,
        )


def _fetch_response(clients: dict[int, HttpClient], url: str) -> dict:
    client = clients[threading.get_ident()]
    try:
        return client.get(url)
    except Exception as error:
        client.hang_up()
        # Record only the exception type, because the message may contain request details.
        reason = getattr(error, "reason", None)
        cause = reason if isinstance(reason, Exception) else error
        return {"transport_error": type(cause).__name__}


def _resolve_redirect_batch(urls: pa.Array, locations: pa.Array) -> pa.Array:
    targets = map(
        partial(_call_or_none, resolve_redirect),
        urls.to_pylist(),
        locations.to_pylist(),
    )
    return pa.array(targets, pa.struct({"url": pa.string(), "same_origin": pa.bool_()}))


def _decompress_batch(bodies: pa.Array, encodings: pa.Array) -> pa.Array:
    decompressed = map(
        partial(_call_or_none, decompress), bodies.to_pylist(), encodings.to_pylist()
    )
    return pa.array(decompressed, pa.binary())


def _call_or_none(function: Callable, *arguments: object) -> object:
    try:
        return function(*arguments)
    except (ValueError, OSError, EOFError, zlib.error):
        return None
