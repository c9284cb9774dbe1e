"""Streaming jobs that process newly landed pages and cells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.jobs.collection import Target
from weirline.operators.cleaning import valid_rows
from weirline.operators.pairing import (
    JOIN_KEY,
    repartition_by_join_key,
    pair_rows,
    with_pair_hash,
)
from weirline.operators.pruning import run_id_predicate
from weirline.operators.timeline import assign_group_ids
from weirline.operators.units import is_delivered
from weirline.schemas import FEED_KEY, PAGE_KEY, UNIT_KEY
from weirline.storage.tables import VERSION, WITHDRAWN, KeyedTable, Table
from weirline.streaming.views import RecomputedView, start_foreach_batch_query


def load_landed_pages(
    target: Target, stations_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Stream pages from the target's landing table into its history and report.

    Each run lands as one version, so a unit is never split across micro-batches. The history is
    the only state: a restart resumes from the checkpoint, and replaying a batch is idempotent
    because its readings are already stored.
    """
    return start_foreach_batch_query(
        target.landing.read_stream(),
        lambda pages_df, batch_id: target.load(pages_df, stations_df),
        f"{target.folder}/checkpoint",
        every,
    )


class AlignedSeries(RecomputedView):
    """Level rows left-joined to rain rows on unit and timestamp string.

    Spark's stream-stream outer join requires a watermark and delays unmatched rows. This view
    writes each level row immediately and upserts it when its rain row arrives, however late.
    """

    _FACTS = (
        "run_id bigint, station_id string, metric string, row_no bigint, "
        "ts_text string, observed_at timestamp_ntz, measure double"
    )
    _SCHEMA = (
        "run_id bigint, station_id string, level_row_no bigint, rain_row_no bigint, "
        "observed_at timestamp_ntz, level_m double, rain_mm double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.facts = Table(spark, f"{folder}/facts", self._FACTS, ["run_id"])
        self.results = KeyedTable(
            spark, f"{folder}/results", self._SCHEMA, [*UNIT_KEY, "level_row_no"]
        )

    def _facts_of(self, batch_df: DataFrame) -> DataFrame:
        return valid_rows(batch_df)

    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        facts_df = repartition_by_join_key(
            self.facts.read().filter(run_id_predicate(new_df))
        )
        affected_keys_df = with_pair_hash(new_df).select(JOIN_KEY).distinct()
        return pair_rows(facts_df, facts_df).join(
            affected_keys_df.hint("merge"), JOIN_KEY
        )


class FeedOutages(RecomputedView):
    """Feeds that failed in consecutive runs, with the run in which they recovered."""

    _FACTS = "run_id bigint, station_id string, metric string, good boolean"
    _SCHEMA = (
        "station_id string, metric string, first_run_id bigint, last_run_id bigint, "
        "n_failed bigint, recovered_run_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, min_failures: int = 2) -> None:
        super().__init__(folder)
        self.facts = Table(spark, f"{folder}/facts", self._FACTS, ["run_id"])
        self.results = KeyedTable(
            spark, f"{folder}/results", self._SCHEMA, [*FEED_KEY, "first_run_id"]
        )
        self.min_failures = min_failures

    def _facts_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(*PAGE_KEY, is_delivered().alias("good")).distinct()

    def _recompute(self, new_df: DataFrame, batch_id: int) -> DataFrame:
        is_success = F.col("good")
        run_id = F.col("run_id")
        # An episode is consecutive failed pages plus the successful page that ends them.
        # Each feed has one page per run.
        by_feed = Window.partitionBy(FEED_KEY).orderBy(run_id)
        by_episode = Window.partitionBy(*FEED_KEY, "episode")
        pages_df = assign_group_ids(
            self._since_last_good(new_df),
            by_feed,
            ~F.lag(is_success).over(by_feed),
            "episode",
        )
        episodes_df = pages_df.withColumns(
            {
                "first_run_id": run_id,
                "last_run_id": F.max(F.when(~is_success, run_id)).over(by_episode),
                "n_failed": F.count_if(~is_success).over(by_episode),
                "recovered_run_id": F.max(F.when(is_success, run_id)).over(by_episode),
                "opens": run_id == F.min(run_id).over(by_episode),
                "follows_new": F.lag(VERSION).over(by_feed) == batch_id,
            }
        )
        # Late pages can invalidate a stored outage: a success can shorten it below min_failures,
        # and a failure can move its start to an earlier run.
        is_tombstone = ~F.col("opens") | (F.col("n_failed") < self.min_failures)
        candidates_df = episodes_df.filter("NOT good AND (opens OR follows_new)")
        return candidates_df.withColumn(WITHDRAWN, is_tombstone)

    def _since_last_good(self, new_df: DataFrame) -> DataFrame:
        """Return each affected feed's pages after the last success that precedes its new pages.

        The lookback grows exponentially until every feed has such a success or all runs are read.
        """
        run_id = F.col("run_id")
        run_ids = self.facts.partition_values("run_id")
        affected_feeds_df = new_df.groupBy(FEED_KEY).agg(
            F.min(run_id).alias("first_new")
        )
        last_success_run_id = F.max(
            F.when(F.col("good") & (run_id < F.col("first_new")), run_id)
        )
        first_new_run_id = new_df.agg(F.min(run_id)).first()[0]
        start_index = 0 if first_new_run_id is None else run_ids.index(first_new_run_id)
        step = 2
        while True:
            start_index = max(start_index - step, 0)
            step = 4 * step
            recent_df = self.facts.read().filter(
                run_id >= run_ids[start_index] if start_index else F.lit(True)
            )
            pages_df = (
                recent_df.join(affected_feeds_df, FEED_KEY)
                .groupBy(*PAGE_KEY, "good", "first_new")
                .agg(F.min(VERSION).alias(VERSION))
                .withColumn(
                    "last_good", last_success_run_id.over(Window.partitionBy(FEED_KEY))
                )
            )
            if not start_index or pages_df.filter("last_good IS NULL").isEmpty():
                return pages_df.filter("last_good IS NULL OR run_id > last_good")
