"""Track how the source data changes between runs.

An *observation* is a feed at one parsed timestamp, and an *export* is a feed's valid rows in one
run. Window partitions here hold the runs of one observation or feed, so the schedule bounds
their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.cells import matches_timestamp_format
from weirline.functions.clock import date_of, elapsed, start_of_day
from weirline.operators.cleaning import valid_rows
from weirline.operators.partitioning import repartition_by_key
from weirline.schemas import FEED_KEY, PAGE_KEY
from weirline.sources.requests import add_collection_windows
from weirline.storage.scratch import materialize

_OBSERVATION_KEY = [*FEED_KEY, "observed_at"]


def get_values_by_run(rows: DataFrame) -> DataFrame:
    """Return one ``measure`` per observation and run, keeping the one with the lowest ``row_no``."""
    raw_keys = rows.filter(matches_timestamp_format(F.col("ts_text"))).select(
        *FEED_KEY, "ts_text"
    )
    repartitioned = repartition_by_key(
        valid_rows(rows), _OBSERVATION_KEY, like=raw_keys
    )
    observations = repartitioned.groupBy(*_OBSERVATION_KEY, "run_id")
    return observations.agg(F.min_by("measure", "row_no").alias("measure"))


def build_revision_history(rows: DataFrame) -> DataFrame:
    """Return every version of each revised observation, with the run range it was valid for."""
    observation_window = Window.partitionBy(_OBSERVATION_KEY).orderBy("run_id")
    return (
        get_values_by_run(rows)
        .withColumn(
            "unchanged",
            F.col("measure").eqNullSafe(F.lag("measure").over(observation_window)),
        )
        .filter(~F.col("unchanged"))
        .select(
            *_OBSERVATION_KEY,
            F.row_number().over(observation_window).alias("version_no"),
            "measure",
            F.col("run_id").alias("from_run_id"),
            F.lead("run_id").over(observation_window).alias("until_run_id"),
        )
        .filter((F.col("version_no") > 1) | F.col("until_run_id").isNotNull())
    )


def compare_exports(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged observations between consecutive exports.

    Only the time range covered by both exports is compared.
    """
    values = materialize(get_values_by_run(rows), "run-values")
    feed_window = Window.partitionBy(FEED_KEY).orderBy("run_id")
    comparisons = materialize(
        _get_scheduled_exports(values, runs)
        .select(
            *PAGE_KEY,
            F.lag("run_id").over(feed_window).alias("prev_run_id"),
            start_of_day(F.col("start_date")).alias("from_at"),
            F.lag("as_of").over(feed_window).alias("until_at"),
        )
        .filter(F.col("prev_run_id").isNotNull()),
        "comparisons",
    )

    def get_overlapping_values(run_column: str, value_column: str) -> DataFrame:
        renamed_values = values.withColumnsRenamed(
            {"run_id": run_column, "measure": value_column}
        )
        return (
            renamed_values.join(comparisons, [run_column, *FEED_KEY])
            .filter(F.col("observed_at").between(F.col("from_at"), F.col("until_at")))
            .select(*PAGE_KEY, "observed_at", value_column)
        )

    new_value, old_value = F.col("new"), F.col("old")
    change_counts = (
        get_overlapping_values("run_id", "new")
        .join(
            get_overlapping_values("prev_run_id", "old"),
            [*PAGE_KEY, "observed_at"],
            "full",
        )
        .groupBy(PAGE_KEY)
        .agg(
            F.count_if(old_value.isNull()).alias("n_added"),
            F.count_if(new_value.isNull()).alias("n_withdrawn"),
            F.count_if(new_value != old_value).alias("n_changed"),
            F.count_if(new_value == old_value).alias("n_same"),
        )
    )
    return (
        comparisons.select(*PAGE_KEY, "prev_run_id")
        .join(change_counts, PAGE_KEY, "left")
        .fillna(0)
    )


def measure_arrival_latency(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Measure the latency from observation time to first run, and count late arrivals, per feed.

    An observation is late if an earlier export of its feed covered its timestamp but omitted it.
    Observations outside their first run's collection window only contribute to ``n_outside``.
    """
    observation_runs = materialize(
        valid_rows(rows).select(*_OBSERVATION_KEY, "run_id"), "held-times"
    )
    feed_day_window = Window.partitionBy(*FEED_KEY, "day").orderBy("run_id")
    prior_runs_window = feed_day_window.rowsBetween(Window.unboundedPreceding, -1)
    export_days = (
        _get_scheduled_exports(observation_runs, runs)
        .select(
            *PAGE_KEY,
            "as_of",
            F.explode(F.array("start_date", "end_date")).alias("day"),
        )
        .withColumn("covered_until", F.max("as_of").over(prior_runs_window))
    )
    observed_at = F.col("observed_at")
    latency = F.when(
        observed_at <= F.col("as_of"), elapsed(observed_at, F.col("as_of"))
    )
    is_in_window = F.col("lag_s").isNotNull()
    # Latencies are whole seconds under two days, which bounds the exact percentile's memory use.
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_s)")
    return (
        observation_runs.join(runs, "run_id", "left_semi")
        .groupBy(_OBSERVATION_KEY)
        .agg(F.min("run_id").alias("run_id"))
        .withColumn("day", date_of())
        .join(export_days, [*PAGE_KEY, "day"], "left")
        .withColumn("lag_s", latency)
        .groupBy(FEED_KEY)
        .agg(
            F.count_if(is_in_window).alias("n_inside"),
            F.count_if(~is_in_window).alias("n_outside"),
            F.count_if(is_in_window & (observed_at <= F.col("covered_until"))).alias(
                "n_late"
            ),
            median.cast("bigint").alias("median_lag_s"),
            F.max("lag_s").alias("max_lag_s"),
        )
    )


def _get_scheduled_exports(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the exports of scheduled runs, each with its run's collection window."""
    return rows.select(PAGE_KEY).distinct().join(add_collection_windows(runs), "run_id")
