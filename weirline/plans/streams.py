"""Build the streaming results by replaying the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.schemas import INPUT_TABLES, LEVEL, RAIN
from weirline.sources.tables import ParquetTableSource
from weirline.storage.scratch import create_scratch_folder
from weirline.streaming.landed import AlignedSeries, FeedOutages
from weirline.streaming.readings import (
    HeavyRainAlerts,
    HourlySummary,
    RainEvents,
    StationStatusView,
)
from weirline.streaming.replay import replay_as_stream
from weirline.streaming.views import StreamView


def stream_hourly_summary(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute hourly level and rain aggregates per station."""
    view = HourlySummary(
        spark, folder or create_scratch_folder(spark, "hourly-summary")
    )
    return view.catch_up(
        _replay_table(ParquetTableSource(spark, data_dir), "readings", view)
    )


def stream_rain_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionise rain into events per station, merging events that a late reading connects."""
    view = RainEvents(spark, folder or create_scratch_folder(spark, "rain-events"))
    return view.catch_up(
        _replay_table(ParquetTableSource(spark, data_dir), "readings", view)
    )


def stream_heavy_rain_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find 24-hour sliding windows in which a station recorded at least 50 mm of rain."""
    view = HeavyRainAlerts(spark, folder or create_scratch_folder(spark, "rain-alerts"))
    return view.catch_up(
        _replay_table(ParquetTableSource(spark, data_dir), "readings", view)
    )


def stream_station_board(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each station's latest levels, most recent rain and time since its last reading."""
    view = StationStatusView(
        spark, folder or create_scratch_folder(spark, "station-board")
    )
    return view.catch_up(
        _replay_table(ParquetTableSource(spark, data_dir), "readings", view)
    )


def stream_feed_outages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Find feeds that failed in consecutive runs, and when they recovered."""
    view = FeedOutages(spark, folder or create_scratch_folder(spark, "feed-outages"))
    return view.catch_up(
        _replay_table(ParquetTableSource(spark, data_dir), "raw_pages", view)
    )


def stream_align_series(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join level and rain rows from two separate streams, regardless of arrival order."""
    tables = ParquetTableSource(spark, data_dir)
    view = AlignedSeries(
        spark, folder or create_scratch_folder(spark, "aligned-series")
    )
    level_stream = _replay_table(tables, "series_rows", view, batches=3).filter(
        F.col("metric") == LEVEL
    )
    rain_stream = _replay_table(tables, "series_rows", view, batches=2).filter(
        F.col("metric") == RAIN
    )
    return view.catch_up(level_stream.unionByName(rain_stream))


def _replay_table(
    tables: ParquetTableSource, table: str, view: StreamView, batches: int = 3
) -> DataFrame:
    folder = f"{view.folder}/replay"
    return replay_as_stream(
        tables.spark, tables.path(table), INPUT_TABLES[table], folder, batches
    )
