"""Machine learning plans over the readings history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirline.models import daily
from weirline.models.faults import score_faults
from weirline.models.rhythms import cluster_stations
from weirline.models.similarity import similar_stations
from weirline.sources.tables import ParquetTableSource


def rain_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's level rise (metres per millimetre of rain) and dry-weather drift."""
    return daily.fit_rain_response(ParquetTableSource(spark, data_dir).readings)


def level_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 2, 15)
) -> DataFrame:
    """Forecast next-day levels from ``test_from`` onwards, training on earlier days."""
    return daily.forecast_levels(
        ParquetTableSource(spark, data_dir).readings, test_from
    )


def rain_gap_estimates(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 2, 15)
) -> DataFrame:
    """Estimate rain from level changes for days with no rain data and ``test_from`` onwards."""
    return daily.estimate_missing_rain(
        ParquetTableSource(spark, data_dir).readings, test_from
    )


def fault_classifier(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 2, 10)
) -> DataFrame:
    """Score readings reviewed from ``test_from`` onwards for faults, training on earlier labels."""
    tables = ParquetTableSource(spark, data_dir)
    return score_faults(tables.reading_reviews, tables.readings, test_from)


def station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily level profile."""
    return cluster_stations(ParquetTableSource(spark, data_dir).readings)


def similar_rain_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours by daily rainfall similarity."""
    return similar_stations(ParquetTableSource(spark, data_dir).readings)
