"""Export the readings of one collection window as CSV."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weirline.analytics.series import merge_duplicate_readings
from weirline.functions.clock import start_of_day
from weirline.operators.pairing import project_readings
from weirline.schemas import PUBLISHED_NAMES, READING_COLUMNS, READINGS
from weirline.storage.folders import Folder

# Use RFC 4180 quoting and disable trimming so that station names round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "dd/MM/yyyy HH:mm:ss",
}


def export_window(readings: DataFrame, as_of: date, folder: str) -> str:
    """Write deduplicated readings for ``as_of`` and the previous day to ``<folder>/<as_of>``.

    Returns the output path. A rerun replaces the existing export only once the new one is fully
    written, and archives the old one under ``_replaced`` as an audit trail of what downstream
    systems received.
    """
    start, end_exclusive = (
        start_of_day(F.date_add(F.lit(as_of), offset)) for offset in (-1, 1)
    )
    window_readings = readings.filter(
        (F.col("observed_at") >= start) & (F.col("observed_at") < end_exclusive)
    )
    rows = project_readings(
        merge_duplicate_readings(window_readings), published_names=True
    )

    export_root = Folder(readings.sparkSession, folder)
    staging_dir = export_root.staging()
    target_dir = export_root.child(as_of.isoformat())
    rows.write.options(**_CSV_OPTIONS).csv(staging_dir.path)
    if target_dir.exists():
        archive_dir = export_root.child(f"_replaced/{as_of.isoformat()}")
        archive_dir.create()
        target_dir.move_to(archive_dir.child(uuid4().hex))
    staging_dir.move_to(target_dir)
    return target_dir.path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as readings, failing on a mismatched header or malformed record."""
    schema = StructType()
    for field in StructType.fromDDL(READINGS):
        schema.add(PUBLISHED_NAMES[field.name], field.dataType)
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    rows = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    # Empty fields are read as null. Station names are never null, so restore the empty string.
    return rows.toDF(*READING_COLUMNS).fillna({"station_name": ""})
