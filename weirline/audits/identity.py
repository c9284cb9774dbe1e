"""Audit stations for inconsistent names, mismatched codes and duplicated feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.analytics.series import (
    merge_duplicate_readings,
    materialize_levels,
    filter_usable_readings,
)
from weirline.functions.clock import date_of
from weirline.functions.text import normalize_name
from weirline.operators.cleaning import valid_rows
from weirline.operators.components import MAX_LOCAL_EDGES, connected_components
from weirline.operators.partitioning import join_lookup
from weirline.schemas import PAGE_KEY, READING_COLUMNS, STATION_DAY_KEY
from weirline.storage.scratch import materialize


def audit_names(stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Classify each station name found in the registry or the reading history.

    The status is ``shared``, ``no_history``, ``ok``, ``respelled`` or ``unlisted``.
    """
    name_counts = [
        df.groupBy("station_name").agg(F.count("*").alias(count_column))
        for count_column, df in (("n_ids", stations), ("n_rows", readings))
    ]
    station_name = F.col("station_name")
    n_ids = F.col("n_ids")
    canonical_names = (
        stations.withColumn("folded", normalize_name(station_name))
        .groupBy("folded")
        .agg(F.min(station_name).alias("spelling"))
    )
    status = (
        F.when(n_ids > 1, "shared")
        .when(F.col("n_rows") == 0, "no_history")
        .when(n_ids == 1, "ok")
        .when(F.col("spelling").isNotNull(), "respelled")
        .otherwise("unlisted")
    )
    return (
        DataFrame.join(*name_counts, "station_name", "full")
        .fillna(0)
        .withColumn("folded", normalize_name(station_name))
        .join(canonical_names, "folded", "left")
        .select(
            station_name,
            n_ids,
            "n_rows",
            F.when(n_ids > 0, station_name)
            .otherwise(F.col("spelling"))
            .alias("registry_name"),
            status.alias("status"),
        )
    )


def canonicalize_station_names(
    stations: DataFrame, readings: DataFrame, store_levels: bool = False
) -> DataFrame:
    """Map name variants to registry names and merge duplicates, giving one series per station.

    With ``store_levels``, return the output of :func:`materialize_levels` instead, for jobs that
    read the result many times.
    """
    name_variants = audit_names(stations, readings).filter(
        F.col("status") == "respelled"
    )
    name_lookup = materialize(
        name_variants.select("station_name", "registry_name", "n_rows"), "names"
    )
    joined = join_lookup(
        readings, name_lookup, ["station_name"], "left", counted_by="n_rows"
    )
    renamed = joined.withColumn(
        "station_name", F.coalesce("registry_name", "station_name")
    )
    if store_levels:
        return materialize_levels(renamed)
    return merge_duplicate_readings(renamed).select(READING_COLUMNS)


def find_mismatched_codes(rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Find codes on a station's pages that differ from its ID, with each code's registered owner."""
    code_owners = stations.select(
        F.col("station_id").alias("code_text"),
        F.col("station_name").alias("code_owner"),
    )
    return (
        _filter_mismatched_code_rows(rows)
        .select(*PAGE_KEY, "row_no", "code_text")
        .distinct()
        .groupBy("station_id", "code_text")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
        )
        .join(code_owners, "code_text", "left")
        .select(
            "station_id",
            "code_text",
            "n_rows",
            "n_runs",
            "first_run_id",
            "last_run_id",
            "code_owner",
        )
    )


def group_linked_stations(
    stations: DataFrame, rows: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Group registered stations into connected components based on shared names or codes.

    Stations that share a name or code are linked to the smallest ID among them rather than
    pairwise, so the edge count stays linear however many stations share a code.
    """

    def select_identifiers(df: DataFrame, kind: str, column: str) -> DataFrame:
        return df.select(
            "station_id", F.lit(kind).alias("kind"), F.col(column).alias("mark")
        )

    mismatched_rows = _filter_mismatched_code_rows(rows).join(
        stations, "station_id", "left_semi"
    )
    identifiers = materialize(
        select_identifiers(mismatched_rows, "code", "code_text")
        .distinct()
        .union(select_identifiers(stations, "code", "station_id"))
        .union(select_identifiers(stations, "name", "station_name")),
        "marks",
    )
    min_station_ids = identifiers.groupBy("kind", "mark").agg(
        F.min("station_id").alias("a")
    )
    edges = identifiers.withColumnRenamed("station_id", "b").join(
        min_station_ids, ["kind", "mark"]
    )
    components = connected_components(edges, max_local_edges).withColumnRenamed(
        "node", "station_id"
    )
    groups = components.groupBy("component").agg(
        F.min("station_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return stations.join(
        components.join(groups, "component"), "station_id", "left"
    ).select(
        "station_id",
        F.coalesce("group_id", "station_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def find_duplicate_series(
    readings: DataFrame, min_readings: int = 12, min_levels: int = 3
) -> DataFrame:
    """Find station-days whose level series equals another station's, a sign of misrouted feeds.

    A cheap daily fingerprint, unaffected by duplicate rows, prunes nearly all days. The remaining
    candidates are grouped by their full series, which avoids comparing stations pairwise.
    """
    dated_readings = filter_usable_readings(readings).withColumn(
        "observed_date", date_of()
    )
    # Adding zero normalizes -0.0 to 0.0.
    point = F.struct("observed_at", (F.col("level_m") + 0.0).alias("level_m"))
    candidate_series = materialize(
        merge_duplicate_readings(
            dated_readings.join(
                _find_days_with_shared_fingerprint(dated_readings), STATION_DAY_KEY
            )
        )
        .groupBy("station_name", date_of().alias("observed_date"))
        .agg(
            F.sort_array(F.collect_list(point)).alias("series"),
            F.count("*").alias("n_readings"),
        )
        .filter(F.col("n_readings") >= min_readings)
        .filter(F.size(F.array_distinct("series.level_m")) >= min_levels),
        "suspect-series",
    )
    duplicate_groups = (
        candidate_series.groupBy("series")
        .agg(
            F.min("station_name").alias("group_name"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
    )
    duplicates = candidate_series.join(duplicate_groups, "series")
    return duplicates.select(*STATION_DAY_KEY, "group_name", "group_size", "n_readings")


def _find_days_with_shared_fingerprint(dated_readings: DataFrame) -> DataFrame:
    observed_at = F.col("observed_at")
    level = F.col("level_m")
    # Weight levels by a timestamp hash to distinguish days that only share their extreme values.
    weight = 1 + F.pmod(F.xxhash64(observed_at), F.lit(1000)) / 1000
    fingerprint = F.xxhash64(
        F.min(observed_at), F.max(observed_at), F.max(level), F.max(level * weight)
    )
    fingerprints = materialize(
        dated_readings.groupBy(STATION_DAY_KEY).agg(fingerprint.alias("outline")),
        "outlines",
    )
    shared_fingerprints = (
        fingerprints.groupBy("outline").count().filter(F.col("count") > 1)
    )
    return materialize(
        fingerprints.join(shared_fingerprints, "outline").select(STATION_DAY_KEY),
        "suspect-days",
    )


def _filter_mismatched_code_rows(rows: DataFrame) -> DataFrame:
    return valid_rows(rows.filter(F.col("code_text") != F.col("station_id")))
