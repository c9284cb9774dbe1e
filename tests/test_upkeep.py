"""Tests for repair, retraction and publishing against pure-Python reference implementations."""

import math
from bisect import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests import plain
from tests.support import (
    assert_same_rows,
    collect_multiset,
    create_df,
    page,
    read_rows,
    run_sql,
    write_tables,
)
from tests.test_page_plans import get_landing_type, expected_landed_readings
from weirline import cli, schemas
from weirline.jobs.backfill import Backfill
from weirline.jobs.checked_levels import CheckedLevels
from weirline.jobs.repair import Repair
from weirline.plans import audits, sql, upkeep
from weirline.plans.collection import RECORDED_ADDRESS
from weirline.sources.transports import HttpSource, RecordedSource


def run_named_statement(data_dir, name):
    return run_sql(data_dir, sql.get_statement(name)).to_pylist()


def build_export_url(station_id, start, end, metric):
    return f"{RECORDED_ADDRESS}?id={station_id}&data1={start}&data2={end}&tipo={metric}"


def test_repair_history(spark, sample_dir, tmp_path):
    pages = [
        (
            start,
            station_id,
            metric,
            *plain.replay_request(
                sample_dir, build_export_url(station_id, start, end, metric)
            ),
        )
        for station_id, start, end, _ in audits.refetch_plan(
            spark, sample_dir
        ).collect()
        for metric in schemas.METRICS
    ]
    statuses, candidates = plain.extract_readings(
        pages, read_rows(sample_dir, "stations")
    )
    candidates = [row for row in candidates if math.isfinite(row.level_m)]
    candidates = [row._replace(order=(row.order[1], row.order)) for row in candidates]

    def get_clean_values(row):
        return row.level_m, row.rain_mm if 0 <= (row.rain_mm or 0) < math.inf else None

    collected_readings = plain.deduplicate_readings(
        plain.extract_landed_readings(sample_dir)[1]
    )
    values_by_key = {
        row[2:4]: get_clean_values(row)
        for row in collected_readings
        if math.isfinite(row.level_m)
    }
    upsert_counts = defaultdict(lambda: [0, 0])
    for candidate in plain.deduplicate_readings(candidates):
        old_values = values_by_key.get(candidate[2:4], (None, None))
        values_by_key[candidate[2:4]] = tuple(
            new if new is not None and (old is None or abs(new - old) > 0.0005) else old
            for new, old in zip(get_clean_values(candidate), old_values)
        )
        if values_by_key[candidate[2:4]] != old_values:
            upsert_counts[candidate.station_name, candidate.observed_at.date()][
                old_values[0] is not None
            ] += 1

    summary_df = upkeep.repair_history(
        spark, sample_dir, folder=str(tmp_path / "target")
    )
    repaired_dir = write_tables(
        tmp_path, readings=[(*key, *value) for key, value in values_by_key.items()]
    )
    expected = run_sql(repaired_dir, sql.get_statement("daily_summary"))
    assert_same_rows(summary_df.drop("n_inserted", "n_updated"), expected)
    changed_df = summary_df.filter("n_inserted + n_updated > 0")
    assert upsert_counts and collect_multiset(
        changed_df, *schemas.STATION_DAY_KEY, "n_inserted", "n_updated"
    ) == collect_multiset(
        (*station_day, *counts) for station_day, counts in upsert_counts.items()
    )
    report_df = Repair(spark, str(tmp_path / "target")).repair_report.current()
    assert collect_multiset(
        report_df, "start_date", "station_id", "status"
    ) == collect_multiset((*unit_key, status) for unit_key, status in statuses.items())


def test_collect_repair_and_query_share_one_target(
    spark, tmp_path, monkeypatch, capsys
):
    first_ts = "01/02/2024 10:00:00"
    second_ts = "02/02/2024 10:00:00"
    # The 3 February run has no recorded response, so the data for 2 February is incomplete.
    exports = {
        ("2024-02-01", "2024-02-02"): page(
            ("7", first_ts, "1.0"), ("7", second_ts, "2.0")
        ),
        ("2024-02-02", "2024-02-02"): page(
            ("7", second_ts, "2.5"), ("7", "02/02/2024 20:00:00", "3")
        ),
    }
    responses = [
        (build_export_url("7", *date_range, metric), 200, None, html.encode(), None)
        for date_range, html in exports.items()
        for metric in schemas.METRICS
    ]
    recorded_source = RecordedSource(
        create_df(spark, responses, schemas.SOURCE_RESPONSES)
    )
    monkeypatch.setattr(HttpSource, "__call__", lambda _, *args: recorded_source(*args))
    registry_path, target_dir, output_dir = (
        str(tmp_path / name) for name in ("stations.csv", "target", "days")
    )
    (tmp_path / "stations.csv").write_text(
        "station_id,station_name,station_order\n7,Dam,1\n"
    )
    common_args = ["--target", target_dir, "--address", RECORDED_ADDRESS]

    for as_of, exit_code in (("2024-02-02 12:00", 0), ("2024-02-03 12:00", 1)):
        command = [
            "collect",
            *common_args,
            "--registry",
            registry_path,
            "--as-of",
            as_of,
        ]
        assert cli.main(command, spark) == exit_code
    assert cli.main(["repair", *common_args, "--attempt", "a"], spark) == 0
    assert capsys.readouterr().out.splitlines() == ["ok: 1", "missing_page: 1", "ok: 1"]
    assert cli.main(["repair", *common_args, "--attempt", "b"], spark) == 0
    assert capsys.readouterr().out == ""
    assert (
        cli.main(["query", "daily_summary", target_dir, "--output", output_dir], spark)
        == 0
    )
    daily_rows = collect_multiset(
        spark.read.parquet(output_dir), "observed_date", "first_level_m", "last_level_m"
    )
    assert daily_rows == collect_multiset(
        [(date(2024, 2, 1), 1.0, 1.0), (date(2024, 2, 2), 2.5, 3.0)]
    )


def test_retract_runs_resumes_after_interruption(
    spark, sample_dir, tmp_path, monkeypatch
):
    runs = read_rows(sample_dir, "collection_runs")
    retracted_run_ids = {
        run_id for run_id, as_of, _ in runs if as_of.date() == date(2024, 2, 26)
    }
    landed_readings = expected_landed_readings(sample_dir)
    original_load = Backfill._load
    remaining_by_key = {
        row[2:4]: row
        for row in plain.deduplicate_readings(
            [r for r in landed_readings if r[0] not in retracted_run_ids]
        )
    }
    expected = [
        (
            (*old[2:4], "replace", old[0], *old[4:6], new[0], *new[4:6])
            if (new := remaining_by_key.get(old[2:4]))
            else (*old[2:4], "delete", old[0], *old[4:6], None, None, None)
        )
        for old in plain.deduplicate_readings(landed_readings)
        if old.run_id in retracted_run_ids
    ]

    def interrupt_before_reload(backfill, *args):
        if backfill.history.retracted.versions():
            raise InterruptedError
        original_load(backfill, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Backfill, "_load", interrupt_before_reload)
        upkeep.retract_runs(spark, sample_dir, folder=str(tmp_path))
    assert {row[2] for row in expected} == {"replace", "delete"}
    assert collect_multiset(
        upkeep.retract_runs(spark, sample_dir, folder=str(tmp_path))
    ) == collect_multiset(expected)
    history_df = Backfill(spark, str(tmp_path)).history.readings()
    assert collect_multiset(history_df) == collect_multiset(
        (*row[2:6], *row[:2], get_landing_type(row))
        for row in remaining_by_key.values()
    )


def test_publish_checked_levels(spark, data_dir, tmp_path):
    audit_rows = run_named_statement(data_dir, "registry_audit")
    registry_names = {row["station_name"]: row["registry_name"] for row in audit_rows}
    rows = [
        (registry_names[row[0]] or row[0], *row[1:])
        for row in read_rows(data_dir, "readings")
    ]
    renamed_dir = write_tables(tmp_path, readings=rows)
    spikes = {
        (row["station_name"], row["observed_at"])
        for row in run_named_statement(renamed_dir, "level_spikes")
    }
    ranges = {
        row["station_name"]: row
        for row in run_named_statement(renamed_dir, "level_plausible_range")
    }
    levels_by_station = defaultdict(dict)
    stuck_intervals = defaultdict(list)
    expected = []
    for row in run_named_statement(renamed_dir, "stuck_levels"):
        stuck_intervals[row["station_name"]].append((row["start_at"], row["end_at"]))
    for name, ts, level in sorted(row[:3] for row in rows if math.isfinite(row[2])):
        levels_by_station[name][ts] = level

    def get_quality_flag(name, ts, level):
        if (name, ts) in spikes:
            return "spike"
        if any(start <= ts <= end for start, end in stuck_intervals[name]):
            return "stuck"
        return (
            "ok"
            if ranges[name]["low_m"] <= level <= ranges[name]["high_m"]
            else "unusual"
        )

    for name, levels in levels_by_station.items():
        flags = {ts: get_quality_flag(name, ts, level) for ts, level in levels.items()}
        valid_timestamps = [ts for ts in levels if flags[ts] in ("ok", "unusual")]
        for ts, level in levels.items():
            checked_level = level
            index = bisect(valid_timestamps, ts)
            if flags[ts] in ("spike", "stuck"):
                checked_level = None
                if 0 < index < len(valid_timestamps):
                    start, end = valid_timestamps[index - 1 : index + 1]
                    if end - start <= timedelta(hours=6):
                        weight = (ts - start) / (end - start)
                        checked_level = (
                            levels[start] + (levels[end] - levels[start]) * weight
                        )
            expected.append((name, ts, level, flags[ts], checked_level))

    folder = str(tmp_path / "published")
    assert collect_multiset(
        upkeep.publish_checked_levels(spark, data_dir, folder=folder)
    ) == collect_multiset(expected)
    expected_counts = Counter((row[0], row[3]) for row in expected)
    counts_df = CheckedLevels(spark, folder).counts.read().drop("version")
    assert collect_multiset(counts_df) == collect_multiset(
        (*key, count) for key, count in expected_counts.items()
    )
