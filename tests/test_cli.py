"""Test the command-line interface."""

import pytest

from tests.support import collect_multiset
from weirline import cli
from weirline.jobs.collection import Target
from weirline.plans import analytics
from weirline.plans.collection import RECORDED_ADDRESS
from weirline.sources.tables import ParquetTableSource
from weirline.sources.transports import HttpSource, BasicAuthCredentials, RecordedSource


def test_list_describes_every_plan(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.all_plans())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_its_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "spells")
    assert (
        cli.main(["query", "dry_spells", small_dir, "--output", output_path], spark)
        == 0
    )
    assert collect_multiset(spark.read.parquet(output_path)) == collect_multiset(
        analytics.dry_spells(spark, small_dir)
    )


@pytest.mark.parametrize(("as_of", "status"), [("2024-03-01", 0), ("2031-01-01", 1)])
def test_collect_fails_only_if_all_stations_fail(
    spark, small_dir, tmp_path, monkeypatch, capsys, as_of, status
):
    def replay_responses(transport, requests, max_concurrency):
        assert (transport.login, max_concurrency) == (
            BasicAuthCredentials("made-up", "also made-up"),
            5,
        )
        return RecordedSource(ParquetTableSource(spark, small_dir).source_responses)(
            requests, max_concurrency
        )

    monkeypatch.setattr(HttpSource, "__call__", replay_responses)
    # Dummy credentials for this test.
    monkeypatch.setenv("WEIRLINE_SOURCE_USER", "made-up")
    monkeypatch.setenv("WEIRLINE_SOURCE_PASSWORD", "also made-up")
    command = [
        "collect",
        "--registry",
        f"{small_dir}/stations.parquet",
        "--target",
        str(tmp_path),
    ]
    command += [
        "--address",
        RECORDED_ADDRESS,
        "--as-of",
        as_of,
        "--max-concurrency",
        "5",
    ]
    assert cli.main(command, spark) == status
    assert ("ok: " in capsys.readouterr().out) == (status == 0)
    assert Target(spark, str(tmp_path)).history.readings().isEmpty() == (status == 1)


def test_follow_loads_landed_pages_in_single_precision(spark, small_dir, tmp_path):
    target = Target(spark, str(tmp_path))
    target.landing.append(ParquetTableSource(spark, small_dir).raw_pages)
    command = [
        "follow",
        "--registry",
        f"{small_dir}/stations.parquet",
        "--target",
        str(tmp_path),
    ]
    assert cli.main([*command, "--single-precision"], spark) == 0
    readings_df = target.history.readings()
    assert (
        readings_df.filter("level_m = double(float(level_m))").count()
        > 0.9 * readings_df.count()
    )
