"""Task code must run on executors that do not have the package installed."""

import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from weirline.plans.catalog import all_plans

PLANS_WITH_PYTHON_TASKS = [
    "fetch_pages",
    "ingest_saved_pages",
    "registry_audit",
    "station_identity_groups",
    "level_plausible_range",
    "level_change_points",
    "thin_level_series",
    "similar_rain_stations",
]
LOAD_WITHOUT_PACKAGE = (
    "import pickle, sys; sys.modules['weirline'] = None; pickle.load(sys.stdin.buffer)"
)


@pytest.mark.parametrize("name", PLANS_WITH_PYTHON_TASKS)
def test_task_code_deserializes_without_package(spark, empty_dir, monkeypatch, name):
    serialized_commands = []
    original_dumps = CloudPickleSerializer.dumps

    def record_dumps(serializer, command):
        serialized_commands.append(original_dumps(serializer, command))
        return serialized_commands[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", record_dumps)
    all_plans()[name](spark, empty_dir)
    assert serialized_commands
    for command in serialized_commands:
        subprocess.run(
            [sys.executable, "-c", LOAD_WITHOUT_PACKAGE], input=command, check=True
        )
