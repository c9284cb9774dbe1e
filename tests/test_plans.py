"""Check plans against their reference SQL, on empty tables, and on reruns."""

import pytest

from tests.support import assert_same_rows, run_sql
from weirline.plans import sql
from weirline.plans.catalog import all_plans, writes_tables

WRITING_PLANS = [name for name, plan in all_plans().items() if writes_tables(plan)]


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        all_plans()[name](spark, data_dir), run_sql(data_dir, sql.get_statement(name))
    )


@pytest.mark.parametrize("name", sorted(all_plans()))
def test_plan_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert all_plans()[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", WRITING_PLANS)
def test_rerun_in_same_directory_creates_no_duplicates(
    spark, small_dir, tmp_path, name
):
    def run_plan():
        return all_plans()[name](spark, small_dir, folder=str(tmp_path))

    first_result = run_plan().toArrow()
    if name == "history_compact":
        pytest.raises(FileExistsError, run_plan)
    elif name in ("collect_run", "daily_summary_refresh"):
        assert first_result.num_rows > 0 and run_plan().isEmpty()
    else:
        assert_same_rows(run_plan(), first_result)
