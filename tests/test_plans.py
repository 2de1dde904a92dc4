"""Plan shape: the feature plan stays in the JVM, pushes filters to the scan, and never
funnels a window into a single partition."""

from barcast.plans import layers, queries
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python_and_no_single_partition(spark):
    plan = _plan(layers.gold_features(spark, sf_dir("sf0.01")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    assert "hashpartitioning(ticker" in plan


def test_feature_windows_share_one_ticker_exchange(spark):
    plan = _plan(layers.history_features(spark, sf_dir("sf0.01")))
    # Between the windows and the silver deduplication below them.
    above_dedup = plan.split("SortAggregate", 1)[0]
    by_ticker = [ln for ln in above_dedup.splitlines() if "Exchange hashpartitioning(ticker" in ln]
    assert len(by_ticker) == 1 and "date" not in by_ticker[0]


def test_full_load_marks_push_filter_to_scan(spark):
    plan = _plan(queries.bar_corrections(spark, sf_dir("sf0.01")))
    assert "EqualTo(load_mode,full)" in plan.split("PushedFilters", 1)[1]


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(queries.batch_profile_approx(spark, sf_dir("sf0.01")))
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert scans and all("ReadSchema: struct<date:date,ticker:string,batch_id:bigint>" in s for s in scans)
