"""Plan properties: native text work, pruned scans, bounded broadcasts and small helpers."""

from __future__ import annotations

from conftest import data_dir

from postpulse.plans import jobs, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_runs_without_python(spark):
    plan = plan_text(jobs.labelled_posts_frame(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_labels_run_without_python(spark):
    plan = plan_text(reports.peak_sentiment(spark, data_dir("sf0.001")))
    assert "Python" not in plan


def test_scan_reads_only_needed_columns(spark):
    df = reports.daily_volume(spark, data_dir("sf0.1"))
    plan = plan_text(df)
    assert "ReadSchema: struct<id:bigint,date:string,ingested_at:timestamp>" in plan or \
        "ReadSchema: struct<date:string>" in plan


def test_only_the_window_is_broadcast(spark):
    df = reports.peak_window_posts(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("BroadcastExchange") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
