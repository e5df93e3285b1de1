"""Physical-plan shape: the flagship reads once and shuffles once, and no
batch job plans a Python UDF or a Cartesian product."""

import inspect
import re

import pytest

from threadscope import schemas
from threadscope.operators.enrich import thread_depth_counts, with_thread_counts
from threadscope.plans import listing_jobs, log_jobs, state_jobs
from threadscope.sources.buckets import land_bucketed, open_bucketed

from .conftest import assert_same_rows, data_dir

THREAD_JOBS = {"comment_depths", "thread_shape", "subtree_sizes", "comment_cycles"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_one_scan_one_exchange(spark):
    plan = _plan(log_jobs.batch_summary(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Scan parquet", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,forum.submissions)]" in \
        log_jobs.batch_summary(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString() or \
        "EqualTo(topic,forum.submissions)" in plan


def _batch_jobs():
    for mod in (log_jobs, listing_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in THREAD_JOBS:
                yield name, fn


@pytest.mark.parametrize("name,job", list(_batch_jobs()))
def test_no_python_udf_or_cartesian(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "FlatMapGroupsInPandas", "MapInPandas"):
        assert bad not in plan, (name, bad)


def test_projection_pushdown_on_listings(spark):
    plan = _plan(listing_jobs.posting_hour_profile(spark, data_dir("sf0.01")))
    read = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert read == "struct<community:string,id:string,created_utc:double>"


def test_command_line_lists_and_runs(spark, tmp_path, capsys):
    from threadscope.__main__ import available_jobs, main
    jobs = available_jobs()
    assert {"batch_summary", "comment_depths", "store_raw_submissions", "publish_profiles"} <= set(jobs)
    assert main(["batch_summary", data_dir("sf0.001"), str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


@pytest.mark.parametrize("name", sorted(THREAD_JOBS))
def test_thread_jobs_plan_no_udf_or_cartesian(spark, name):
    plan = _plan(getattr(listing_jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_bucketed_comments_are_not_shuffled(spark, workdir):
    comments = spark.read.schema(schemas.COMMENTS).parquet(f"{data_dir('odd')}/comments.parquet")
    land_bucketed(comments, f"{workdir}/comments", "submission_id", 8)
    bucketed = open_bucketed(spark, f"{workdir}/comments", schemas.COMMENTS)
    assert _plan(thread_depth_counts(bucketed)).count("Exchange") == 0
    assert bucketed.exceptAll(comments).isEmpty() and bucketed.count() == comments.count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        posts = spark.read.parquet(f"{data_dir('odd')}/listings.parquet").select("id")
        plan = _plan(with_thread_counts(posts, bucketed))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the posts travel.
    assert re.findall(r"Exchange hashpartitioning\((\w+)#", plan) == ["id"]


def test_enrichment_from_buckets_equals_its_sql(spark):
    assert_same_rows(state_jobs.enrich_from_buckets(spark, data_dir("odd")), listing_jobs.ENRICH_SUBMISSIONS_SQL, "odd")
