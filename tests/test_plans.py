"""Physical plans: no Python UDF, no Cartesian product or nested-loop join in the
catalogue jobs, and column pruning reaches the Parquet scan."""

import pytest

from marquee import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.assemble_catalog, jobs.bridge_directors, jobs.validate_catalog,
                                 jobs.latest_title_versions, jobs.incremental_update,
                                 jobs.search_term_hits, jobs.lateral_join])
def test_no_python_or_cartesian_operators(spark, data_dir, job):
    plan = plan_text(job(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.first_token(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<show_id:string,director:string>" in scan
