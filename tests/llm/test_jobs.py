import pytest

from segmentry import cli
from segmentry.llm import queries
from tests.support import get_physical_plan

JOBS = cli.discover_jobs([queries])


@pytest.mark.parametrize("job", list(JOBS.values()))
def test_empty_table_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        queries.shard_manifest,
        queries.license_report,
        queries.quality_report,
        queries.source_mix,
    ],
)
def test_rule_and_sampling_jobs_avoid_python_udfs_and_cross_joins(
    spark, corpus_dir, job
):
    plan = get_physical_plan(job(spark, corpus_dir))
    assert not any(
        node in plan
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
