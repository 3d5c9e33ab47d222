"""Test each job against its SQL definition on sample, edge-case and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridfall.definitions import build_definition_sql, definitions
from gridfall.registry import all_jobs
from tests.compare import assert_matches_sql, physical_plan
from tests.feeds import write_feeds

JOBS = all_jobs()
CASES = [
    (feeds, name)
    for feeds in ("odd", "sample", "empty")
    for name in JOBS
    if feeds != "sample" or name in definitions()
]
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    empty_dir = write_feeds(tmp_path_factory.mktemp("empty"))
    data_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}

    def check_job(feeds: str, name: str) -> None:
        result_df = JOBS[name](spark.newSession(), data_dirs[feeds])
        assert not [
            operator
            for operator in DISALLOWED_OPERATORS
            if operator in physical_plan(result_df)
        ]
        if name in definitions():
            row_count = assert_matches_sql(
                result_df, build_definition_sql(name), data_dirs[feeds]
            )
        else:
            row_count = len(result_df.collect())
        assert row_count or feeds == "empty"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["feeds"], case["name"]): pool.submit(check_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("feeds", "name"), CASES)
def test_job(checks, feeds, name):
    checks[feeds, name].result()
