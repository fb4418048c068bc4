"""Tests for every job against its reference SQL on the sample, skewed and empty datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderloom.jobs import JOBS
from orderloom.plain_sql import get_job_sql
from tests.compare import assert_matches_sql, collect_rows

SESSION_FIXTURE_BY_DATASET = {"sample": "spark", "skewed": "strained", "empty": "spark"}
CASES = [
    (dataset, name)
    for dataset in SESSION_FIXTURE_BY_DATASET
    for name, job in JOBS.items()
    if dataset != "sample" or get_job_sql(job)
]


def check(session, folder: str, name: str) -> None:
    """Run a job and compare its result with its reference SQL.

    Jobs without reference SQL are only smoke-tested here; they have dedicated tests.
    """
    result = JOBS[name](session, folder)
    if get_job_sql(JOBS[name]):
        assert_matches_sql(result, JOBS[name], folder)
    else:
        collect_rows(result)


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small job leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["dataset"], case["name"]): pool.submit(
            check,
            request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["dataset"]]),
            request.getfixturevalue(case["dataset"]),
            case["name"],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), CASES)
def test_job(checks, dataset, name):
    checks[dataset, name].result()
