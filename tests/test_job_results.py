"""Check every job that has an exact expected result on sample, edge-case (with hot keys split) and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crawlshelf.jobs import get_all_jobs
from tests.support.expected import EXPECTED_RESULT_BUILDERS
from tests.support.tables import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    rows_of,
    write_tables,
)

JOBS = get_all_jobs()
CASES = [
    *((job, "sample") for job in EXPECTED_RESULT_BUILDERS),
    *(
        (job, "awkward")
        for job in EXPECTED_RESULT_BUILDERS
        if not job.startswith("stream_")
    ),
    *((job, "empty") for job in JOBS),
]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, each in its own session. Running serially would leave most cores idle."""

    def run_job(job, tables):
        session = spark.newSession()
        if tables == "awkward":
            for name, value in LARGE_INPUT_CONFIG.items():
                session.conf.set(name, value)
        return rows_of(JOBS[job](session, folders[tables]))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables"), CASES)
def test_job_returns_expected_rows(results, folders, job, tables):
    expected = (
        EXPECTED_RESULT_BUILDERS[job](folders[tables])
        if job in EXPECTED_RESULT_BUILDERS
        else []
    )
    assert expected or tables == "empty"
    assert_same_rows(results[job, tables].result(), expected)
