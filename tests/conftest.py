"""The session and the data that tests share. TEST_DATA_DIR names the folder with the sample tables."""

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from desktriage.session import build_session
from desktriage.sources.releases import Release, find_latest_release
from desktriage.sources.schemas import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import get_physical_plan, read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The smallest set of sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Sample tables with enough tickets to judge the quality of models."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory):
    """The smallest sample tables together with odd rows."""
    tables = {
        table: read_rows(sample_dir, table) + EDGE_CASE_ROWS[table] for table in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)


class Outcome(NamedTuple):
    """What a job returned, the plan that computed it, and what it published."""

    rows: pa.Table
    plan: str
    release: Release | None


@pytest.fixture(scope="module")
def finished_jobs(request, spark, data_dir, tmp_path_factory):
    """The jobs whose outcome a module's tests ask for. One small job leaves most cores idle, so they overlap."""

    def run(job, target: str) -> Outcome:
        result = job(
            spark,
            data_dir,
            **(
                {"target": target}
                if "target" in inspect.signature(job).parameters
                else {}
            ),
        )
        return Outcome(
            result.toArrow(),
            get_physical_plan(result),
            find_latest_release(spark, target),
        )

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "outcome" in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in reversed(tests))
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run, job, str(tmp_path_factory.mktemp(job.__name__)))
            for job in jobs
        }


@pytest.fixture
def outcome(finished_jobs, job) -> Outcome:
    """The outcome of the test's parameter ``job`` on the tables of ``data_dir``."""
    return finished_jobs[job].result()
