"""Check every job with an exact result against its equivalent SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskpulse.catalog import get_equivalent_sql, jobs, list_jobs_with_sql
from deskpulse.operators.joins import BROADCAST_BYTES_SETTING
from deskpulse.operators.slicing import SLICE_ROWS_SETTING
from tests.comparing import assert_same_rows, run_sql
from tests.tables import write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each is too small to saturate the machine."""
    data_dirs = {
        "sample": str(samples / "sf0.001"),
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def assert_job_matches_sql(fleet: str, job: str) -> None:
        session = spark.newSession()
        if fleet == "awkward":
            # Force the code paths used for large datasets: timeline slicing and salted joins.
            session.conf.set(SLICE_ROWS_SETTING, "20")
            session.conf.set(BROADCAST_BYTES_SETTING, "0")
        assert_same_rows(
            jobs()[job](session, data_dirs[fleet]),
            run_sql(get_equivalent_sql(job), data_dirs[fleet]),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["fleet"], case["job"]): pool.submit(assert_job_matches_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_jobs_with_sql())
@pytest.mark.parametrize("fleet", ["sample", "awkward", "empty"])
def test_job_matches_equivalent_sql(comparisons, fleet, job):
    comparisons[fleet, job].result()
