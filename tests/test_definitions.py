"""Test every job that has a SQL definition against that definition on sample, edge-case and empty inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundflow.definitions import list_definition_files
from fundflow.plans.catalog import discover_jobs
from tests.awkward import write_awkward_inputs
from tests.support import (
    assert_matches_definition,
    create_cluster_like_session,
    write_inputs,
)

DEFINED_JOBS = [name for name in discover_jobs() if name in list_definition_files()]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, data_root, tmp_path_factory):
    """Return the dataset name, input directory and a future per job. Small jobs mostly wait, so they run concurrently.

    The edge-case input uses the large-scale code paths: auto-broadcast is disabled and skewed keys are split.
    """
    tmp_dir = tmp_path_factory.mktemp(request.param)
    input_factories = {
        "sample": lambda _: data_root / "sf0.01",
        "awkward": write_awkward_inputs,
        "empty": write_inputs,
    }
    data_dir = str(input_factories[request.param](tmp_dir))

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:

        def submit_job(job):
            session = (
                create_cluster_like_session(spark, monkeypatch)
                if request.param == "awkward"
                else spark.newSession()
            )
            return pool.submit(lambda: job(session, data_dir).toArrow())

        return (
            request.param,
            data_dir,
            {name: submit_job(discover_jobs()[name]) for name in DEFINED_JOBS},
        )


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(outcomes, name):
    dataset_name, data_dir, futures = outcomes
    result = futures[name].result()
    assert_matches_definition(result, name, data_dir)
    assert (
        result.num_rows or dataset_name == "empty"
    ), "an input that yields no rows proves little"
