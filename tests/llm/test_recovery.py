"""Tests that operators with multiple shuffles return the same rows after shuffle output is lost."""

import contextlib
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_tuples
from trendlake.llm import queries

JOBS_BETWEEN_SHUFFLE_LOSSES = 4


@contextlib.contextmanager
def simulate_shuffle_loss(spark):
    """Simulate executor loss by unregistering all shuffle output every few jobs.

    Yields a list that records the ID of the active job at each simulated loss.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = []
    spark_env = sc._jsc.sc().env()

    def inject_faults():
        while not stop_event.wait(0.02):
            for job_id in sc.statusTracker().getActiveJobsIds():
                if (
                    not affected_job_ids
                    or job_id >= affected_job_ids[-1] + JOBS_BETWEEN_SHUFFLE_LOSSES
                ):
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    affected_job_ids.append(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
    future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.source_mix,
        queries.language_model_scores,
    ],
)
def test_shuffle_loss_does_not_change_results(spark, sample_dir, query):
    expected = collect_tuples(query(spark, sample_dir))
    with simulate_shuffle_loss(spark) as affected_job_ids:
        rows = collect_tuples(query(spark, sample_dir))
    assert len(affected_job_ids) > 1
    assert_same_rows(rows, expected)
