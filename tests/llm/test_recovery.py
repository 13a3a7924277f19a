"""Test that results are unchanged after simulated executor loss: killed tasks and lost shuffle output."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import partial
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

import corpus_pipeline
from isopleth.llm import queries
from isopleth.session import run_concurrently
from tests.llm.corpus import partition_coalescing_disabled
from tests.support import assert_rows_equal, collect_records

# Together these jobs cover every operator.
JOBS = [
    corpus_pipeline.run,
    queries.secret_report,
    queries.near_copy_report,
    queries.repeated_span_report,
    queries.url_report,
    queries.token_file_report,
    queries.perplexity_report,
    queries.search_report,
    queries.hard_negative_report,
    queries.near_vector_report,
]


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[Counter]:
    """Kill every seventh task while it runs, and unregister the first map output of each completed shuffle once."""
    context = spark.sparkContext._jsc.sc()
    fault_counts = Counter()
    stop_event = Event()
    output_tracker = context.env().mapOutputTracker()
    running_tasks = context.taskScheduler().taskIdToTaskSetManager()
    killed_tasks, invalidated_shuffles = set(), set()

    def parse_ids(text: str) -> set[int]:
        return set(map(int, text.strip("[]").replace(",", " ").split()))

    def inject_faults() -> None:
        while not stop_event.wait(0.02):
            for task_id in {
                task_id
                for task_id in parse_ids(running_tasks.keySet().toString())
                if task_id % 7 == 0
            } - killed_tasks:
                killed_tasks.add(task_id)
                fault_counts["tasks"] += context.killTaskAttempt(
                    task_id, True, "lost for the test"
                )
            for shuffle_id in (
                parse_ids(output_tracker.shuffleStatuses().keys().mkString(","))
                - invalidated_shuffles
            ):
                # A shuffle may be cleaned up at any time.
                with suppress(Py4JJavaError):
                    status = output_tracker.shuffleStatuses().apply(shuffle_id)
                    if status.findMissingPartitions().isEmpty():
                        invalidated_shuffles.add(shuffle_id)
                        output_tracker.unregisterMapOutput(
                            shuffle_id,
                            0,
                            context.env().blockManager().shuffleServerId(),
                        )
                        fault_counts[
                            "shuffles"
                        ] += status.findMissingPartitions().nonEmpty()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield fault_counts
        finally:
            stop_event.set()
        future.result()


def test_results_are_unchanged_after_task_and_shuffle_output_loss(spark, sample_dir):
    def run_jobs() -> list[list[dict]]:
        return run_concurrently(
            spark,
            *(
                partial(lambda job: collect_records(job(spark, sample_dir)), job)
                for job in JOBS
            )
        )

    expected = run_jobs()
    with partition_coalescing_disabled(spark), losing_work(spark) as fault_counts:
        actual = run_jobs()
    assert fault_counts["tasks"] > 10 and fault_counts["shuffles"] > 10
    for actual_rows, expected_rows in zip(actual, expected):
        assert_rows_equal(actual_rows, expected_rows, 1e-6)
