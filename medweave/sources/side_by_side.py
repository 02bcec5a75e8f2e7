"""Submit independent steps of a job to Spark concurrently.

A write waits for its slowest task, and a listing starts with a single task. Running the steps sequentially would leave
the cluster idle during each of those phases.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from medweave.sources.scratch import freeing_shuffles


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in input order.

    The steps inherit the caller's job group and ``scratch_scope``. All steps finish before the first failure is raised,
    so no write is still in progress when the job is retried.
    """
    # Shuffle cleanup is a session-level setting. Set it once here, or steps racing to restore it could leave it wrong.
    with freeing_shuffles(spark), ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
