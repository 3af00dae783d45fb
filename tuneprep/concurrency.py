"""Helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run the actions concurrently, so one can keep the cluster busy while another commits.

    Actions inherit the caller's job group. If any fail, the first error is raised after all of
    them have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


@contextmanager
def background_runner(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Yield a function that submits actions to run sequentially on a background thread.

    Actions inherit the caller's job group. Each call blocks until the previous action finishes,
    and exiting the context waits for the last one, so the queue stays bounded and errors propagate.
    """
    pending = []

    def submit(action: Callable[[], object]) -> None:
        pending.append(pool.submit(inheritable_thread_target(spark)(action)))
        if len(pending) > 1:
            pending.pop(0).result()

    with ThreadPoolExecutor(1) as pool:
        yield submit
    for future in pending:
        future.result()
