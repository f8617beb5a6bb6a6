"""A timeout for the Spark jobs started within a block of code."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tablewright.errors import BatchTimeout
from tablewright.storage.folders import unique_name
from tablewright.storage.tables import GuardCallback

_CANCEL_RETRY_INTERVAL_SECONDS = 0.1


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[GuardCallback]:
    """Cancel this thread's Spark jobs once ``seconds`` have passed, and raise ``BatchTimeout``.

    Yields a guard callback that raises if the deadline has passed, to detect work that finished
    late without being cancelled.
    """
    sc = spark.sparkContext
    tag = unique_name("limited")
    deadline = time.monotonic() + seconds
    finished = threading.Event()

    def check_deadline() -> None:
        if time.monotonic() >= deadline:
            raise BatchTimeout(seconds)

    def cancel_on_timeout() -> None:
        # Keep cancelling: the timeout may expire between jobs, when there is nothing to cancel.
        wait_seconds = min(seconds, threading.TIMEOUT_MAX)
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_RETRY_INTERVAL_SECONDS

    watchdog = threading.Thread(target=cancel_on_timeout, name=tag, daemon=True)
    sc.addJobTag(tag)
    watchdog.start()
    try:
        yield check_deadline
    except BatchTimeout:
        raise
    except Exception:
        check_deadline()
        raise
    finally:
        finished.set()
        watchdog.join()
        # An interrupt stops the driver from waiting but leaves the job running, so cancel it.
        sc.cancelJobsWithTag(tag)
        sc.removeJobTag(tag)
