"""Registry of built-in jobs and reports, used by the CLI and the tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tablewright.queries import (
    backfills,
    client_logs,
    loading,
    monitoring,
    planning,
    queues,
    retention,
    runs,
    streams,
    validation,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    planning,
    backfills,
    queues,
    retention,
    validation,
    streams,
    monitoring,
    runs,
    client_logs,
)


def get_topic_queries(topic: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
