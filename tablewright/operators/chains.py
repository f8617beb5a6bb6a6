"""Resolve parent-child hierarchies of any depth to their roots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, try_add, when

from tablewright.operators.joins import union_by_name
from tablewright.storage.scratch import materialize_with_metrics

_JOINS_PER_PASS = 3


def find_roots(edges: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Find the root of every node in ``edges``.

    ``edges`` has the ``scope_cols``, ``node``, ``parent`` and ``weight``, with one row per node in
    each scope. A node without a row is a root. The result adds ``root``, ``depth`` (the number of
    edges to the root) and ``path_weight`` (the sum of their weights). All three are null for nodes
    that are on a cycle or lead into one.

    Each iteration joins the known paths end to end (pointer jumping), so path length grows
    geometrically and few iterations are needed at any depth. An iteration always resolves the
    shallowest unresolved node that has a root, so if it resolves none, only cycles remain.
    """
    initial_cols = {
        "root": col("parent"),
        "depth": lit(1).cast("long"),
        "path_weight": col("weight").cast("long"),
        "settled": lit(False),
    }
    paths, unresolved_count = _materialize_paths(edges.withColumns(initial_cols))
    resolved_dfs: list[DataFrame] = []
    while unresolved_count:
        known_paths = union_by_name([paths, *resolved_dfs])
        resolved_dfs.append(paths.filter("settled"))
        extended_paths = paths.filter("NOT settled")
        previous_count = unresolved_count
        for _ in range(_JOINS_PER_PASS):
            extended_paths = _extend_paths(extended_paths, known_paths, scope_cols)
        paths, unresolved_count = _materialize_paths(extended_paths)
        if unresolved_count == previous_count:
            break
    all_paths = union_by_name([paths, *resolved_dfs])
    result_cols = {
        name: when(col("settled"), col(name))
        for name in initial_cols
        if name != "settled"
    }
    return all_paths.withColumns(result_cols).drop("settled")


def _extend_paths(
    paths: DataFrame, known_paths: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Extend each path with the known path from its end node, if there is one."""
    next_paths = known_paths.select(
        *scope_cols,
        col("node").alias("root"),
        struct("root", "depth", "path_weight", "settled").alias("onward"),
    )
    updates = {
        "root": coalesce("onward.root", "root"),
        "depth": col("depth") + coalesce("onward.depth", lit(0)),
        "path_weight": try_add("path_weight", coalesce("onward.path_weight", lit(0))),
        "settled": coalesce("onward.settled", lit(True)),
    }
    return (
        paths.join(next_paths, [*scope_cols, "root"], "left")
        .withColumns(updates)
        .drop("onward")
    )


def _materialize_paths(paths: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(
        paths, open_paths=count_if(~col("settled"))
    )
    return materialized, metrics["open_paths"]
