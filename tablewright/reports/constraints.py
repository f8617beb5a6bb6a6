"""Validate unique, not-null, check and foreign-key constraints that no database has enforced."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tablewright.errors import ConstraintViolation
from tablewright.functions.basics import sum_or_zero
from tablewright.operators.joins import distinct_keys, union_by_name
from tablewright.storage.sizing import repartition_by_key


def check_constraints(
    rows: DataFrame,
    *,
    unique: Mapping[str, str] | None = None,
    not_null: Mapping[str, str] | None = None,
    checks: Mapping[str, Column] | None = None,
    parents: Mapping[str, tuple[str, DataFrame]] | None = None,
) -> DataFrame:
    """Count the ``violations`` of each ``rule``. Each mapping is keyed by rule name.

    Args:
        unique: columns whose non-null values must be unique; each extra row is a violation.
        not_null: columns that must not be null.
        checks: conditions that must not be false. As in SQL, a null result passes.
        parents: a foreign-key column and its parent table. Every non-null value must exist in
            the parent's column of the same name.
    """
    is_violated = {
        rule: col(column).isNull() for rule, column in (not_null or {}).items()
    }
    is_violated |= {rule: ~condition for rule, condition in (checks or {}).items()}
    counts = [
        _count_duplicates(rows, column, rule) for rule, column in (unique or {}).items()
    ]
    counts += [
        _count_orphans(rows, *parent, rule) for rule, parent in (parents or {}).items()
    ]
    if is_violated:
        counts.append(
            rows.agg(
                *(count_if(expr).alias(rule) for rule, expr in is_violated.items())
            )
        )
    if not counts:
        raise ValueError("there are no rules to check")
    return union_by_name(
        count.unpivot([], None, "rule", "violations") for count in counts
    )


def enforce_constraints(
    rows: DataFrame, name: str, key: str, required: Sequence[str] = ()
) -> None:
    """Raise ``ConstraintViolation`` on duplicate keys or nulls in the key or required columns."""
    not_null = {f"null_{column}": column for column in (key, *required)}
    keys = repartition_by_key(rows.select(key).filter(col(key).isNotNull()), key)
    duplicate_counts = check_constraints(keys, unique={f"repeated_{key}": key})
    counts = duplicate_counts.union(check_constraints(rows, not_null=not_null))
    if violations := dict(counts.filter(col("violations") > 0).collect()):
        raise ConstraintViolation(f"the rows for {name} break its rules: {violations}")


def _count_by_value(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("_rows"))
    )


def _count_duplicates(rows: DataFrame, column: str, rule: str) -> DataFrame:
    return _count_by_value(rows, column).agg(sum_or_zero(col("_rows") - 1).alias(rule))


def _count_orphans(
    rows: DataFrame, column: str, parent: DataFrame, rule: str
) -> DataFrame:
    orphans = _count_by_value(rows, column).join(
        distinct_keys(parent, column), column, "left_anti"
    )
    return orphans.agg(sum_or_zero("_rows").alias(rule))
