"""Tests for manifests and the SQL scripts rendered from them."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tablewright.errors import PlanError
from tablewright.operators.updates import backfill_timestamps
from tablewright.plans.key_grid import KeyGrid
from tablewright.plans.manifests import (
    build_approximate_manifest,
    build_delete_manifest,
    build_range_manifest,
)
from tablewright.plans.scripts import (
    export_statements,
    render_deletes,
    render_updates,
    trim_update_script,
)
from tablewright.queries.ledger import PAIRS, pending
from tablewright.sources.seeds import generate_audit, generate_transactions
from tests.support.expected import assert_same_rows
from tests.support.tables import (
    make_df,
    physical_plan,
    collect_rows,
    new_session,
    collect_values,
)

LONGS = st.integers(-(2**63), 2**63 - 1)


def export_and_read(statements_df, path: Path) -> str:
    return Path(export_statements(statements_df, str(path))).read_text()


def run_script(script: str, df):
    """Run a script against table ``t`` in DuckDB after stripping unsupported syntax."""
    unsupported_prefixes = ("\\", "SET LOCAL", "SELECT pg_sleep")
    lines = [
        line
        for line in script.splitlines()
        if not line.startswith(unsupported_prefixes)
    ]
    duckdb_sql = (
        "\n".join(lines).replace("FOR UPDATE SKIP LOCKED", "").replace("ARRAY(", "(")
    )
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.from_arrow(df.toArrow()).create("t")
        connection.execute(duckdb_sql)
        return connection.table("t").to_arrow_table()


@given(LONGS, LONGS, st.integers(1, 2**62), st.data())
def test_grid_ranges_are_contiguous_and_cover_all_keys(key_a, key_b, width, data):
    grid = KeyGrid(min(key_a, key_b), max(key_a, key_b), width)
    assert grid.keys_of(1, grid.count) == (grid.lo, grid.hi)
    position = data.draw(st.integers(1, grid.count))
    lo, hi = grid.keys_of(position, position)
    assert lo <= hi < lo + width
    assert hi == grid.hi or grid.keys_of(position + 1, position + 1)[0] == hi + 1


def test_ranges_reach_max_int64_key_without_overflow(spark):
    max_key = 2**63 - 1
    df = make_df(spark, "id bigint", [(max_key - 12,), (max_key,)])
    manifest = build_range_manifest(df, "id", lit(True), 10)
    assert collect_rows(manifest) == [
        (1, max_key - 12, max_key - 3, 1),
        (2, max_key - 2, max_key, 1),
    ]


def test_manifest_includes_all_empty_ranges_unless_skip_empty_is_set(spark):
    df = make_df(spark, "id bigint", [(1,), (2**45 + 1,)])
    num_batches = 2**45 // 5000 + 1
    assert f"Range (0, {num_batches}," in physical_plan(
        build_range_manifest(df, "id", lit(True))
    )
    sparse_manifest = build_range_manifest(df, "id", lit(True), skip_empty=True)
    assert collect_values(sparse_manifest, "batch_no") == [1, num_batches]


@pytest.mark.parametrize(
    "keys",
    [
        [7],
        range(31),
        range(32),
        range(33),
        range(95),
        [-(2**63), *range(2**62, 2**62 + 70)],
    ],
    ids=lambda keys: str(len(keys)),
)
def test_approximate_ranges_are_never_empty(spark, keys):
    df = make_df(spark, "id bigint", [(key,) for key in keys])
    sizes = collect_values(
        build_approximate_manifest(df, "id", lit(True)), "expected_rows"
    )
    assert (len(sizes), sum(sizes)) == (min(32, len(keys)), len(keys))
    assert sizes[-1] - sizes[0] <= 1


def test_update_script_is_ordered_overwritable_and_applies_backfill(spark, tmp_path):
    no_coalesce_session = new_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = generate_transactions(no_coalesce_session, 300)
    for batch_size in (10, 20):
        manifest = build_range_manifest(df, "id", pending(), batch_size)
        script = export_and_read(
            render_updates(manifest, "t", "id", PAIRS), tmp_path / "fill.sql"
        )
    assert [file.name for file in tmp_path.iterdir()] == ["fill.sql"]
    prefixes = ("\\echo", "BEGIN", "SET", "UPDATE", "COMMIT", "SELECT")
    outline = [line for line in script.splitlines() if line.startswith(prefixes)]
    settings = ["lock_timeout = '1s'", "statement_timeout = '10min'", "TIME ZONE 'UTC'"]
    set_statements = [f"SET LOCAL {setting};" for setting in settings]
    block = ["BEGIN;", *set_statements, "UPDATE t", "COMMIT;", "SELECT pg_sleep(0.05);"]
    labels = [
        f"\\echo 'batch {n}: id {lo}..{hi}'" for n, lo, hi, _ in collect_rows(manifest)
    ]
    assert outline == [line for label in labels for line in (label, *block)]
    assert script.index("ON_ERROR_STOP") < script.index("BEGIN")
    assert_same_rows(run_script(script, df), backfill_timestamps(df, PAIRS).toArrow())


def test_export_does_not_overwrite_unrelated_file_or_directory(spark, tmp_path):
    manifest = build_range_manifest(generate_transactions(spark, 10), "id", pending())
    (tmp_path / "notes.sql").write_text("SELECT 1;")
    for path in (tmp_path, tmp_path / "notes.sql"):
        with pytest.raises(PlanError, match="something other"):
            export_and_read(render_updates(manifest, "t", "id", PAIRS), path)
    assert (tmp_path / "notes.sql").read_text() == "SELECT 1;"


def test_trim_keeps_pending_blocks_verbatim_and_rejects_unsafe_scripts(spark, tmp_path):
    df = generate_transactions(spark, 100)
    path = tmp_path / "fill.sql"
    manifest = build_range_manifest(df, "id", pending(), 20)
    script = export_and_read(render_updates(manifest, "t", "id", PAIRS), path)
    remaining_df = df.filter("id IN (1, 30, 32, 100)")
    for fragment in (
        "BEGIN;\n",
        "SET LOCAL lock_timeout = '1s';\n",
        "COMMIT;\n",
        script[:3],
    ):
        path.write_text(script.replace(fragment, "", 1))
        with pytest.raises(PlanError, match="per block"):
            trim_update_script(str(path), remaining_df, "id", pending())
        assert path.read_text() == script.replace(fragment, "", 1)

    edited_script = script.replace("pg_sleep(0.05)", "pg_sleep(2)")
    path.write_text(edited_script)
    assert collect_rows(
        trim_update_script(str(path), remaining_df, "id", pending())
    ) == [(2, 2), (5, 1)]
    assert path.read_text().split("\n\n") == [
        edited_script.split("\n\n")[n] for n in (0, 2, 5, 6)
    ]


def test_delete_script_removes_exactly_the_expired_rows(spark, tmp_path):
    audit_df = generate_audit(spark, rows=100, old_rows=60)
    cutoff = datetime.fromisoformat("2026-03-01T05:45:45.000001+05:45")
    manifest = build_delete_manifest(audit_df, "created_at", cutoff, batch_size=20)
    statements_df = render_deletes(manifest, "t", "created_at", "audit_record_id")
    remaining = run_script(
        export_and_read(statements_df, tmp_path / "purge.sql"), audit_df
    )
    assert sorted(remaining["audit_record_id"].to_pylist()) == list(range(46, 101))


def test_rejects_invalid_manifest_and_script_arguments(spark):
    df = generate_transactions(spark, 10)
    manifest = build_range_manifest(df, "id", pending())
    with pytest.raises(ValueError, match="batch_size"):
        build_range_manifest(df, "id", pending(), batch_size=0)
    with pytest.raises(ValueError, match="pause_seconds"):
        render_updates(manifest, "t", "id", PAIRS, pause_seconds=-1)
    with pytest.raises(ValueError, match="letters"):
        render_updates(manifest, "t; --", "id", PAIRS)
