"""End-to-end CLI tests, from table setup to final status."""

import re

import pytest

from tablewright.cli import main
from tablewright.queries.catalog import all_queries
from tablewright.storage.folders import unique_name
from tests.support.tables import collect_rows


@pytest.fixture
def namespace() -> str:
    return unique_name("cli")


@pytest.fixture
def run(spark, namespace, tmp_path, capsys):
    def run_command(command: str, status: int = 0) -> str:
        workspace_args = ["--namespace", namespace, "--root", str(tmp_path)]
        assert main([*command.split(), *workspace_args], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def get_remaining_counts(spark, namespace: str) -> list[tuple]:
    views = ("transaction_log_backfill_progress", "audit_record_retention_progress")
    return [collect_rows(spark.table(f"{namespace}.{view}"))[0][:2] for view in views]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    assert re.findall(r"^  (\w+) +\w", capsys.readouterr().out, re.MULTILINE) == list(
        all_queries()
    )


def test_run_does_not_overwrite_existing_output(spark, data_root, tmp_path):
    output_path = str(tmp_path / "out")
    command = [
        "run",
        "retention_stats",
        "--data",
        f"{data_root}/sf0.001",
        "--out",
        output_path,
    ]
    assert main(command, spark) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command, spark)
    assert spark.read.parquet(output_path).columns == ["total_rows", "old_rows"]


def test_jobs_can_be_planned_stopped_and_completed_across_commands(
    spark, namespace, run
):
    assert "run set-up first" in run("status", status=1)
    run("set-up --transaction-rows 250 --audit-rows 100 --old-rows 40")
    assert "batch_size must be positive" in run("backfill --batch-size 0", status=1)
    backfill_plan = re.search("plan=(.*)", run("plan-backfill --batch-size 100"))[1]
    purge_plan = re.search("plan=(.*)", run("plan-purge --batch-size 15"))[1]
    assert get_remaining_counts(spark, namespace) == [(250, 160), (100, 40)]

    run(f"backfill --plan {backfill_plan} --max-batches 1")
    run(f"purge --plan {purge_plan} --max-batches 1")
    run("drain --batch-size 20 --max-batches 1")
    assert get_remaining_counts(spark, namespace) == [(250, 76), (85, 25)]

    assert "validated" in run("cycle --cutoff 2026-04-07T02:00+02:00")
    assert get_remaining_counts(spark, namespace) == [(250, 0), (60, 0)]
    assert run("status").count("|committed ") == 5
    assert "part=202603" in run("superseded")


def test_commands_resolve_tables_without_catalog_entries(
    spark, namespace, run, tmp_path
):
    def run_without_catalog(command: str) -> str:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")
        return run(command)

    run_without_catalog("set-up --transaction-rows 250 --audit-rows 100 --old-rows 40")
    run_without_catalog(f"plan-backfill --batch-size 100 --script {tmp_path}/fill.sql")
    run_without_catalog("backfill --batch-size 100 --max-batches 1")
    assert "blocks=2" in run_without_catalog(f"trim-script {tmp_path}/fill.sql")
    run_without_catalog("plan-purge --batch-size 15")
    assert re.search(r"rows_changed +\| 40", run_without_catalog("recover-purge"))
    assert re.search(r"2026-03-01\| +0\| +40\|", run_without_catalog("storage"))
