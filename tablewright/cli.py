"""Backfill and purge very large tables safely.

"list" and "run" expose the built-in jobs and reports, which never modify their input directory.
The other commands operate on a namespace's ledger tables, resolved from the catalog with a fallback
to storage under --root. To resume an interrupted command, run it again.
"""

import logging
import signal
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tablewright.errors import MaintenanceError
from tablewright.functions.instants import to_utc, utc_month
from tablewright.jobs import backfill, purge, queues
from tablewright.jobs.batch_log import read_logs
from tablewright.jobs.cycle import run_maintenance_cycle
from tablewright.jobs.recovery import recover_purge
from tablewright.jobs.runs import DEFAULT_OPTIONS, RunOptions
from tablewright.plans import scripts
from tablewright.queries import catalog, ledger
from tablewright.queries.ledger import AUDIT_KEY, AUDIT_TIME, KEY, PAIRS
from tablewright.reports import progress
from tablewright.reports.runs import run_summary
from tablewright.session import build_session
from tablewright.sources.schemas import AUDIT_RECORD, TRANSACTION_LOG, UPDATE_QUEUE
from tablewright.sources.seeds import generate_audit, generate_transactions
from tablewright.storage.scratch import discard_scratch, parquet_writer
from tablewright.storage.tables import StoredTable, has_table, open_table
from tablewright.storage.upkeep import storage_report, superseded_folders
from tablewright.storage.workspace import Workspace

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. A caller-provided session is left running."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        print(_format_query_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    session = spark or _create_spark_session()
    try:
        args.command(session, args)
    except (MaintenanceError, ValueError) as error:
        print(
            f"error: {error}",
            *getattr(error, "__notes__", ()),
            sep="\n",
            file=sys.stderr,
        )
        return 1
    finally:
        if spark is None:
            discard_scratch(session)
            session.stop()
    return 0


def _create_spark_session() -> SparkSession:
    session = build_session()
    # PySpark's handler turns Ctrl+C into a connection error, which would be logged as a failure.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return session


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job or report on a directory of Parquet tables."""
    result = catalog.all_queries()[args.name](spark, args.data)
    if args.out is None:
        result.show(truncate=60)
    else:
        parquet_writer(result).save(args.out)


def _set_up_tables(spark: SparkSession, args: Namespace) -> None:
    """Replace the namespace's tables with data from a directory, or with generated data."""
    if args.data is None:
        transactions_df = generate_transactions(
            spark, args.transaction_rows, args.transaction_payload_bytes
        )
        audit_df = generate_audit(
            spark, args.audit_rows, args.old_rows, args.audit_payload_bytes
        )
    else:
        transactions_df = TRANSACTION_LOG.read(spark, args.data)
        audit_df = AUDIT_RECORD.read(spark, args.data)
    ledger.set_up(
        Workspace(spark, args.namespace, args.root), transactions_df, audit_df
    )


def _show_status(spark: SparkSession, args: Namespace) -> None:
    """Show pending work and the latest runs."""
    transactions, audit = _open_tables(spark, args)
    progress.backfill_stats(transactions.read(), PAIRS).show()
    progress.retention_stats(audit.read(), AUDIT_TIME, args.cutoff).show()
    runs = run_summary(read_logs(audit.workspace)).drop("server_id")
    runs.orderBy("started_at", ascending=False).show(truncate=False)


def _plan_backfill(spark: SparkSession, args: Namespace) -> None:
    """Save the backfill plan and its SQL script without modifying the table."""
    table, _ = _open_tables(spark, args)
    plan_path = backfill.save_update_manifest(
        table, ledger.backfill(), args.batch_size, args.skip_empty
    )
    manifest = spark.read.parquet(plan_path)
    script = scripts.render_updates(manifest, table.name, KEY, PAIRS, args.pause)
    script_path = args.script or table.workspace.path("backfill.sql")
    print(f"plan={plan_path}\nscript={scripts.export_statements(script, script_path)}")


def _plan_purge(spark: SparkSession, args: Namespace) -> None:
    """Save the purge plan and its SQL script without modifying the table."""
    _, table = _open_tables(spark, args)
    plan_path = purge.save_delete_manifest(
        table, AUDIT_TIME, args.cutoff, args.batch_size
    )
    manifest = spark.read.parquet(plan_path)
    script = scripts.render_deletes(
        manifest, table.name, AUDIT_TIME, AUDIT_KEY, args.pause
    )
    script_path = args.script or table.workspace.path("purge.sql")
    print(f"plan={plan_path}\nscript={scripts.export_statements(script, script_path)}")


def _trim_script(spark: SparkSession, args: Namespace) -> None:
    """Trim a backfill script to the blocks that still have pending rows."""
    table, _ = _open_tables(spark, args)
    pending_blocks = scripts.trim_update_script(
        args.script, table.read(), KEY, ledger.pending()
    )
    print(f"blocks={pending_blocks.count()}")


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing timestamps by id range, optionally from a saved plan."""
    (table, _), change = _open_tables(spark, args), ledger.backfill()
    if args.plan is None:
        run = backfill.backfill_by_range(table, change, _build_run_options(args))
    else:
        run = backfill.apply_update_manifest(
            table, args.plan, change, _build_run_options(args)
        )
    run_summary(run.log.read()).show(truncate=False, vertical=True)


def _drain(spark: SparkSession, args: Namespace) -> None:
    """Create or refill the work queue, then drain it to backfill missing timestamps."""
    (table, _), change, options = (
        _open_tables(spark, args),
        ledger.backfill(),
        _build_run_options(args),
    )
    if has_table(table.workspace, UPDATE_QUEUE.name):
        queue = open_table(table.workspace, UPDATE_QUEUE.name)
        queues.refill_queue(queue, table.read(), change)
    else:
        queue = queues.create_queue(table, UPDATE_QUEUE.name, change)
    run = queues.drain_queue(table, queue, change, options)
    run_summary(run.log.read()).show(truncate=False, vertical=True)


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Delete expired audit records oldest first, optionally from a saved plan."""
    _, table = _open_tables(spark, args)
    if args.plan is None:
        run = purge.purge_expired(
            table, AUDIT_TIME, args.cutoff, _build_run_options(args)
        )
    else:
        run = purge.apply_delete_manifest(
            table, args.plan, AUDIT_TIME, _build_run_options(args)
        )
    run_summary(run.log.read()).show(truncate=False, vertical=True)


def _recover_purge(spark: SparkSession, args: Namespace) -> None:
    """Resume the latest purge plan after a killed run, and show completed but unlogged batches."""
    _, table = _open_tables(spark, args)
    recovery = recover_purge(table, AUDIT_TIME, args.plan)
    recovery.findings.filter("done AND NOT logged").orderBy("batch_no").show()
    run_summary(recovery.run.log.read()).show(truncate=False, vertical=True)


def _run_cycle(spark: SparkSession, args: Namespace) -> None:
    """Run a maintenance cycle: count, run a trial batch, backfill, purge, validate, summarize."""
    transactions, audit = _open_tables(spark, args)
    options = _build_run_options(args)
    cycle = run_maintenance_cycle(
        transactions, PAIRS, audit, AUDIT_TIME, args.cutoff, options
    )
    cycle.metrics.show(truncate=False)
    cycle.summary.show(truncate=False, vertical=True)


def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List directories the maintained tables no longer reference. Run with no active writers."""
    for table in _open_tables(spark, args):
        for path in superseded_folders(table):
            print(path)


def _show_storage(spark: SparkSession, args: Namespace) -> None:
    """Show live audit records, and purged records still on disk, by month."""
    _, table = _open_tables(spark, args)
    report, _ = storage_report(table, "payload", by=utc_month(AUDIT_TIME))
    report.orderBy("period").show(n=1000)


def _open_tables(
    spark: SparkSession, args: Namespace
) -> tuple[StoredTable, StoredTable]:
    workspace = Workspace(spark, args.namespace, args.root)
    if not has_table(workspace, TRANSACTION_LOG.name):
        raise MaintenanceError(
            f"there are no tables in {workspace.home}; run set-up first"
        )
    return open_table(workspace, TRANSACTION_LOG.name), open_table(
        workspace, AUDIT_RECORD.name
    )


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        batch_size=args.batch_size,
        pause_seconds=args.pause,
        timeout_seconds=args.timeout,
        max_batches=args.max_batches,
        batches_per_wave=args.batches_per_wave,
        resumes_run_id=args.resumes,
        stop_on_drift=args.stop_on_drift,
    )


def _format_query_list() -> str:
    lines = []
    for topic in catalog.TOPICS:
        lines.append(f"\n{topic.__doc__.splitlines()[0]}")
        for name, query in catalog.get_topic_queries(topic).items():
            lines.append(f"  {name:<28} {query.__doc__.splitlines()[0]}")
    return "\n".join(lines).strip()


def _parse_timestamp(text: str) -> datetime:
    try:
        return to_utc(datetime.fromisoformat(text))
    except ValueError as error:
        raise ArgumentTypeError(f"{error}; write it like 2026-04-07T00:00Z") from error


def _build_parser() -> ArgumentParser:
    workspace_opts, batch_opts, cutoff_opts, run_opts, plan_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    workspace_opts.add_argument(
        "--namespace", required=True, help="the catalog database of the tables"
    )
    workspace_opts.add_argument(
        "--root", help="where new files go; by default spark.checkpoint.dir"
    )
    batch_opts.add_argument(
        "--batch-size", type=int, default=DEFAULT_OPTIONS.batch_size
    )
    batch_opts.add_argument(
        "--pause",
        type=float,
        default=DEFAULT_OPTIONS.pause_seconds,
        help="seconds after a commit",
    )
    cutoff_opts.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        default=ledger.CUTOFF,
        help="older rows expire",
    )
    run_opts.add_argument(
        "--timeout",
        type=float,
        default=DEFAULT_OPTIONS.timeout_seconds,
        help="seconds per commit",
    )
    run_opts.add_argument(
        "--max-batches", type=int, help="stop cleanly after this many batches"
    )
    run_opts.add_argument(
        "--batches-per-wave", type=int, help="batches that commit together"
    )
    run_opts.add_argument(
        "--resumes", metavar="RUN_ID", help="the stopped run that this continues"
    )
    run_opts.add_argument(
        "--stop-on-drift",
        action="store_true",
        help="stop where rows differ from a saved plan's",
    )
    plan_opts.add_argument("--plan", help="run only the batches that were saved here")

    parser = ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_query)
    run_parser.add_argument("name", choices=catalog.all_queries(), metavar="NAME")
    run_parser.add_argument(
        "--data", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--out", help="a new folder for the whole result; otherwise a sample is shown"
    )

    setup_parser = add_command("set-up", _set_up_tables, workspace_opts)
    setup_parser.add_argument(
        "--data", help="load this folder's tables instead of generating any"
    )
    setup_parser.add_argument("--transaction-rows", type=int, default=50_000)
    setup_parser.add_argument("--transaction-payload-bytes", type=int, default=100)
    setup_parser.add_argument("--audit-rows", type=int, default=30_000)
    setup_parser.add_argument("--old-rows", type=int, default=12_000)
    setup_parser.add_argument("--audit-payload-bytes", type=int, default=120)

    add_command("status", _show_status, workspace_opts, cutoff_opts)
    plan_backfill_parser = add_command(
        "plan-backfill", _plan_backfill, workspace_opts, batch_opts
    )
    plan_backfill_parser.add_argument(
        "--skip-empty", action="store_true", help="leave out empty ranges"
    )
    for plan_parser in (
        plan_backfill_parser,
        add_command("plan-purge", _plan_purge, workspace_opts, batch_opts, cutoff_opts),
    ):
        plan_parser.add_argument(
            "--script", help="the script's file; an earlier script is replaced"
        )
    add_command("trim-script", _trim_script, workspace_opts).add_argument(
        "script", help="the script's file"
    )
    add_command("backfill", _backfill, workspace_opts, batch_opts, run_opts, plan_opts)
    add_command("drain", _drain, workspace_opts, batch_opts, run_opts)
    add_command(
        "purge", _purge, workspace_opts, batch_opts, cutoff_opts, run_opts, plan_opts
    )
    add_command("recover-purge", _recover_purge, workspace_opts, plan_opts)
    add_command("cycle", _run_cycle, workspace_opts, batch_opts, cutoff_opts, run_opts)
    add_command("superseded", _list_superseded_folders, workspace_opts)
    add_command("storage", _show_storage, workspace_opts)
    return parser
