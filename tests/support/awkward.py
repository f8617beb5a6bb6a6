"""Small edge-case tables that satisfy only their key and NOT NULL constraints.

All values are synthetic, including the deliberately corrupted log lines. They are drawn from
small value sets so that ties, boundary values and hot keys occur frequently.
"""

import random
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.reports.locks import LOCK_MODES
from tablewright.sources.schemas import Source
from tests.support.expected import SOURCES

SECOND = 1_000_000
DAY = 86_400 * SECOND
CUTOFF = int(datetime(2026, 4, 7, tzinfo=UTC).timestamp()) * SECOND
CLOCK = int(datetime(2026, 7, 1, tzinfo=UTC).timestamp()) * SECOND
DST_START = int(datetime(2026, 3, 29, 1, tzinfo=UTC).timestamp()) * SECOND

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_PAYLOADS = ["", " ", "x", "X", "x ", "two\nlines", "it's", "Zürich 🏔"]
_EPOCHS = [
    None,
    None,
    0,
    -1,
    10**11,
    10**14 - 1,
    10**14,
    -(10**14),
    1_100_000_000_000_001,
]
_EPOCHS += [CUTOFF - 1, CUTOFF, DST_START - 1, DST_START]
_RELATIONS = [
    "app.transaction_log",
    "app.audit_record",
    "app.audit_record_old",
    "äpp.z",
    None,
]
_LOG_LINES = [
    "batch 7: id 901..2900",
    "batch 007: id 1..999999999999999999",
    "batch 8: id 1..9999999999999999999",
    "batch 9: id 1..2\n",
    "Batch 9: id 1..2",
    "batch ٣: id 1..2",
    "delete batch 3: limit 2000",
    "delete batch 3: limit 2000 ",
    "BEGIN",
    "SET",
    "SETTLED",
    "COMMIT",
    "COMMIT\r",
    "UPDATE 812",
    "UPDATE 0",
    "UPDATE 1234567890123456789",
    "DELETE 2000",
    "DELETE",
    " pg_sleep ",
    "pg_sleep",
    "\tpg_sleep",
    "Time: 7.305 ms",
    "Time: 0,041 ms",
    "Time: 1204.880 ms (00:01.205)",
    "Time: 999999999.999 ms and\nmore",
    "Time: 1234567890.000 ms",
    "Time: 7.30 ms",
    "Time: 7.305 msec",
    "NOTICE:  Batch 1, deleted 10, total 10",
    "psql:purge.sql:4: NOTICE:  Batch 2, deleted 10, total 20",
    "NOTICE:  Batch 1, deleted 5, total 5 NOTICE:  Batch 3, id 1..9, updated 10, total 30",
    "NOTICE:  Batch 4, grabbed 12, updated 10, total grabbed 48, total updated 40",
    "NOTICE: Batch 5, deleted 1, total 1",
    "NOTICE:  Batch 5, deleted 1, total 1.",
    "started_at=2026-05-03T21:40:07Z",
    "started_at=2026-02-30T21:40:07Z",
    "",
]
_RARE_LOG_LINES = [
    "finished_at=2026-05-03T23:59:59Z",
    "finished_at=2026-05-03T24:00:00Z",
    "finished_at=2026-05-03T23:59:60Z",
    "finished_at=2026-5-3T23:59:59Z",
    "sql_file=",
    "sql_file=a=sql_file=b.sql",
    "psql:x.sql:9: ERROR:  quoting ERROR:  twice",
    "ERROR:  ",
    "ERROR: one space",
]


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from a Spark DDL schema. Timestamps may be epoch microseconds."""
    fields = [column.split() for column in schema.split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    return pa.table(columns)


def write_table(data_dir: str, source: Source, rows: list[tuple]) -> None:
    """Write rows to the source table's Parquet file in the data directory."""
    pq.write_table(arrow_table(source.schema, rows), source.path(data_dir))


def write_empty_tables(data_dir: str) -> None:
    """Write an empty table for every source."""
    for source in SOURCES:
        write_table(data_dir, source, [])


def write_edge_case_tables(data_dir: str, seed: int = 1) -> None:
    """Write an edge-case table for every source, with rows in random order."""
    generator = _EdgeCaseGenerator(seed)
    for source in SOURCES:
        rows = list(getattr(generator, source.name)())
        generator.shuffle(rows)
        write_table(data_dir, source, rows)


class _EdgeCaseGenerator(random.Random):
    """Generates edge-case rows, with one method named after each source table."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.ids = self.sample(range(-9000, 4000), 9000) + self.sample(
            range(21_000, 30_000), 5000
        )
        self.record_ids = self.sample(range(2**40, 2**40 + 10**6), 24_000)
        self.transactions = {key: self._transaction() for key in self.ids}

    def transaction_log(self) -> Iterator[tuple]:
        return ((key, *values) for key, values in self.transactions.items())

    def audit_record(self) -> Iterator[tuple]:
        boundaries = [CUTOFF, CUTOFF - 6 * DAY, CUTOFF + 55 * DAY, CUTOFF + 24 * DAY, 0]
        for key in self.record_ids:
            boundary_ts = self.choice(boundaries) + self.randint(-1, 1)
            random_ts = CUTOFF + self.randint(-40 * DAY, 85 * DAY - 1)
            yield key, self.choice(
                [CUTOFF - 9 * DAY, boundary_ts, random_ts]
            ), self.choice(_PAYLOADS)

    def transaction_update_queue(self) -> Iterator[tuple]:
        for key in [*self.sample(self.ids, 13_500), *range(5000, 5500)]:
            status = self.choices(["pending", "done", "Pending", ""], [20, 2, 1, 1])[0]
            yield key, status, self.randint(0, 2), CUTOFF, CUTOFF + self.randint(0, 5)

    def transaction_export(self) -> Iterator[tuple]:
        for line_no in self.sample(range(-500, 5000), 2000):
            key = self._some_id()
            values = list(self.transactions.get(key) or self._transaction())
            for source_index in (0, 1):
                if values[source_index + 2] is None and self.random() < 0.6:
                    values[source_index + 2] = values[source_index]
            if self.random() < 0.3:
                column_index = self.randrange(5)
                values[column_index] = self.choice(
                    [None, self._transaction()[column_index]]
                )
            yield line_no, key, *values

    def queue_requests(self) -> Iterator[tuple]:
        statuses = [None, "pending", "done", "PENDING", " pending", ""]
        for request_id in range(900):
            row = (
                request_id,
                self._some_id(),
                self.choice(statuses),
                CLOCK - self.randint(0, 3),
            )
            yield from self._copies(row)

    def held_rows(self) -> Iterator[tuple]:
        tables = [
            "transaction_log",
            "transaction_update_queue",
            "audit_record",
            "Audit_Record",
        ]
        release_offsets = [-DAY, 0, 1, 60 * SECOND, 60 * SECOND + 1, 400 * DAY]
        positive_ids = [key for key in self.ids if key > 0]
        for _ in range(600):
            key = self.choice([None, 4500, self.choice(positive_ids)])
            record_id = self.choice([None, 17, *self.record_ids[:80]])
            released_at = self.choice(
                [None, *(CLOCK + offset for offset in release_offsets)]
            )
            row = self.randint(1, 5), self.choice(tables), key, record_id, released_at
            yield from self._copies(row)

    def edited_manifest(self) -> Iterator[tuple]:
        yield from [
            (-7, -(2**63), -8800),
            (10**12, 29_000, 2**63 - 1),
            (-6, None, None),
        ]
        for batch_no in self.sample(range(1000), 120):
            start = self.randrange(-9000, 30_000, 100)
            end = start + self.choice([-5, 0, 98, 99, 100, 199, 511, 1500])
            yield batch_no, self._rarely_null(start), self._rarely_null(end)

    def range_costs(self) -> Iterator[tuple]:
        yield from [(2000, 30 * SECOND), (2100, None)]
        for start in self.sample([*range(-8000, 2000), *range(2101, 31_000)], 300):
            yield start, self.choice([None, -(10**9), 0, 110, 900])

    def server_metrics(self) -> Iterator[tuple]:
        timestamps = [CUTOFF + step * 700 * SECOND for step in range(-20, 20)] + [
            -1,
            CUTOFF + 9 * DAY,
        ]
        for reading_id in self.sample(range(-50, 2000), 600):
            lag = self.choice([None, 5000, 5001, 5001, 5001, 9000])
            latency = self.choice([None, 0, 250, 251])
            row = (
                reading_id,
                self.choice([2, 2, 3]),
                self.choice(timestamps),
                lag,
                latency,
            )
            yield from self._copies(row)
        first_server_metrics = [
            (None, 1),
            (5000, 250),
            (5001, 1),
            (1, 251),
            (1, None),
            (0, 0),
            (9999, 0),
        ]
        for index, values in enumerate(first_server_metrics):
            yield from self._copies((3000 + index, 1, CUTOFF + index // 2, *values))

    def run_log(self) -> Iterator[tuple]:
        runs = ["Zeta", "älpha", *(f"run-{number}" for number in range(58))]
        parents = {
            run_id: self.choice([None, "lost", run_id, *runs]) for run_id in runs
        }
        parents |= {
            "Zeta": None,
            **{child: parent for parent, child in pairwise(runs[:20])},
        }
        parents |= {runs[20]: runs[21], runs[21]: runs[20]}
        for run_id in runs:
            num_batches = 300 if run_id == "Zeta" else self.choice([1, 2, 5, 14, 30])
            run_start = CUTOFF + self.randint(0, 60) * 5 * SECOND
            for batch_no in range(self.choice([0, 1, 1, 1, 2]), num_batches + 2):
                if batch_no <= 2 or self.random() < 0.95:
                    yield from self._copies(
                        self._batch(run_id, batch_no, parents[run_id], run_start)
                    )

    def run_log_lines(self) -> Iterator[tuple]:
        for log_id in range(40):
            num_lines = 1500 if log_id == 0 else self.choice([1, 3, 70, 200])
            for line_no in self.sample(range(1, num_lines + 5), num_lines):
                text = self.choice(
                    _RARE_LOG_LINES if self.random() < 0.05 else _LOG_LINES
                )
                yield from self._copies(
                    (log_id, line_no, text + self.choice(["", "", "\r"]))
                )

    def session_snapshots(self) -> Iterator[tuple]:
        states = [
            "active",
            "idle",
            "idle in transaction",
            "idle in transaction (aborted)",
            None,
        ]
        queries = [None, " padded ", "🏔" * 200, "line\n" * 40]
        for snapshot_id in range(70):
            for pid in (
                self.sample(range(400), 300)
                if snapshot_id == 0
                else self.sample(range(12), 9)
            ):
                metadata = self._snapshot(snapshot_id)
                yield from self._copies(
                    (
                        *metadata,
                        pid,
                        self.choice([None, 1, 2, 3, 4, 5, 6]),
                        self.choice(["ledger", "ledger", "Ledger", None]),
                        *(self.choice([None, "a", "b"]) for _ in range(3)),
                        self.choice(states),
                        self.choice(["Lock", "Lock", "lock", None]),
                        self.choice([None, "tuple"]),
                        self.choice([None, CUTOFF, CUTOFF + 280 * SECOND]),
                        self.choice(
                            [None, CUTOFF, metadata[2] + 1, metadata[2] - SECOND]
                        ),
                        self.choice(queries),
                    )
                )

    def lock_snapshots(self) -> Iterator[tuple]:
        for pid in range(1, 40):
            chain_fields = 99, 1, CUTOFF, pid, "transactionid", None, None
            yield from [
                (*chain_fields, pid, "ExclusiveLock", True),
                (*chain_fields, pid - 1, "", False),
            ]
        for _ in range(2400):
            lock_type = self.choice(
                ["relation", "relation", "transactionid", "transactionid", "tuple"]
            )
            relation_target = (
                self.choice([None, 1, 1, 2]),
                self.choice(_RELATIONS),
                None,
            )
            transaction_target = None, None, self.choice([None, 1, 2, 3, 4])
            yield from self._copies(
                (
                    *self._snapshot(self.choice([0, *self.sample(range(75), 2)])),
                    self._rarely_null(self.randrange(13)),
                    lock_type,
                    *(
                        transaction_target
                        if lock_type == "transactionid"
                        else relation_target
                    ),
                    self.choice([*LOCK_MODES, "SIReadLock"]),
                    self.random() < 0.5,
                )
            )

    def table_stat_snapshots(self) -> Iterator[tuple]:
        tables = [
            ("app", "a"),
            ("app", "B"),
            ("app", "ä"),
            ("app", "x.y"),
            ("App", "a"),
        ]
        for snapshot_id in self.sample(range(80), 60):
            for table in self.sample(tables, 4):
                counts = (self.choice([0, 0, 1, 2, 7]) for _ in range(6))
                steps = self.choices(range(70), k=4)
                timestamps = (
                    self._rarely_null(CUTOFF + step * 5 * SECOND) for step in steps
                )
                yield from self._copies(
                    (*self._snapshot(snapshot_id), *table, *counts, *timestamps)
                )

    def orders(self) -> Iterator[tuple]:
        cutoff = int(datetime(1997, 8, 15, tzinfo=UTC).timestamp()) * SECOND
        for key in range(60):
            yield key, None, "O", 1.0, self.choice(
                [None, cutoff - 1, cutoff, cutoff + 1]
            ), None

    def lineitem(self) -> Iterator[tuple]:
        for _ in range(150):
            key = self.choice([7, *self.sample(range(70), 2)])
            yield from self._copies((key, *[None] * 10))

    def _transaction(self) -> tuple:
        source_epochs = [self.choice(_EPOCHS), self.choice(_EPOCHS)]
        offsets = [0, 0, 1, 900 * SECOND, -50_400 * SECOND, 51_300 * SECOND]
        target_timestamps = [
            self.choice([None, (epoch or CUTOFF) + self.choice(offsets)])
            for epoch in source_epochs
        ]
        return *source_epochs, *target_timestamps, self.choice(_PAYLOADS)

    def _batch(
        self, run_id: str, batch_no: int, parent_run_id: str | None, run_start: int
    ) -> tuple:
        started_at = run_start + batch_no // 3 * 5 * SECOND
        return (
            run_id,
            batch_no,
            self.choice([1, 1, 2]),
            self.choice(["app.a", "app.x.y", "app.gone"]),
            self.choice(["delete", "range_update"]),
            parent_run_id if batch_no <= 2 else self.choice([None, "Zeta"]),
            self.choice([0, 500]),
            None,
            None,
            self.choice([None, 0, 500]),
            self.choice([None, 0, 37, 500, 500]),
            self.choices(
                ["committed", "failed", "cancelled", "Committed"], [20, 1, 1, 1]
            )[0],
            started_at,
            self._rarely_null(
                started_at + self.choice([-1, 0, 1, 2, 3, 1009, 5 * SECOND])
            ),
        )

    def _snapshot(self, snapshot_id: int) -> tuple[int, int, int]:
        """Return a snapshot's ID, server and timestamp; the last two are sometimes inconsistent."""
        mismatch = self.random() < 0.05
        return (
            snapshot_id,
            1 + (snapshot_id % 3 == 0) + mismatch,
            CUTOFF + (snapshot_id + mismatch) * 5 * SECOND,
        )

    def _some_id(self) -> int | None:
        hot_key = self.choice([self.ids[0], 4444, None])
        return self.choice([hot_key, self.choice(self.ids), self.randint(3900, 4100)])

    def _rarely_null(self, value: int) -> int | None:
        return None if self.random() < 0.08 else value

    def _copies(self, row: tuple) -> list[tuple]:
        return [row] * self.choice([1, 1, 1, 2, 3])
