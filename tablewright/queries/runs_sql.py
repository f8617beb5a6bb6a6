"""DuckDB SQL that computes the expected results of the ``runs`` queries."""

BATCHES = """batches AS (
    SELECT DISTINCT *, outcome = 'committed' AS committed,
           CASE WHEN committed AND finished_at > started_at
                THEN epoch_us(finished_at) - epoch_us(started_at) END AS duration_us
    FROM run_log)"""

_RUNS = """runs AS (
    SELECT run_id, arg_min(server_id, batch_no) AS server_id,
           arg_min(table_name, batch_no) AS table_name, min(started_at) AS began,
           greatest(max(started_at), max(finished_at)) AS ended
    FROM run_log GROUP BY run_id)"""

RUN_SUMMARY = f"""
WITH {BATCHES}
SELECT run_id, arg_min(server_id, batch_no) AS server_id,
       arg_min(table_name, batch_no) AS table_name, arg_min(operation, batch_no) AS operation,
       arg_min(batch_size, batch_no) AS batch_size, arg_max(outcome, batch_no) AS last_outcome,
       count(*) AS batches, count(*) FILTER (committed) AS committed_batches,
       coalesce(sum(changed_rows) FILTER (committed), 0)::BIGINT AS rows_changed,
       min(started_at) AS started_at, max(finished_at) AS finished_at
FROM batches GROUP BY run_id
"""

FLAG_BATCHES = f"""
WITH {BATCHES},
earlier AS (
    SELECT b.run_id, b.batch_no, e.duration_us
    FROM batches b JOIN batches e ON b.run_id = e.run_id AND e.batch_no < b.batch_no
    WHERE e.duration_us IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY b.run_id, b.batch_no ORDER BY e.batch_no DESC) <= 10),
baselines AS (
    SELECT run_id, batch_no, avg(duration_us) AS baseline_us
    FROM earlier GROUP BY run_id, batch_no HAVING count(*) >= 3)
SELECT run_id, batch_no, duration_us, baseline_us, (duration_us > 2 * baseline_us) IS TRUE AS slow,
       (committed AND changed_rows <> expected_rows) IS TRUE AS unexpected_rows
FROM batches LEFT JOIN baselines USING (run_id, batch_no)
"""

RESUME_CHAINS = f"""
WITH RECURSIVE {BATCHES},
runs AS (
    SELECT run_id, first(resumes_run_id ORDER BY batch_no) AS parent,
           coalesce(sum(changed_rows) FILTER (committed), 0)::BIGINT AS own_rows
    FROM batches GROUP BY run_id),
chains AS (
    SELECT run_id, run_id AS root_run_id, 1::BIGINT AS attempt_no, own_rows AS rows_so_far
    FROM runs WHERE parent IS NULL OR parent NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, root_run_id, attempt_no + 1, rows_so_far + own_rows
    FROM runs JOIN chains ON parent = chains.run_id)
SELECT run_id, root_run_id, attempt_no, rows_so_far FROM runs LEFT JOIN chains USING (run_id)
"""

OVERLAPPING_RUNS = f"""
WITH {_RUNS}
SELECT a.run_id AS first_run_id, b.run_id AS second_run_id, server_id, table_name,
       epoch_us(least(a.ended, b.ended)) - epoch_us(b.began) AS overlap_us
FROM runs a JOIN runs b USING (server_id, table_name)
WHERE (a.began, a.run_id) < (b.began, b.run_id) AND overlap_us > 0
"""

RUN_LOCK_IMPACT = f"""
WITH {_RUNS},
s AS (SELECT DISTINCT *, datname = 'ledger' AND wait_event_type = 'Lock' AS waiting
      FROM session_snapshots)
SELECT run_id, count(DISTINCT snapshot_id) AS snapshots, count(*) FILTER (waiting) AS lock_waits,
       count(DISTINCT pid) FILTER (waiting) AS waiting_pids,
       min(snapshot_ts) FILTER (waiting) AS first_wait_at,
       max(epoch_us(snapshot_ts) - epoch_us(query_start)) FILTER (waiting) AS longest_wait_us
FROM runs LEFT JOIN s ON runs.server_id = s.server_id AND snapshot_ts BETWEEN began AND ended
GROUP BY run_id
"""

RUN_DEAD_ROWS = f"""
WITH {_RUNS}
SELECT run_id,
       arg_max(n_dead_tup, (snapshot_ts, snapshot_id)) FILTER (snapshot_ts <= began) AS dead_before,
       arg_max(n_live_tup, (snapshot_ts, snapshot_id)) FILTER (snapshot_ts <= began) AS live_before,
       arg_min(n_dead_tup, (snapshot_ts, snapshot_id)) FILTER (snapshot_ts > ended) AS dead_after,
       arg_min(n_live_tup, (snapshot_ts, snapshot_id)) FILTER (snapshot_ts > ended) AS live_after,
       least(min(last_vacuum) FILTER (last_vacuum > ended),
             min(last_autovacuum) FILTER (last_autovacuum > ended)) AS vacuumed_at
FROM runs LEFT JOIN table_stat_snapshots t
  ON runs.server_id = t.server_id AND table_name = schemaname || '.' || relname
GROUP BY run_id
"""

EXECUTION_SUMMARY = f"""
WITH signals AS (
    SELECT run_id, count(*) FILTER (slow) AS slow_batches,
           count(*) FILTER (unexpected_rows) AS unexpected_batches,
           min(batch_no) FILTER (slow OR unexpected_rows) AS first_flagged_batch
    FROM ({FLAG_BATCHES}) GROUP BY run_id)
SELECT s.*, signals.* EXCLUDE (run_id), lock_waits, longest_wait_us,
       dead_before, dead_after, vacuumed_at,
       CASE WHEN last_outcome <> 'committed' AND NOT EXISTS (
                FROM run_log l WHERE l.resumes_run_id = s.run_id AND l.run_id <> s.run_id)
            THEN 'resume'
            WHEN dead_after > dead_before AND vacuumed_at IS NULL THEN 'vacuum'
            ELSE 'none' END AS follow_up
FROM ({RUN_SUMMARY}) s JOIN signals USING (run_id)
JOIN ({RUN_LOCK_IMPACT}) USING (run_id) JOIN ({RUN_DEAD_ROWS}) USING (run_id)
"""

BATCH_COST_MODEL = f"""
WITH {BATCHES},
fits AS (
    SELECT server_id, table_name, operation, count(*) AS n, count(DISTINCT changed_rows) AS sizes,
           regr_intercept(duration_us / 1000, changed_rows) AS intercept,
           regr_slope(duration_us / 1000, changed_rows) AS slope
    FROM batches WHERE duration_us IS NOT NULL AND changed_rows IS NOT NULL GROUP BY ALL)
SELECT server_id, table_name, operation, n AS batches,
       if(sizes > 1, intercept, NULL) AS overhead_ms, if(sizes > 1, slope, NULL) AS ms_per_row,
       if(ms_per_row > 0, (1000 - overhead_ms) / ms_per_row, NULL) AS rows_for_one_second
FROM fits
"""
