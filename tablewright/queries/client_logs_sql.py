"""DuckDB reference queries that produce the expected results for ``client_logs``."""

_LINES = r"""lines AS (
    SELECT DISTINCT log_id, line_no, regexp_replace(line, '\r$', '') AS text,
           regexp_extract(text, '(?s)^Time: (\d{1,9})[.,](\d{3}) ms( .*)?$', ['ms', 'us']) AS t,
           try_cast(t['ms'] AS BIGINT) * 1000 + try_cast(t['us'] AS BIGINT) AS timing_us,
           regexp_replace(text, '\d{1,18}', '0', 'g') AS shape
    FROM run_log_lines)"""

PARSE_SCRIPT_LOGS = rf"""
WITH {_LINES},
labels AS (
    SELECT log_id, line_no, if(text LIKE 'batch%', 'update', 'delete') AS operation,
           regexp_extract_all(text, '\d+') AS n,
           lead(line_no) OVER (PARTITION BY log_id ORDER BY line_no) AS next_label
    FROM lines WHERE shape IN ('batch 0: id 0..0', 'delete batch 0: limit 0'))
SELECT b.log_id, b.line_no, operation, n[1]::BIGINT AS batch_no,
       if(operation = 'update', n[2]::BIGINT, NULL) AS from_id, n[3]::BIGINT AS to_id,
       (arg_min(text[8:], l.line_no) FILTER (shape IN ('UPDATE 0', 'DELETE 0')))::BIGINT
           AS changed_rows,
       bool_or(text = 'COMMIT') AS committed, coalesce(sum(timing_us), 0)::BIGINT AS elapsed_us
FROM labels b JOIN lines l
  ON b.log_id = l.log_id AND l.line_no >= b.line_no AND (l.line_no < next_label) IS NOT FALSE
GROUP BY b.log_id, b.line_no, operation, n
"""

SCRIPT_RESUME_POINTS = f"""
SELECT log_id, last(batch_no ORDER BY line_no) AS last_started_batch,
       last(batch_no ORDER BY line_no) FILTER (committed) AS last_committed_batch,
       last(to_id ORDER BY line_no) FILTER (committed) AS last_committed_id,
       coalesce(sum(changed_rows) FILTER (committed), 0)::BIGINT AS committed_rows,
       NOT last(committed ORDER BY line_no) AS stopped_in_batch
FROM ({PARSE_SCRIPT_LOGS}) GROUP BY log_id
"""

PARSE_PROCEDURE_NOTICES = rf"""
WITH {_LINES},
forms(operation, ending) AS (VALUES
    ('range_update', 'id 0..0, updated 0, total 0'),
    ('queue_update', 'grabbed 0, updated 0, total grabbed 0, total updated 0'),
    ('delete', 'deleted 0, total 0')),
notices AS (
    SELECT log_id, line_no, operation,
           regexp_extract_all(string_split(text, 'NOTICE:')[-1], '\d+')::BIGINT[] AS n
    FROM lines JOIN forms ON ends_with(shape, 'NOTICE:  Batch 0, ' || ending))
SELECT log_id, line_no, operation, n[1] AS batch_no,
       if(operation = 'range_update', n[2], NULL) AS from_id,
       if(operation = 'range_update', n[3], NULL) AS to_id,
       if(operation = 'queue_update', n[2], NULL) AS grabbed,
       if(operation = 'queue_update', n[3], n[-2]) AS changed_rows, n[-1] AS logged_total,
       n[-1] = changed_rows + lag(n[-1], 1, 0) OVER (PARTITION BY log_id ORDER BY line_no)
           AS total_ok
FROM notices
"""

LOG_OUTCOMES = rf"""
WITH {_LINES},
timed AS (
    SELECT *, try_strptime(split_part(text, '=', 2), '%Y-%m-%dT%H:%M:%SZ') AS parsed,
           strftime(parsed, '=%Y-%m-%dT%H:%M:%SZ') AS written
    FROM lines)
SELECT log_id,
       arg_min(text[10:], line_no) FILTER (starts_with(text, 'sql_file=')) AS sql_file,
       timezone('UTC', arg_min(parsed, line_no) FILTER (text = 'started_at' || written))
           AS started_at,
       timezone('UTC', arg_min(parsed, line_no) FILTER (text = 'finished_at' || written))
           AS finished_at,
       arg_min(regexp_extract(text, '(?s)ERROR:  (.*)', 1), line_no)
           FILTER (contains(text, 'ERROR:  ')) AS error_text,
       CASE WHEN error_text IS NOT NULL THEN 'failed' WHEN finished_at IS NOT NULL THEN 'finished'
            ELSE 'interrupted' END AS outcome,
       max(line_no) - count(DISTINCT line_no) AS lost_lines
FROM timed GROUP BY log_id
"""

STATEMENT_TIME_BREAKDOWN = rf"""
WITH {_LINES},
kinds AS (
    SELECT *, CASE WHEN text IN ('BEGIN', 'SET', 'COMMIT') THEN lower(text)
                   WHEN regexp_full_match(text, '(UPDATE|DELETE) \d+') THEN lower(text[:6])
                   WHEN regexp_full_match(text, ' *pg_sleep *') THEN 'pause'
                   WHEN timing_us IS NOT NULL THEN 'unknown' END AS kind
    FROM lines),
attributed AS (
    SELECT *, lag(kind, 1, 'unknown') OVER (PARTITION BY log_id ORDER BY line_no) AS statement
    FROM kinds WHERE kind IS NOT NULL)
SELECT log_id, statement, count(*) AS timings, sum(timing_us)::BIGINT AS total_us,
       max(timing_us) AS max_us
FROM attributed WHERE timing_us IS NOT NULL GROUP BY ALL
"""
