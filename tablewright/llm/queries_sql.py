"""DuckDB reference SQL for the expected results of ``queries`` on small tables with unique ids."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(table: str, length: str) -> str:
    """Build a subquery of all ``length``-grams of ``words`` (``run``) and positions (``place``)."""
    return f"""(
        SELECT * EXCLUDE (words), unnest(list_transform(
            range(1, len(words) - {length} + 2),
            lambda i: {{'place': i, 'run': array_to_string(words[i : i + {length} - 1], ' ')}}),
            recursive := true)
        FROM {table} WHERE len(words) > 0)"""


ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *, if(payload_bytes < 100, NULL,
                 nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)) AS refers_to
    FROM payloads)
SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

REPEATED_BYTE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, encode({_TEXT}) AS bytes, strlen({_TEXT}) AS n_bytes FROM documents),
places AS (
    SELECT doc_id, place, hex(bytes[place : place]) AS byte,
           if(place + 199 <= n_bytes, hash(bytes[place : place + 199]), NULL) AS string
    FROM (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM texts)),
judged AS (SELECT *, count(string) OVER (PARTITION BY string) > 1 AS repeated FROM places),
covered AS (
    SELECT *, place - max(if(repeated, place, -200)) OVER w < 200 AS removed
    FROM judged WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER w AS begins
    FROM covered WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (begins) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id) GROUP BY doc_id, n_bytes
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_TEXT}, {_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
later AS (FROM {_word_windows_sql("texts", "50")} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM later),
kept AS (
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place))
SELECT doc_id, len(words) AS n_words, len(words) - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id) GROUP BY doc_id, len(words)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALNUM_WORD_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWER_TEXT}, {_ALNUM_WORD_PATTERN}) AS words,
           least(len(words), 10) AS width
    FROM benchmark),
hits AS (
    SELECT doc_id, item, unnest(range(d.place, d.place + d.width)) AS word
    FROM {_word_windows_sql("texts, (SELECT DISTINCT width FROM items WHERE width > 0)", "width")} d
    JOIN {_word_windows_sql("items", "width")} USING (run))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(words)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run FROM {_word_windows_sql("texts", "least(len(words), 5)")}),
sizes AS (
    SELECT doc_id, count(run) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT other, root FROM reached JOIN links USING (doc_id))
SELECT doc_id, n_shingles, min(root) AS component_id, doc_id = min(root) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
