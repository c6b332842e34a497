"""SQL statements (DuckDB dialect) that state what several jobs return.

They read the five landing tables registered as views under their own names
and compute each result row by row with window functions, independently of
the Spark plans, which pre-aggregate and join differently. Tests run both and
compare. Each statement is the shared ``LANDED_RECORDS`` chain followed by
the final ``SELECT`` of one job.
"""

from __future__ import annotations

# Objects matched to feeds, headers split once per file, data lines split and
# bound with the plain-split dialect, payloads and keys.
LANDED_RECORDS = r"""
WITH feeds AS (
  SELECT feed_name, delimiter, CAST(dedup_interval_seconds AS BIGINT) AS gap_seconds,
         output_table, dead_letter_table,
         '^' || replace(replace(replace(replace(
             regexp_replace(input_glob, '([.^$+(){}\[\]|\\])', '\\\1', 'g'),
             '**', chr(1)), '*', '[^/]*'), '?', '[^/]'), chr(1), '.*') || '$' AS glob_re
  FROM feed_options
),
objects AS (
  SELECT o.*, f.feed_name, f.delimiter, f.gap_seconds, f.output_table, f.dead_letter_table,
         regexp_extract(o.object_path, '[^/]*$') AS source
  FROM landed_files o JOIN feeds f
    ON regexp_full_match('gs://' || o.bucket || '/' || o.object_path, f.glob_re)
),
heads AS (
  SELECT file_id, try(decode(raw)) AS htext FROM file_lines WHERE line_no = 1
),
head_parts AS (
  SELECT o.*, h.htext, regexp_split_to_array(h.htext, o.delimiter) AS hp
  FROM objects o LEFT JOIN heads h USING (file_id)
),
files AS (
  SELECT *,
    CASE WHEN htext IS NULL THEN NULL WHEN htext = '' THEN [''] ELSE
      hp[1:coalesce(list_max(list_transform(range(1, len(hp) + 1), lambda i: CASE WHEN hp[i] <> '' THEN i ELSE 0 END)), 0)]
    END AS header
  FROM head_parts
),
line_parts AS (
  SELECT l.line_no, l.raw, try(decode(l.raw)) AS ltext, f.*
  FROM file_lines l JOIN files f ON l.file_id = f.file_id
  WHERE l.line_no > 1
),
scanned AS (
  SELECT *,
    CASE WHEN header IS NULL OR ltext IS NULL THEN NULL
         WHEN ltext = '' THEN ['']
         ELSE list_slice(regexp_split_to_array(ltext, delimiter), 1,
              coalesce(list_max(list_transform(range(1, len(regexp_split_to_array(ltext, delimiter)) + 1),
                 lambda i: CASE WHEN regexp_split_to_array(ltext, delimiter)[i] <> '' THEN i ELSE 0 END)), 0))
    END AS fields,
    CASE WHEN header IS NULL OR ltext IS NULL THEN 'invalid_utf8' END AS scan_failure
  FROM line_parts
),
bound AS (
  SELECT *, coalesce(scan_failure, CASE WHEN len(fields) < len(header) THEN 'short_row' END) AS failure_reason
  FROM scanned
),
recorded AS (
  SELECT *,
    CASE WHEN failure_reason IS NULL THEN
      list_transform(list_filter(header, lambda x, i: list_position(header, x) = i),
        lambda n: {'k': n, 'v': fields[len(header) - list_position(list_reverse(header), n) + 1]})
    END AS record
  FROM bound
),
keyed AS (
  SELECT *, to_json(map_from_entries(record))::VARCHAR AS payload,
         md5(to_json(map_from_entries(record))::VARCHAR) AS dedup_key
  FROM recorded
)
"""

HEADER_SCAN_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, feed_name, CASE WHEN scan_failure IS NULL THEN header END AS header, fields,
       scan_failure AS failure_reason
FROM scanned
"""

MALFORMED_ROWS_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, object_path, failure_reason, raw FROM bound WHERE failure_reason IS NOT NULL
"""

TO_PAYLOAD_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, payload FROM keyed WHERE record IS NOT NULL
"""

FINGERPRINT_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, dedup_key FROM keyed WHERE record IS NOT NULL
"""

PROVENANCE_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, source FROM scanned
"""

# Copies in arrival order; a copy survives when the previous copy of its key
# is at least one gap earlier (or there is none).
SESSION_SURVIVORS = """,
copies AS (
  SELECT *, discovered_at AS t FROM keyed WHERE record IS NOT NULL AND discovered_at IS NOT NULL
),
ordered AS (
  SELECT *, lag(t) OVER (PARTITION BY feed_name, dedup_key ORDER BY t, object_path, generation, line_no) AS prev_t
  FROM copies
),
survivors AS (
  SELECT * FROM ordered WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000
)
"""

SESSION_DEDUP_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """
SELECT file_id, line_no, feed_name, dedup_key, t AS discovered_at FROM survivors
"""

SESSION_WINDOWS_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """,
numbered AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY feed_name, dedup_key ORDER BY t, object_path, generation, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT feed_name, dedup_key, min(t) AS session_start,
       make_timestamp(epoch_us(max(t)) + max(gap_seconds) * 1000000) AS session_end, count(*) AS copies
FROM numbered GROUP BY feed_name, dedup_key, session_no
"""

ADMISSION = """,
candidates AS (
  SELECT *, CASE WHEN contains(source, '.') THEN regexp_extract(source, '^(.*)\\.[^.]*$', 1) ELSE source END AS stem
  FROM objects WHERE discovered_at IS NOT NULL AND NOT ends_with(object_path, '/')
),
decided AS (
  SELECT c.*,
    CASE WHEN c.stem || '.lock' IN (SELECT lock_name FROM lock_objects) THEN 'locked'
         WHEN row_number() OVER (PARTITION BY c.stem ORDER BY c.discovered_at, c.object_path, c.generation) = 1 THEN 'admitted'
         ELSE 'stem_taken' END AS decision
  FROM candidates c
)
"""

FILE_ADMISSION_SQL = LANDED_RECORDS + ADMISSION + """
SELECT file_id, object_path, stem, decision FROM decided
"""

# Partner drops: overlapping feeds, stems competing per lock file.
FILE_ADMISSION_ACROSS_FEEDS_SQL = r"""
WITH feeds AS (
  SELECT feed_name, mutex_directory,
         '^' || replace(replace(replace(replace(
             regexp_replace(input_glob, '([.^$+(){}\[\]|\\])', '\\\1', 'g'),
             '**', chr(1)), '*', '[^/]*'), '?', '[^/]'), chr(1), '.*') || '$' AS glob_re
  FROM partner_feeds
),
judged AS (
  SELECT f.feed_name, o.*, regexp_extract(o.object_path, '[^/]*$') AS name,
         f.mutex_directory || '/' || CASE WHEN name LIKE '%.%' THEN regexp_replace(name, '\.[^.]*$', '') ELSE name END || '.lock' AS lock_path
  FROM partner_files o JOIN feeds f ON regexp_full_match('gs://' || o.bucket || '/' || o.object_path, f.glob_re)
  WHERE o.discovered_at IS NOT NULL AND NOT ends_with(o.object_path, '/')
),
ranked AS (
  SELECT *, lock_path IN (SELECT lock_path FROM partner_locks) AS locked, row_number() OVER arrivals AS place,
         first_value(feed_name) OVER arrivals AS first_feed, first_value(file_id) OVER arrivals AS first_file
  FROM judged
  WINDOW arrivals AS (PARTITION BY lock_path ORDER BY discovered_at, object_path, generation, file_id, feed_name)
)
SELECT feed_name, file_id, lock_path,
       CASE WHEN locked THEN 'locked' WHEN place = 1 THEN 'admitted' ELSE 'stem_taken' END AS decision,
       CASE WHEN NOT locked THEN first_feed END AS winner_feed, CASE WHEN NOT locked THEN first_file END AS winner_file_id
FROM ranked
"""

# Validation of stamped survivors against the descriptors.
CHECKED = """,
target AS (
  SELECT table_name, list(struct_pack(ordinal := ordinal, name := column_name, lname := lower(column_name),
           typ := upper(column_type), req := coalesce(upper(column_mode) = 'REQUIRED', false)) ORDER BY ordinal) AS cols
  FROM (SELECT DISTINCT ON (table_name, ordinal) * FROM target_columns) GROUP BY table_name
),
stamped AS (
  SELECT s.*,
    CASE WHEN list_contains(list_transform(record, lambda p: p.k), 'source')
         THEN list_transform(record, lambda p: CASE WHEN p.k = 'source' THEN {'k': 'source', 'v': source} ELSE p END)
         ELSE list_append(record, {'k': 'source', 'v': source}) END AS srow
  FROM {survivor_table} s
),
joined AS (
  SELECT s.*, coalesce(t.cols, []) AS cols FROM stamped s LEFT JOIN target t ON s.output_table = t.table_name
),
checked AS (
  SELECT *, coalesce(
    'duplicate_column:' || list_filter(cols, lambda c: len(list_filter(srow, lambda p: lower(p.k) = c.lname)) >= 2)[1].name,
    'unknown_column:' || list_filter(srow, lambda p: NOT list_contains(list_transform(cols, lambda c: c.lname), lower(p.k)))[1].k,
    'missing_required:' || list_filter(cols, lambda c: c.req AND NOT list_contains(list_transform(srow, lambda p: lower(p.k)), c.lname))[1].name,
    'bad_value:' || list_filter(cols, lambda c: len(list_filter(srow, lambda p: lower(p.k) = c.lname AND NOT (
        CASE WHEN c.typ = 'STRING' THEN true
             WHEN c.typ IN ('INT64', 'INTEGER') THEN regexp_full_match(p.v, '[+-]?[0-9]+') AND TRY_CAST(p.v AS BIGINT) IS NOT NULL
             WHEN c.typ IN ('FLOAT64', 'FLOAT', 'NUMERIC') THEN regexp_full_match(p.v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
             WHEN c.typ IN ('BOOL', 'BOOLEAN') THEN lower(p.v) IN ('true', 'false')
             WHEN c.typ = 'DATE' THEN regexp_full_match(p.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p.v AS DATE) IS NOT NULL
             WHEN c.typ = 'TIMESTAMP' THEN regexp_full_match(p.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                  AND TRY_CAST(p.v AS TIMESTAMPTZ) IS NOT NULL
             ELSE false END))) > 0)[1].name
  ) AS reason
  FROM joined
)
"""

REJECT_SPLIT_SQL = LANDED_RECORDS + SESSION_SURVIVORS + CHECKED.replace("{survivor_table}", "survivors") + """
SELECT file_id, line_no, output_table AS table_name, reason AS failure_reason FROM checked
"""

# The full batch ingest: survivors among admitted objects only, plus every
# malformed line of an admitted object.
INGEST_BATCH_SQL = LANDED_RECORDS + ADMISSION + """,
admitted_keyed AS (
  SELECT k.* FROM keyed k WHERE k.file_id IN (SELECT file_id FROM decided WHERE decision = 'admitted')
),
copies AS (
  SELECT *, discovered_at AS t FROM admitted_keyed WHERE record IS NOT NULL
),
ordered AS (
  SELECT *, lag(t) OVER (PARTITION BY feed_name, dedup_key ORDER BY t, object_path, generation, line_no) AS prev_t
  FROM copies
),
survivors AS (
  SELECT * FROM ordered WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000
)
""" + CHECKED.replace("{survivor_table}", "survivors") + """
SELECT file_id, line_no, CASE WHEN reason IS NULL THEN output_table ELSE dead_letter_table END AS table_name,
       reason AS failure_reason
FROM checked
UNION ALL
SELECT file_id, line_no, dead_letter_table AS table_name, failure_reason
FROM admitted_keyed WHERE failure_reason IS NOT NULL
"""

RECORD_LOCKS_SQL = LANDED_RECORDS + ADMISSION + """
SELECT stem || '.lock' AS lock_name, file_id FROM decided WHERE decision = 'admitted'
"""

SQL_BY_JOB = {
    "header_scan": HEADER_SCAN_SQL,
    "malformed_rows": MALFORMED_ROWS_SQL,
    "to_payload": TO_PAYLOAD_SQL,
    "fingerprint": FINGERPRINT_SQL,
    "provenance": PROVENANCE_SQL,
    "session_dedup": SESSION_DEDUP_SQL,
    "session_windows": SESSION_WINDOWS_SQL,
    "file_admission": FILE_ADMISSION_SQL,
    "file_admission_across_feeds": FILE_ADMISSION_ACROSS_FEEDS_SQL,
    "record_locks": RECORD_LOCKS_SQL,
    "reject_split": REJECT_SPLIT_SQL,
    "ingest_batch": INGEST_BATCH_SQL,
}

# -- further jobs --------------------------------------------------------------

BIND_HEADER_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, record, failure_reason FROM recorded WHERE scan_failure IS NULL
"""

STAMP_SOURCE_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, to_json(map_from_entries(
    CASE WHEN list_contains(list_transform(record, lambda p: p.k), 'source')
         THEN list_transform(record, lambda p: CASE WHEN p.k = 'source' THEN {'k': 'source', 'v': source} ELSE p END)
         ELSE list_append(record, {'k': 'source', 'v': source}) END))::VARCHAR AS row
FROM keyed WHERE record IS NOT NULL
"""

FROM_PAYLOAD_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, unnest(range(1, len(record) + 1))::INTEGER AS position,
       unnest(list_transform(record, lambda p: p.k)) AS name, unnest(list_transform(record, lambda p: p.v)) AS value,
       NULL::VARCHAR AS failure_reason
FROM keyed WHERE record IS NOT NULL
"""

FINGERPRINT_EXCLUDING_COLUMNS_SQL = LANDED_RECORDS + """
SELECT file_id, line_no,
       md5(to_json(map_from_entries(list_filter(record, lambda p: p.k NOT IN ('notes', 'source', 'status'))))::VARCHAR) AS dedup_key
FROM keyed WHERE record IS NOT NULL
"""

SOURCE_OVERRIDES_SQL = LANDED_RECORDS + """
SELECT file_id, line_no, list_filter(record, lambda p: p.k = 'source')[1].v AS original, source AS stamped
FROM keyed WHERE record IS NOT NULL AND list_contains(list_transform(record, lambda p: p.k), 'source')
"""

REPEATED_RECORDS_TOP_SQL = LANDED_RECORDS + """
SELECT feed_name, rank::INTEGER, dedup_key, copies, files FROM (
  SELECT feed_name, dedup_key, count(*) AS copies, count(DISTINCT file_id) AS files,
         row_number() OVER (PARTITION BY feed_name ORDER BY count(*) DESC, dedup_key) AS rank
  FROM keyed WHERE record IS NOT NULL GROUP BY feed_name, dedup_key
) WHERE rank <= 20
"""

RECORD_FIRST_SEEN_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """
SELECT feed_name, dedup_key,
       arg_min(file_id, (t, object_path, generation, line_no)) AS first_file_id,
       arg_min(line_no, (t, object_path, generation, line_no)) AS first_line_no,
       min(t) AS first_seen, count(*) AS copies, count(DISTINCT file_id) AS files
FROM copies GROUP BY feed_name, dedup_key
"""

FILE_DIALECT_PROFILE_SQL = """
SELECT file_id, list_sort(list_distinct(list(line_end))) AS line_ends,
       coalesce(bool_or(line_no = 1 AND starts_with(hex(raw), 'EFBBBF')), false) AS has_bom,
       arg_max_null(line_end, line_no) IS NOT NULL AS final_newline,
       count(*) FILTER (WHERE octet_length(raw) = 0) AS blank_lines,
       count(*) FILTER (WHERE try(decode(raw)) IS NULL) AS invalid_utf8_lines,
       max(octet_length(raw)) AS max_line_bytes
FROM file_lines WHERE file_id IN (SELECT file_id FROM landed_files) GROUP BY file_id
"""

FIELD_COUNT_PROFILE_SQL = LANDED_RECORDS + """
SELECT file_id, max(len(header))::INTEGER AS header_width,
       count(*) FILTER (WHERE len(fields) < len(header)) AS short_lines,
       count(*) FILTER (WHERE len(fields) = len(header)) AS exact_lines,
       count(*) FILTER (WHERE len(fields) > len(header)) AS long_lines
FROM scanned WHERE scan_failure IS NULL GROUP BY file_id
"""

UNORDERED_FINGERPRINT_DUPLICATES_SQL = LANDED_RECORDS + """,
loose AS (
  SELECT feed_name, dedup_key, md5(to_json(map_from_entries(list_transform(
           list_sort(list_distinct(list_transform(record, lambda p: lower(p.k)))),
           lambda n: {'k': n, 'v': list_filter(record, lambda p: lower(p.k) = n)[-1].v})))::VARCHAR) AS loose_key
  FROM keyed WHERE record IS NOT NULL
)
SELECT feed_name, loose_key, count(DISTINCT dedup_key) AS dedup_keys, count(*) AS copies
FROM loose GROUP BY feed_name, loose_key HAVING count(DISTINCT dedup_key) >= 2
"""

LATE_FILES_SQL = LANDED_RECORDS + """,
flagged AS (
  SELECT file_id,
         coalesce(epoch_us(discovered_at) - epoch_us(created_at) > 600000000, false) AS delayed,
         coalesce(epoch_us(created_at) - epoch_us(modified_at) > 86400000000, false) AS old_export,
         list_contains(string_split(object_path, '/')[1:-2], 'backfill') AS backfill,
         floor((epoch_us(discovered_at) - epoch_us(created_at)) / 1000000)::BIGINT AS delay_seconds
  FROM objects
)
SELECT * FROM flagged WHERE delayed OR old_export OR backfill
"""

HEADER_VERSIONS_SQL = LANDED_RECORDS + """
SELECT o.feed_name, h.htext AS header, count(*) AS files,
       sum((SELECT count(*) FROM file_lines l WHERE l.file_id = o.file_id) - 1) AS data_lines,
       min(o.created_at) AS first_created, max(o.created_at) AS last_created
FROM objects o JOIN heads h USING (file_id) WHERE h.htext IS NOT NULL GROUP BY o.feed_name, h.htext
"""

INGESTION_LAG_SQL = LANDED_RECORDS + """
SELECT feed_name, count(*) AS objects, count(*) FILTER (WHERE discovered_at IS NULL) AS undiscovered,
       min((epoch_us(discovered_at) - epoch_us(created_at)) / 1e6) AS min_delay,
       avg((epoch_us(discovered_at) - epoch_us(created_at)) / 1e6) AS avg_delay,
       max((epoch_us(discovered_at) - epoch_us(created_at)) / 1e6) AS max_delay,
       count(*) FILTER (WHERE (epoch_us(discovered_at) - epoch_us(created_at)) / 1e6 > 3600) AS over_hour
FROM objects GROUP BY feed_name
"""

BACKLOG_FILES_SQL = LANDED_RECORDS + """
SELECT file_id, object_path, created_at, CASE WHEN discovered_at IS NULL THEN 'undiscovered' ELSE 'pending' END AS status
FROM objects
WHERE NOT ends_with(object_path, '/')
  AND (CASE WHEN contains(source, '.') THEN regexp_extract(source, '^(.*)\\.[^.]*$', 1) ELSE source END) || '.lock'
      NOT IN (SELECT lock_name FROM lock_objects)
"""

ORPHAN_LOCKS_SQL = """
SELECT lock_name, created_at, temporary_hold FROM lock_objects
WHERE regexp_replace(lock_name, '\\.lock$', '') NOT IN (
  SELECT CASE WHEN contains(n, '.') THEN regexp_extract(n, '^(.*)\\.[^.]*$', 1) ELSE n END
  FROM (SELECT regexp_extract(object_path, '[^/]*$') AS n FROM landed_files WHERE NOT ends_with(object_path, '/'))
)
"""

STEM_COLLISIONS_SQL = LANDED_RECORDS + ADMISSION + """
SELECT stem, count(*) AS objects, list_sort(list_distinct(list(object_path))) AS paths,
       max(CASE WHEN decision = 'admitted' THEN file_id END) AS loaded_file_id
FROM decided GROUP BY stem HAVING count(*) >= 2
"""

REWRITTEN_OBJECTS_SQL = LANDED_RECORDS + ADMISSION + """
SELECT object_path, count(*) AS versions, min(generation) AS first_generation, max(generation) AS last_generation,
       (SELECT max(d.generation) FROM decided d WHERE d.object_path = f.object_path AND d.decision = 'admitted') AS loaded_generation
FROM landed_files f GROUP BY object_path HAVING count(*) >= 2
"""

EMPTY_OBJECTS_SQL = LANDED_RECORDS + """
SELECT file_id, object_path,
       CASE WHEN ends_with(object_path, '/') THEN 'folder'
            WHEN (SELECT count(*) FROM file_lines l WHERE l.file_id = o.file_id) = 0 THEN 'empty'
            ELSE 'header_only' END AS kind
FROM objects o WHERE (SELECT count(*) FROM file_lines l WHERE l.file_id = o.file_id) <= 1
"""

POLL_BATCHES_SQL = LANDED_RECORDS + """
SELECT discovered_at AS poll, count(*) AS objects, count(DISTINCT feed_name) AS feeds,
       sum((SELECT count(*) FROM file_lines l WHERE l.file_id = o.file_id)) AS lines, sum(size_bytes) AS bytes
FROM objects o WHERE discovered_at IS NOT NULL GROUP BY discovered_at
"""

LARGEST_FILES_SQL = """
SELECT rank::INTEGER, file_id, object_path, lines FROM (
  SELECT l.file_id, f.object_path, count(*) AS lines, row_number() OVER (ORDER BY count(*) DESC, l.file_id) AS rank
  FROM file_lines l JOIN landed_files f USING (file_id) GROUP BY l.file_id, f.object_path
) WHERE rank <= 10
"""

SESSION_STATS_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """,
numbered AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY feed_name, dedup_key ORDER BY t, object_path, generation, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
),
per_session AS (
  SELECT feed_name, dedup_key, session_no, count(*) AS copies,
         floor((epoch_us(max(t)) - epoch_us(min(t))) / 1000000)::BIGINT AS span
  FROM numbered GROUP BY ALL
)
SELECT feed_name, count(DISTINCT dedup_key) AS keys, count(*) AS sessions,
       count(*) FILTER (WHERE copies > 1) AS multi_copy_sessions, max(copies) AS max_copies, max(span) AS max_span_seconds
FROM per_session GROUP BY feed_name
"""

DEDUP_GAP_SWEEP_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """
SELECT feed_name, g AS gap_seconds, count(*) AS copies,
       count(*) FILTER (WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= g * 1000000) AS survivors,
       count(*) - count(*) FILTER (WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= g * 1000000) AS suppressed
FROM ordered, (SELECT unnest([10, 3600, 86400])::BIGINT AS g) GROUP BY feed_name, g
"""

DUPLICATE_RATE_BY_FEED_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """
SELECT feed_name, CAST(t AS DATE) AS day, count(*) AS copies, count(DISTINCT dedup_key) AS distinct_keys,
       count(*) FILTER (WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000) AS survivors,
       count(*) - count(*) FILTER (WHERE prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000) AS suppressed
FROM ordered GROUP BY feed_name, CAST(t AS DATE)
"""

# Refused survivors in dead-letter form. Malformed lines are left out: DuckDB
# replaces invalid bytes with '?', not U+FFFD; tests check that part against
# Python's decoder instead.
REFUSED_DEAD_LETTERS_SQL = LANDED_RECORDS + SESSION_SURVIVORS + CHECKED.replace("{survivor_table}", "survivors") + """
SELECT file_id, line_no, dead_letter_table AS table_name, to_json(map_from_entries(srow))::VARCHAR AS table_row, reason AS failure_reason
FROM checked WHERE reason IS NOT NULL
"""

SQL_BY_JOB.update({
    "bind_header": BIND_HEADER_SQL,
    "stamp_source": STAMP_SOURCE_SQL,
    "from_payload": FROM_PAYLOAD_SQL,
    "fingerprint_excluding_columns": FINGERPRINT_EXCLUDING_COLUMNS_SQL,
    "source_overrides": SOURCE_OVERRIDES_SQL,
    "repeated_records_top": REPEATED_RECORDS_TOP_SQL,
    "record_first_seen": RECORD_FIRST_SEEN_SQL,
    "file_dialect_profile": FILE_DIALECT_PROFILE_SQL,
    "field_count_profile": FIELD_COUNT_PROFILE_SQL,
    "unordered_fingerprint_duplicates": UNORDERED_FINGERPRINT_DUPLICATES_SQL,
    "late_files": LATE_FILES_SQL,
    "header_versions": HEADER_VERSIONS_SQL,
    "ingestion_lag": INGESTION_LAG_SQL,
    "backlog_files": BACKLOG_FILES_SQL,
    "orphan_locks": ORPHAN_LOCKS_SQL,
    "stem_collisions": STEM_COLLISIONS_SQL,
    "rewritten_objects": REWRITTEN_OBJECTS_SQL,
    "empty_objects": EMPTY_OBJECTS_SQL,
    "poll_batches": POLL_BATCHES_SQL,
    "largest_files": LARGEST_FILES_SQL,
    "session_stats": SESSION_STATS_SQL,
    "dedup_gap_sweep": DEDUP_GAP_SWEEP_SQL,
    "duplicate_rate_by_feed": DUPLICATE_RATE_BY_FEED_SQL,
})

# The batch ingest's own chain, ending in ``checked`` (survivors of admitted
# objects, validated) and ``admitted_keyed`` (every data line of them).
INGEST_CHAIN = INGEST_BATCH_SQL[: INGEST_BATCH_SQL.index("SELECT file_id, line_no, CASE WHEN reason IS NULL")]

PER_ADMITTED_FILE = """,
per_file AS (
  SELECT d.file_id, d.object_path, d.feed_name, d.discovered_at,
    (SELECT count(*) FROM admitted_keyed k WHERE k.file_id = d.file_id) AS data_lines,
    (SELECT count(*) FROM admitted_keyed k WHERE k.file_id = d.file_id AND k.failure_reason IS NOT NULL) AS malformed,
    (SELECT count(*) FROM copies c WHERE c.file_id = d.file_id) - (SELECT count(*) FROM survivors s WHERE s.file_id = d.file_id) AS suppressed,
    (SELECT count(*) FROM checked c WHERE c.file_id = d.file_id AND c.reason IS NULL) AS accepted,
    (SELECT count(*) FROM checked c WHERE c.file_id = d.file_id AND c.reason IS NOT NULL) AS rejected
  FROM decided d WHERE d.decision = 'admitted'
)
"""

FILE_RECONCILIATION_SQL = INGEST_CHAIN + PER_ADMITTED_FILE + """
SELECT file_id, object_path, data_lines, malformed, suppressed, accepted, rejected FROM per_file
"""

DAILY_LOAD_SUMMARY_SQL = INGEST_CHAIN + PER_ADMITTED_FILE + """
SELECT feed_name, CAST(discovered_at AS DATE) AS day, count(*) AS files, sum(accepted) AS accepted,
       sum(rejected + malformed) AS rejected, sum(suppressed) AS suppressed
FROM per_file GROUP BY feed_name, CAST(discovered_at AS DATE)
"""

TAP_COUNTS_SQL = INGEST_CHAIN + PER_ADMITTED_FILE + """
SELECT feed_name, sum(data_lines) AS lines_read, sum(malformed) AS malformed, sum(suppressed) AS suppressed,
       sum(accepted) AS accepted, sum(rejected) AS rejected
FROM per_file GROUP BY feed_name
"""

DEAD_LETTER_SUMMARY_SQL = INGEST_CHAIN + """,
dead AS (
  SELECT dead_letter_table AS table_name, reason, t AS discovered_at, file_id FROM checked WHERE reason IS NOT NULL
  UNION ALL
  SELECT dead_letter_table, failure_reason, discovered_at, file_id FROM admitted_keyed WHERE failure_reason IS NOT NULL
)
SELECT table_name, split_part(reason, ':', 1) AS reason, CAST(discovered_at AS DATE) AS day,
       count(*) AS rows, count(DISTINCT file_id) AS files
FROM dead GROUP BY ALL
"""

RECORD_LINEAGE_SQL = INGEST_CHAIN + """
SELECT c.file_id, c.line_no, c.dedup_key,
       (SELECT list_sort(list(DISTINCT k.file_id)) FROM keyed k
        WHERE k.record IS NOT NULL AND k.feed_name = c.feed_name AND k.dedup_key = c.dedup_key) AS carried_by
FROM checked c WHERE c.reason IS NULL
"""

STAMPED_SURVIVORS = LANDED_RECORDS + SESSION_SURVIVORS + CHECKED.replace("{survivor_table}", "survivors")

COLUMN_PROFILE_SQL = STAMPED_SURVIVORS + """,
pairs AS (
  SELECT feed_name, lower(p.k) AS lname, p.v AS v FROM (SELECT feed_name, unnest(srow) AS p FROM stamped)
),
columns AS (SELECT DISTINCT ON (table_name, ordinal) table_name, column_name FROM target_columns)
SELECT f.feed_name, c.column_name, count(p.v) AS present, count(*) FILTER (WHERE p.v = '') AS empty,
       count(DISTINCT p.v) AS distinct_values, max(length(p.v))::INTEGER AS max_chars
FROM feeds f JOIN columns c ON c.table_name = f.output_table
LEFT JOIN pairs p ON p.feed_name = f.feed_name AND p.lname = lower(c.column_name)
GROUP BY f.feed_name, c.column_name
"""

TYPED_CAST_FAILURES_SQL = STAMPED_SURVIVORS + """,
pairs AS (
  SELECT output_table, p.k AS k, p.v AS v FROM (SELECT output_table, unnest(srow) AS p FROM stamped)
),
columns AS (SELECT DISTINCT ON (table_name, ordinal) table_name, column_name, upper(column_type) AS typ FROM target_columns)
SELECT c.table_name, c.column_name, p.v AS value, count(*) AS rows
FROM pairs p JOIN columns c ON c.table_name = p.output_table AND lower(c.column_name) = lower(p.k)
WHERE c.typ <> 'STRING' AND NOT coalesce(
  CASE WHEN c.typ IN ('INT64', 'INTEGER') THEN regexp_full_match(p.v, '[+-]?[0-9]+') AND TRY_CAST(p.v AS BIGINT) IS NOT NULL
       WHEN c.typ IN ('FLOAT64', 'FLOAT', 'NUMERIC') THEN regexp_full_match(p.v, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
       WHEN c.typ IN ('BOOL', 'BOOLEAN') THEN lower(p.v) IN ('true', 'false')
       WHEN c.typ = 'DATE' THEN regexp_full_match(p.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(p.v AS DATE) IS NOT NULL
       WHEN c.typ = 'TIMESTAMP' THEN regexp_full_match(p.v, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
            AND TRY_CAST(p.v AS TIMESTAMPTZ) IS NOT NULL
       ELSE false END, false)
GROUP BY c.table_name, c.column_name, p.v
"""

SCHEMA_DRIFT_REPORT_SQL = LANDED_RECORDS + """,
names AS (SELECT DISTINCT feed_name, output_table, file_id, unnest(header) AS hname FROM files WHERE header IS NOT NULL),
sent AS (SELECT feed_name, output_table, hname, count(DISTINCT file_id) AS files FROM names GROUP BY ALL),
columns AS (SELECT DISTINCT table_name, column_name FROM target_columns)
SELECT s.feed_name, s.hname AS header_name,
       coalesce((SELECT min(column_name) FROM columns c WHERE c.table_name = s.output_table AND c.column_name = s.hname),
                (SELECT min(column_name) FROM columns c WHERE c.table_name = s.output_table AND lower(c.column_name) = lower(s.hname))) AS target_column,
       CASE WHEN EXISTS (SELECT 1 FROM columns c WHERE c.table_name = s.output_table AND c.column_name = s.hname) THEN 'match'
            WHEN EXISTS (SELECT 1 FROM columns c WHERE c.table_name = s.output_table AND lower(c.column_name) = lower(s.hname)) THEN 'case_only'
            ELSE 'unknown' END AS status,
       s.files
FROM sent s
UNION ALL
SELECT f.feed_name, c.column_name, c.column_name, 'never_sent', 0
FROM feeds f JOIN columns c ON c.table_name = f.output_table
WHERE NOT EXISTS (SELECT 1 FROM sent s WHERE s.feed_name = f.feed_name AND lower(s.hname) = lower(c.column_name))
"""

SESSION_GROUPS_SQL = LANDED_RECORDS + SESSION_SURVIVORS + """,
numbered AS (
  SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(t) - epoch_us(prev_t) >= gap_seconds * 1000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY feed_name, dedup_key ORDER BY t, object_path, generation, line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM ordered
)
SELECT feed_name, dedup_key, min(t) AS session_start,
       list({'file_id': file_id, 'line_no': line_no} ORDER BY t, object_path, generation, line_no) AS members
FROM numbered GROUP BY feed_name, dedup_key, session_no
"""

FILE_ADMISSION_BY_PATH_SQL = LANDED_RECORDS + """
SELECT file_id, object_path,
       CASE WHEN row_number() OVER (PARTITION BY 'gs://' || bucket || '/' || object_path
                                    ORDER BY discovered_at, object_path, generation) = 1
            THEN 'admitted' ELSE 'path_taken' END AS decision
FROM objects WHERE discovered_at IS NOT NULL AND NOT ends_with(object_path, '/')
"""

SQL_BY_JOB.update({
    "file_reconciliation": FILE_RECONCILIATION_SQL,
    "daily_load_summary": DAILY_LOAD_SUMMARY_SQL,
    "tap_counts": TAP_COUNTS_SQL,
    "dead_letter_summary": DEAD_LETTER_SUMMARY_SQL,
    "record_lineage": RECORD_LINEAGE_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "typed_cast_failures": TYPED_CAST_FAILURES_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "session_groups": SESSION_GROUPS_SQL,
    "file_admission_by_path": FILE_ADMISSION_BY_PATH_SQL,
})

# Stepwise rebuild: the batch rows, each with the poll of its object.
BACKFILL_IN_POLL_ORDER_SQL = INGEST_CHAIN + """
SELECT file_id, line_no, CASE WHEN reason IS NULL THEN output_table ELSE dead_letter_table END AS table_name,
       reason AS failure_reason, t AS poll
FROM checked
UNION ALL
SELECT file_id, line_no, dead_letter_table AS table_name, failure_reason, discovered_at AS poll
FROM admitted_keyed WHERE failure_reason IS NOT NULL
"""

# The one-feed launch (payments): the batch rows of that feed's objects.
INGEST_FEED_ENTRY_SQL = INGEST_CHAIN + """
SELECT file_id, line_no, CASE WHEN reason IS NULL THEN output_table ELSE dead_letter_table END AS table_name,
       reason AS failure_reason
FROM checked WHERE feed_name = 'payments'
UNION ALL
SELECT file_id, line_no, dead_letter_table AS table_name, failure_reason
FROM admitted_keyed WHERE failure_reason IS NOT NULL AND feed_name = 'payments'
"""

STRICT_INGEST_SQL = INGEST_CHAIN + """
SELECT k.file_id, d.object_path, count(*) AS bad_lines, min(k.line_no) AS first_bad_line,
       arg_min(k.failure_reason, k.line_no) AS failure_reason
FROM admitted_keyed k JOIN decided d USING (file_id)
WHERE k.failure_reason IS NOT NULL GROUP BY k.file_id, d.object_path
"""

# Accepted contacts rows, typed as the target's columns.
APPEND_TARGET_SQL = STAMPED_SURVIVORS + """,
accepted AS (
  SELECT map_from_entries(list_transform(srow, lambda p: {'k': lower(p.k), 'v': p.v})) AS m
  FROM checked WHERE reason IS NULL AND output_table = 'crm.contact_deltas'
)
SELECT m['source'] AS source, TRY_CAST(m['contact_id'] AS BIGINT) AS contact_id, m['full_name'] AS full_name,
       m['email'] AS email, m['phone'] AS phone, m['city'] AS city, m['country_code'] AS country_code,
       TRY_CAST(m['signup_date'] AS DATE) AS signup_date, lower(m['is_active']) = 'true' AS is_active, m['notes'] AS notes
FROM accepted
"""

CREATE_TARGET_TABLES_SQL = """
SELECT table_name, ordinal, column_name,
       CASE upper(column_type) WHEN 'STRING' THEN 'STRING' WHEN 'INT64' THEN 'BIGINT' WHEN 'INTEGER' THEN 'BIGINT'
            WHEN 'FLOAT64' THEN 'DOUBLE' WHEN 'FLOAT' THEN 'DOUBLE' WHEN 'NUMERIC' THEN 'DECIMAL(38,9)'
            WHEN 'BOOL' THEN 'BOOLEAN' WHEN 'BOOLEAN' THEN 'BOOLEAN' WHEN 'DATE' THEN 'DATE'
            WHEN 'TIMESTAMP' THEN 'TIMESTAMP' END AS data_type,
       coalesce(upper(column_mode), 'NULLABLE') <> 'REQUIRED' AS nullable
FROM (SELECT DISTINCT ON (table_name, ordinal) * FROM target_columns)
UNION ALL
SELECT DISTINCT dead_letter_table, 1, 'table_row', 'STRING', false FROM feed_options
UNION ALL
SELECT DISTINCT dead_letter_table, 2, 'failure_reason', 'STRING', false FROM feed_options
"""

DESCRIPTOR_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ON (table_name, ordinal) * FROM target_columns)
SELECT table_name, ordinal, column_name, 'unknown_type' AS problem FROM d
WHERE upper(column_type) NOT IN ('STRING', 'INT64', 'INTEGER', 'FLOAT64', 'FLOAT', 'NUMERIC', 'BOOL', 'BOOLEAN', 'DATE', 'TIMESTAMP')
UNION ALL
SELECT table_name, ordinal, column_name, 'bad_mode' FROM d
WHERE column_mode IS NOT NULL AND upper(column_mode) NOT IN ('REQUIRED', 'NULLABLE')
UNION ALL
SELECT table_name, ordinal, column_name, 'duplicate_name' FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, lower(column_name) ORDER BY ordinal) AS n FROM d) WHERE n > 1
UNION ALL
SELECT table_name, NULL::INTEGER, NULL, 'ordinal_gap' FROM d GROUP BY table_name
HAVING min(ordinal) <> 1 OR max(ordinal) <> count(DISTINCT ordinal)
"""

RETRY_SAFE_WRITE_SQL = INGEST_BATCH_SQL.replace(
    "SELECT file_id, line_no, CASE WHEN reason IS NULL",
    ", written AS (SELECT file_id, line_no, CASE WHEN reason IS NULL", 1,
) + """)
SELECT t.table_name, count(w.table_name) AS rows
FROM (SELECT output_table AS table_name FROM feed_options UNION SELECT dead_letter_table FROM feed_options) t
LEFT JOIN written w ON w.table_name = t.table_name GROUP BY t.table_name
"""

SQL_BY_JOB.update({
    "strict_ingest": STRICT_INGEST_SQL,
    "append_target": APPEND_TARGET_SQL,
    "create_target_tables": CREATE_TARGET_TABLES_SQL,
    "descriptor_check": DESCRIPTOR_CHECK_SQL,
    "retry_safe_write": RETRY_SAFE_WRITE_SQL,
    "ingest_feed_entry": INGEST_FEED_ENTRY_SQL,
})
