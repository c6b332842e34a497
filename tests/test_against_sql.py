"""Spark jobs against independent DuckDB statements of their results, on the shared tables."""

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from pyspark.sql import functions as F

from driftload.plans import dedup, loading, profiles, records
from driftload.plans.equivalent_sql import REFUSED_DEAD_LETTERS_SQL, SQL_BY_JOB

JOBS = {
    "header_scan": records.header_scan,
    "malformed_rows": records.malformed_rows,
    "to_payload": records.to_payload,
    "fingerprint": records.fingerprint,
    "provenance": records.provenance,
    "session_dedup": dedup.session_dedup,
    "session_windows": dedup.session_windows,
    "file_admission": loading.file_admission,
    "file_admission_across_feeds": loading.file_admission_across_feeds,
    "record_locks": loading.record_locks,
    "reject_split": loading.reject_split,
    "ingest_batch": loading.ingest_batch,
    "bind_header": records.bind_header,
    "stamp_source": records.stamp_source,
    "from_payload": records.from_payload,
    "fingerprint_excluding_columns": records.fingerprint_excluding_columns,
    "source_overrides": records.source_overrides,
    "repeated_records_top": records.repeated_records_top,
    "record_first_seen": records.record_first_seen,
    "unordered_fingerprint_duplicates": records.unordered_fingerprint_duplicates,
    "file_dialect_profile": profiles.file_dialect_profile,
    "field_count_profile": profiles.field_count_profile,
    "late_files": profiles.late_files,
    "header_versions": profiles.header_versions,
    "ingestion_lag": profiles.ingestion_lag,
    "empty_objects": profiles.empty_objects,
    "poll_batches": profiles.poll_batches,
    "largest_files": profiles.largest_files,
    "backlog_files": loading.backlog_files,
    "orphan_locks": loading.orphan_locks,
    "stem_collisions": loading.stem_collisions,
    "rewritten_objects": loading.rewritten_objects,
    "session_stats": dedup.session_stats,
    "dedup_gap_sweep": dedup.dedup_gap_sweep,
    "duplicate_rate_by_feed": dedup.duplicate_rate_by_feed,
    "session_groups": dedup.session_groups,
    "file_reconciliation": loading.file_reconciliation,
    "daily_load_summary": loading.daily_load_summary,
    "tap_counts": loading.tap_counts,
    "dead_letter_summary": loading.dead_letter_summary,
    "record_lineage": loading.record_lineage,
    "column_profile": loading.column_profile,
    "typed_cast_failures": loading.typed_cast_failures,
    "schema_drift_report": profiles.schema_drift_report,
    "file_admission_by_path": loading.file_admission_by_path,
    "strict_ingest": loading.strict_ingest,
    "append_target": loading.append_target,
    "create_target_tables": loading.create_target_tables,
    "descriptor_check": loading.descriptor_check,
    "retry_safe_write": loading.retry_safe_write,
    "ingest_feed_entry": loading.ingest_feed_entry,
}
# Statements that return no rows on some tables (e.g. no look-alike records).
MAY_BE_EMPTY = {"unordered_fingerprint_duplicates", "orphan_locks", "rewritten_objects", "late_files", "descriptor_check"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_rows(SQL_BY_JOB[job], data_dir)
    assert expected or job in MAY_BE_EMPTY, "the statement should return rows on these tables"
    assert diff(expected, spark_rows(JOBS[job](spark, data_dir))) == ""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refused_dead_letters_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    refused = loading.dead_letter_format(spark, data_dir).where(~F.col("failure_reason").isin("short_row", "invalid_utf8"))
    assert diff(duckdb_rows(REFUSED_DEAD_LETTERS_SQL, data_dir), spark_rows(refused)) == ""
