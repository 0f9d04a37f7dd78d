"""Each query with reference SQL gives the same rows in Spark as DuckDB gives over the raw tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from relaykit.plans import configs, errors, messages, quality, spans, tags
from relaykit.plans.sql import reference_sql

JOBS = {
    "config_status": configs.config_status,
    "dsn_parts": configs.dsn_parts,
    "config_history": configs.config_history,
    "current_configs": configs.current_configs,
    "config_status_counts": configs.config_status_counts,
    "release_adoption": configs.release_adoption,
    "reinitialisations": configs.reinitialisations,
    "latest_tags": tags.latest_tags,
    "routed_messages": messages.routed_messages,
    "message_level_environment_counts": messages.message_level_environment_counts,
    "level_text_variants": messages.level_text_variants,
    "log_volume_per_minute": messages.log_volume_per_minute,
    "error_counts_by_type": errors.error_counts_by_type,
    "top_error_types_per_source": errors.top_error_types_per_source,
    "top_crash_frames": errors.top_crash_frames,
    "error_rate_by_release": errors.error_rate_by_release,
    "orphan_attachments": quality.orphan_attachments,
    "orphan_frames": quality.orphan_frames,
    "clock_skew_report": quality.clock_skew_report,
    "span_op_durations": spans.span_op_durations,
    "span_duration_by_task": spans.span_duration_by_task,
    "message_patterns": messages.message_patterns,
    "error_surges": errors.error_surges,
}

TABLES = ("config_log", "tag_updates", "logs", "attachments", "exceptions", "frames", "span_marks",
          "responses", "envelope_archive")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_every_reference_sql_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, data_dir, folder, name):
    base = str(data_dir / folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(reference_sql()[name]).fetchall()
    got = JOBS[name](spark, base).collect()
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
