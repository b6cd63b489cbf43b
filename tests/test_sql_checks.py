"""Queries compared with SQL statements of the same reports, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from helpers import norm, rows_of, same
from airstream.plans import listing as LP
from airstream.plans import log_health as LH
from airstream.plans import samples as SMP
from airstream.plans import store as SP

CHECKS = {
    "partition_offset_summary": (LH.partition_offset_summary, LH.PARTITION_OFFSET_SUMMARY_SQL),
    "offset_gaps": (LH.offset_gaps, LH.OFFSET_GAPS_SQL),
    "repeated_envelopes": (LH.repeated_envelopes, LH.REPEATED_ENVELOPES_SQL),
    "repeated_payloads": (LH.repeated_payloads, LH.REPEATED_PAYLOADS_SQL),
    "late_messages": (LH.late_messages, LH.LATE_MESSAGES_SQL),
    "payload_size_stats": (LH.payload_size_stats, LH.PAYLOAD_SIZE_STATS_SQL),
    "topic_message_count": (LH.topic_message_count, LH.TOPIC_MESSAGE_COUNT_SQL),
    "offset_listing_parse": (LP.offset_listing_parse, LP.OFFSET_LISTING_PARSE_SQL),
    "topic_size_per_snapshot": (LP.topic_size_per_snapshot, LP.TOPIC_SIZE_PER_SNAPSHOT_SQL),
    "topic_growth_rate": (LP.topic_growth_rate, LP.TOPIC_GROWTH_RATE_SQL),
    "listing_vs_log_end_offsets": (LP.listing_vs_log_end_offsets, LP.LISTING_VS_LOG_END_OFFSETS_SQL),
    "store_archive_reconciliation": (SP.store_archive_reconciliation, SP.STORE_ARCHIVE_RECONCILIATION_SQL),
    "store_missing_messages": (SP.store_missing_messages, SP.STORE_MISSING_MESSAGES_SQL),
    "store_ingestion_latency": (SP.store_ingestion_latency, SP.STORE_INGESTION_LATENCY_SQL),
    "store_hourly_inserts": (SP.store_hourly_inserts, SP.STORE_HOURLY_INSERTS_SQL),
    "deduplicated_samples": (SMP.deduplicated_samples, SMP.DEDUPLICATED_SAMPLES_SQL),
    "sample_quarantine": (SMP.sample_quarantine, SMP.SAMPLE_QUARANTINE_SQL),
}

TABLES = ("air_quality_log", "gazetteer", "sensor_samples", "stored_readings", "offset_listing")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_query_matches_its_sql(spark, tables, name):
    fn, sql = CHECKS[name]
    df = fn(spark, tables)
    con = duck(tables)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    expected = [tuple(norm(v, 5) for v in row) for row in res.fetchall()]
    same(rows_of(df, places=5), expected)
