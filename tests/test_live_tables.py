"""Tables kept up to date by streams, and tables published in versions, against brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.operators.readings import topic_rows
from airstream.plans import log_health as LP
from airstream.plans import streams as SP
from airstream.sources.topic import read_topic
from airstream.sources.versions import publish_version, read_version, versions
from airstream.streaming import jobs as J


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="airstream-live-")


class Arrivals:
    """The log's rows, shuffled and dealt over files that arrive one by one, some rows again in a later file."""

    def __init__(self, tables: str, folder: str, files: int):
        log = pq.read_table(os.path.join(tables, "air_quality_log.parquet"))
        order = list(range(len(log)))
        random.Random(files).shuffle(order)
        self.parts = [log.take(pa.array(order[i::files] + order[:40])) for i in range(files)]
        self.folder = os.path.join(folder, "topic")
        os.makedirs(self.folder)

    def arrive(self, n: int) -> dict:
        for _ in range(n):
            number = len(os.listdir(self.folder))
            path = os.path.join(self.folder, f"{number}.parquet")
            pq.write_table(self.parts.pop(), path)
            os.utime(path, (1_700_000_000 + 60 * number,) * 2)
        return {"format": "parquet", "path": self.folder, "maxFilesPerTrigger": 1}


def status_of(tables):
    latest = {}
    for r in bf.readings(tables, dedup=False):
        if r["lat"] is not None and r["lon"] is not None:
            at = (r["ts"], r["partition"], r["offset"])
            if (r["lat"], r["lon"]) not in latest or latest[r["lat"], r["lon"]][0] < at:
                latest[r["lat"], r["lon"]] = (at, r)
    return [tuple(norm(x) for x in (*k, *at, r["mq7"], r["mq135"], r["city"], r["dangerous"])) for k, (at, r) in latest.items()]


def sessions_of(tables):
    out = []
    for place, rs in bf.group([r for r in bf.readings(tables) if r["lat"] is not None and r["lon"] is not None],
                              lambda r: (r["lat"], r["lon"])).items():
        last = None
        for r in sorted(rs, key=lambda r: r["ts"]):
            if last is None or r["ts"] - last > dt.timedelta(hours=6):
                out.append([*place, r["ts"], r["ts"], 0, 0])
            last = out[-1][3] = r["ts"]
            out[-1][4] += 1
            out[-1][5] += r["dangerous"]
    return [tuple(norm(x) for x in s) for s in out]


def test_station_status_is_the_same_for_any_batches(spark, tables, folder):
    columns = ["lat", "lon", "ts", "partition", "offset", "mq7", "mq135", "nearest_city", "dangerous"]
    expected = status_of(tables)
    same(rows_of(SP.station_status_stream(spark, tables), columns), expected)
    arrivals, table, checkpoint = Arrivals(tables, folder, 4), f"{folder}/status", f"{folder}/checkpoint"
    for files in (1, 3):
        # The second run resumes from the checkpoint.
        J.await_all([J.station_status_job(read_topic(spark, arrivals.arrive(files), "air_quality"), table, checkpoint, "available_now")])
    same(rows_of(read_version(spark, table), columns), expected)


def test_records_pass_once_and_sessions_are_joined(spark, tables, folder):
    log = bf.records(tables, "air_quality_log")
    once = {(r["topic"], r["partition"], r["offset"]): r for r in log}
    columns = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
    expected = [tuple(norm(r[c]) for c in columns) for r in once.values()]
    same(rows_of(SP.unique_messages_stream(spark, tables), columns), expected)
    arrivals, records, table = Arrivals(tables, folder, 4), f"{folder}/records", f"{folder}/sessions"
    for files in (2, 2):
        J.await_all([J.unique_messages_job(read_topic(spark, arrivals.arrive(files), "air_quality"), records, f"{folder}/unique", "available_now")])
        stream = read_topic(spark, {"format": "parquet", "path": records}, "air_quality")
        J.await_all([J.station_sessions_job(topic_rows(stream), table, f"{folder}/checkpoint", trigger="available_now")])
    same(rows_of(spark.read.parquet(records), columns), expected)
    columns = ["lat", "lon", "session_start", "session_end", "readings", "dangerous"]
    same(rows_of(read_version(spark, table), columns), sessions_of(tables))
    same(rows_of(SP.station_sessions_stream(spark, tables), columns), sessions_of(tables))


def test_seen_offsets_are_kept_as_runs():
    import numpy as np
    from airstream.streaming.unique import merged_runs, unseen
    rng, runs, seen = random.Random(1), np.empty((0, 2), np.int64), set()
    for _ in range(60):
        offsets = np.array([rng.randrange(500) for _ in range(20)])
        new = unseen(runs, offsets)
        assert sorted(offsets[new]) == sorted(set(offsets.tolist()) - seen)
        seen |= set(offsets.tolist())
        runs = merged_runs(runs, offsets[new])
        assert {i for a, b in runs for i in range(a, b)} == seen
        assert all(b < c for (_, b), (c, _) in zip(runs, runs[1:]))


def test_a_half_written_version_is_never_read(spark, folder):
    table = f"{folder}/table"
    assert versions(spark, table) == []
    publish_version(spark.range(3), table, "a")
    # Made up: a crash after some rows of the next version were written, and another while it was being listed.
    spark.range(99).write.parquet(f"{table}/data/unfinished")
    os.makedirs(f"{table}/versions/number=2/_temporary")
    assert read_version(spark, table).count() == 3
    assert publish_version(spark.range(5), table, "b") and publish_version(spark.range(7), table, "b") is None
    assert (read_version(spark, table).count(), read_version(spark, table, "a").count()) == (5, 3)
    assert [(v.number, v.label) for v in versions(spark, table)] == [(1, "a"), (2, "b")]


def test_a_repeated_batch_changes_nothing_and_old_batches_go(spark, folder):
    from airstream.streaming.batches import table_writer
    write = table_writer(f"{folder}/table", lambda batch: batch.selectExpr("id * 2 AS id"), keep=2)
    for batch_id in (0, 1, 1, 2, 3):
        write(spark.range(batch_id + 1), batch_id)
    assert [v.number for v in versions(spark, f"{folder}/table")] == [3, 4]
    assert sorted(r.id for r in read_version(spark, f"{folder}/table").collect()) == [0, 2, 4, 6]
    assert len(os.listdir(f"{folder}/table/data")) == 2


def test_daily_totals_by_version(spark, tables):
    latest, rows = {}, []
    for r in sorted(bf.readings(tables), key=lambda r: (r["partition"], r["offset"])):
        latest[r["partition"]] = max(latest.get(r["partition"], r["ts"]), r["ts"])
        rows.append((latest[r["partition"]].date(), r["ts"].date(), r["dangerous"]))
    expected = []
    for version in {arrival for arrival, _, _ in rows}:
        for day in {d for arrival, d, _ in rows if arrival <= version}:
            of = [(arrival, hot) for arrival, d, hot in rows if d == day and arrival <= version]
            expected.append((version, day, len(of), sum(hot for _, hot in of), sum(arrival > day for arrival, _ in of)))
    same(rows_of(LP.versioned_daily_totals(spark, tables), ["version", "day", "messages", "dangerous", "late"]), expected)


def lags_of(tables):
    stored = bf.group([d for d in bf.records(tables, "stored_readings") if d["mensaje"] is not None], lambda d: d["mensaje"])
    out = {}
    for r in bf.records(tables, "air_quality_log"):
        try:
            text = None if r["value"] is None or r["topic"] != "air_quality" else r["value"].decode()
        except UnicodeDecodeError:
            text = None
        if text is not None:
            at = round(r["timestamp"].timestamp() * 1e6)
            times = [(round(d["timestamp"] * 1e6), d["doc_id"]) for d in stored.get(text, [])]
            best = min((t for t in times if 0 <= t[0] - at <= 3_600_000_000), default=None)
            out[r["partition"], r["offset"]] = (norm(r["timestamp"]), best is not None, best and best[1], best and norm((best[0] - at) / 1e6))
    return [(*k, *v) for k, v in out.items()]


def test_store_lag_is_corrected_by_late_documents(spark, tables, folder):
    from airstream.schemas import STORED_DOCUMENT
    from airstream.streaming.lag import message_status
    same(rows_of(SP.store_lag_stream(spark, tables)), lags_of(tables))
    arrivals, store = Arrivals(tables, folder, 2), pq.read_table(os.path.join(tables, "stored_readings.parquet"))
    os.makedirs(f"{folder}/store")
    for i in range(2):
        pq.write_table(store.take(pa.array(range(i, len(store), 2))), f"{folder}/store/{i}.parquet")
        J.await_all([J.store_lag_job(topic_rows(read_topic(spark, arrivals.arrive(1), "air_quality")),
                                     spark.readStream.schema(STORED_DOCUMENT).parquet(f"{folder}/store"),
                                     f"{folder}/status", f"{folder}/checkpoint", trigger="available_now")])
    same(rows_of(message_status(spark, f"{folder}/status")), lags_of(tables))
