"""Streaming jobs: batch counts, restarts, archives and fan-out over file sources."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import bruteforce as bf
from airstream.sources.archive import document_sink, read_csv_archive
from airstream.sources.topic import read_topic
from airstream.sources.versions import read_version
from airstream.streaming import jobs as J
from airstream.streaming.batches import per_batch
from airstream.plans import streams as SP

READING = ('{"location": [-1.5, -79.0], "MQ-7": {"pollution_level": 101.5}, '
           '"MQ-135": {"pollution_level": 198.0}, "nearest_city": "A", "distance_to_city_km": 2.5}')


def _envelopes(values, start):
    """Envelope rows for the given payloads, with made-up offsets and times for the test."""
    import datetime as dt
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    return pa.table({
        "key": pa.array([None] * len(values), pa.binary()),
        "value": pa.array([None if v is None else v.encode("utf-8") if isinstance(v, str) else v for v in values], pa.binary()),
        "topic": pa.array(["air_quality"] * len(values), pa.string()),
        "partition": pa.array([0] * len(values), pa.int32()),
        "offset": pa.array(range(start, start + len(values)), pa.int64()),
        "timestamp": pa.array([base + dt.timedelta(minutes=start + i) for i in range(len(values))], pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(values), pa.int32()),
    })


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="airstream-stream-")


def _add_file(src, name, values, start):
    pq.write_table(_envelopes(values, start), os.path.join(src, name))


def test_batch_counts_restart_and_running_total(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", [READING] * 5, 0)
    _add_file(src, "b.parquet", [READING, None, "", "not json", READING, READING, READING], 5)
    source = {"format": "parquet", "path": src, "maxFilesPerTrigger": 1}
    counts, ck = os.path.join(folder, "counts"), os.path.join(folder, "ck")
    J.await_all([J.batch_counts_job(read_topic(spark, source, "air_quality"), counts, ck, "available_now")])
    got = sorted((r["batch_id"], r["row_count"]) for r in spark.read.parquet(counts).collect())
    assert got == [(0, 5), (1, 7)]
    _add_file(src, "c.parquet", [READING], 12)
    J.await_all([J.batch_counts_job(read_topic(spark, source, "air_quality"), counts, ck, "available_now")])
    got = sorted((r["batch_id"], r["row_count"]) for r in spark.read.parquet(counts).collect())
    assert got == [(0, 5), (1, 7), (2, 1)]
    total = os.path.join(folder, "total")
    J.await_all([J.running_count_job(read_topic(spark, source, "air_quality"), total, os.path.join(folder, "ck2"), "available_now")])
    assert read_version(spark, total).collect()[0]["message_count"] == 13


EDGE = [
    READING,
    READING,
    READING.replace("101.5", "5.0"),
    READING.replace("198.0", "5.0"),
    READING.replace("101.5", "5.01").replace("198.0", "6").replace("[-1.5, -79.0]", "[-2.0, -80.0]"),
    READING.replace("101.5", "null"),
    READING.replace(', "MQ-135": {"pollution_level": 198.0}', ""),
    READING.replace("101.5", '"high"'),
    READING.replace("101.5", "NaN"),
    READING.replace("[-1.5, -79.0]", "[0.0005, -78.0]").replace('"A"', '"R\\u00edo"').replace("}", ', "extra": 1}', 1),
    READING.replace("[-1.5, -79.0]", "null"),
    "not json",
    "",
    None,
]


def test_dangerous_job_edge_cases(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", EDGE, 0)
    source = {"format": "parquet", "path": src}
    sink = {"format": "parquet", "path": os.path.join(folder, "out")}
    locs = os.path.join(folder, "locs")
    J.await_all([J.dangerous_readings_job(read_topic(spark, source, "air_quality"), sink, locs,
                                          os.path.join(folder, "ck"), "available_now")])
    out = spark.read.parquet(sink["path"]).collect()
    assert len(out) == 6
    keys = sorted((r["key"] or "") for r in out)
    assert keys == ["", "[-1.5, -79.0]", "[-1.5, -79.0]", "[-1.5, -79.0]", "[-2.0, -80.0]", "[5.0E-4, -78.0]"]
    for r in out:
        v = json.loads(r["value"])
        assert "extra" not in v
        lvl = v["MQ-7"]["pollution_level"]
        assert lvl != lvl or lvl > 5.0
    loc_rows = spark.read.parquet(locs).collect()
    assert len(loc_rows) == 4
    alerts = os.path.join(folder, "alerts")
    J.await_all([J.alerts_job(read_topic(spark, source, "air_quality"), {"format": "parquet", "path": alerts},
                              os.path.join(folder, "ck3"), "No safe air", "available_now")])
    vals = [r["value"] for r in spark.read.parquet(alerts).collect()]
    assert vals == ['{"message":"No safe air"}'] * 6


def test_csv_archive_round_trip(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    payloads = ['{"a": "b, c"}', ' spaced ', 'two\nlines', 'q"q', READING, None, b"\xff\xfe bad"]
    _add_file(src, "a.parquet", payloads, 0)
    archive = os.path.join(folder, "archive")
    J.await_all([J.csv_archive_job(read_topic(spark, {"format": "parquet", "path": src}, "air_quality"), archive,
                                   os.path.join(folder, "ck"), "available_now")])
    got = sorted(r["Mensaje"] for r in read_csv_archive(spark, archive).collect())
    expected = sorted(['{"a": "b, c"}', ' spaced ', 'two\nlines', 'q"q', READING, "�� bad"])
    assert got == expected
    first = [f for d, _, fs in os.walk(archive) for f in [os.path.join(d, x) for x in fs] if f.endswith(".csv")]
    assert first and all(open(f, encoding="utf-8").readline().rstrip("\n") == "Mensaje" for f in first)


def test_documents_use_replay_clock(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", [READING, None, "x"], 0)
    out = os.path.join(folder, "docs")
    J.await_all([J.document_store_job(read_topic(spark, {"format": "parquet", "path": src}, "air_quality"),
                                      document_sink(path=out), os.path.join(folder, "ck"), clock="timestamp",
                                      trigger="available_now")])
    docs = sorted((r["mensaje"], r["timestamp"]) for r in spark.read.schema("mensaje string, timestamp double").json(out).collect())
    assert [d[0] for d in docs] == sorted([READING, "x"])
    assert all(abs(t - 1772409600.0) < 3 * 60 for _, t in docs)


def test_registered_streams_over_the_log(spark, small_tables):
    n = len(bf.table(small_tables, "air_quality_log"))
    counts = SP.micro_batch_row_counts(spark, small_tables).collect()
    assert sum(r["row_count"] for r in counts) == n
    assert SP.running_message_count(spark, small_tables).collect()[0]["message_count"] == n
    fan = {r["branch"]: r["messages_seen"] for r in SP.fan_out_streams(spark, small_tables).collect()}
    assert fan == {b: n for b in SP.FAN_OUT_BRANCHES}
    rows = bf.readings(small_tables, dedup=False)
    assert SP.dangerous_readings_stream(spark, small_tables).count() == sum(r["dangerous"] for r in rows)
    by_city = {r["nearest_city"]: r["message_count"] for r in SP.running_count_by_city_stream(spark, small_tables).collect()}
    assert sum(by_city.values()) == n
    non_null = sum(1 for r in rows if r["value"] is not None)
    assert SP.csv_archive_stream(spark, small_tables).count() == non_null
    assert SP.document_store_stream(spark, small_tables).count() == non_null


def test_hourly_counts_drop_rows_behind_the_watermark(spark, folder):
    import datetime as dt
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    base = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def write(name, hours, start):
        t = _envelopes([READING] * len(hours), start)
        t = t.set_column(5, "timestamp", pa.array([base + dt.timedelta(hours=h) for h in hours], pa.timestamp("us", tz="UTC")))
        pq.write_table(t, os.path.join(src, name))
    # Made-up arrivals: hours 0-5, then hour 8, then a row from hour 0.5 (far behind) and one from hour 9.
    # Spark judges lateness by the watermark of the previous batch, so the late row comes third.
    write("a.parquet", [0, 0, 1, 2, 3, 4, 5], 0)
    write("b.parquet", [8], 7)
    write("c.parquet", [0.5, 9], 8)
    # The file source takes files by their time.
    for minute, name in enumerate(["a", "b", "c"]):
        os.utime(os.path.join(src, f"{name}.parquet"), (1_700_000_000 + 60 * minute,) * 2)
    out = os.path.join(folder, "hours")
    source = {"format": "parquet", "path": src, "maxFilesPerTrigger": 1}
    J.await_all([J.hourly_counts_job(read_topic(spark, source, "air_quality"), out, os.path.join(folder, "ck"),
                                     trigger="available_now")])
    got = {r["hour"].hour: (r["messages"], r["dangerous"]) for r in spark.read.parquet(out).collect()}
    assert got[0] == (2, 2)
    assert all(got[h] == (1, 1) for h in range(1, 6))
    assert 8 not in got


def test_jobs_with_own_checkpoints_add_to_one_folder(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", ["x", "y", "z"], 0)
    archive = os.path.join(folder, "archive")
    for job in ("first", "second"):
        J.await_all([J.csv_archive_job(read_topic(spark, {"format": "parquet", "path": src}, "air_quality"), archive,
                                       os.path.join(folder, job), "available_now")])
    assert sorted(r["Mensaje"] for r in read_csv_archive(spark, archive).collect()) == ["x", "x", "y", "y", "z", "z"]


def test_a_failing_branch_stops_the_others(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", [READING], 0)

    def fail(batch, batch_id):
        raise ValueError("made up failure of a branch")
    branches = [J.Branch("good", [J.csv_writer(os.path.join(folder, "archive"))]), J.Branch("bad", [fail])]
    queries = J.fan_out(lambda: read_topic(spark, {"format": "parquet", "path": src}, "air_quality"), branches,
                        os.path.join(folder, "ck"), trigger="1 second")
    with pytest.raises(Exception, match="made up failure"):
        J.await_all(queries)
    assert not any(q.isActive for q in queries)


def test_no_dangerous_readings_give_empty_results(spark, folder):
    from airstream.plans.readings import readings_typed_table
    for name, payloads in (("calm", [READING.replace("101.5", "1.0"), None]), ("empty", [])):
        tables = os.path.join(folder, name)
        os.makedirs(tables)
        _add_file(tables, "air_quality_log.parquet", payloads, 0)
        for query in (SP.dangerous_readings_stream, SP.dangerous_locations_per_batch, SP.danger_alerts_stream):
            assert query(spark, tables).collect() == [], (name, query)
        assert readings_typed_table(spark, tables).count() == len(payloads)


def test_a_batch_for_several_writers_is_not_held_in_memory(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", EDGE, 0)
    held, files = [], []

    def note(batch, batch_id):
        held.append(len(spark.sparkContext._jsc.getPersistentRDDs()))
        files.extend(batch.inputFiles())

    before = len(spark.sparkContext._jsc.getPersistentRDDs())
    J.await_all([per_batch(read_topic(spark, {"format": "parquet", "path": src}, "air_quality"), [note, note],
                           os.path.join(folder, "ck"), "available_now")])
    assert held == [before, before]
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_branches_are_not_held_in_memory_for_their_count(spark, folder):
    src = os.path.join(folder, "topic")
    os.makedirs(src)
    _add_file(src, "a.parquet", EDGE, 0)
    levels = []
    branches = [J.Branch("plain", [lambda batch, i: levels.append(batch.storageLevel.useMemory)]),
                J.Branch("parsed", [lambda batch, i: levels.append(batch.select("reading").storageLevel.useMemory or batch.storageLevel.useMemory)], parsed=True)]
    J.await_all(J.fan_out(lambda: read_topic(spark, {"format": "parquet", "path": src}, "air_quality"), branches,
                          os.path.join(folder, "checkpoints"), os.path.join(folder, "seen"), "available_now"))
    assert levels == [False, False]
    assert {r["branch"]: r["row_count"] for r in spark.read.parquet(os.path.join(folder, "seen")).collect()} == {"plain": len(EDGE), "parsed": len(EDGE)}
