"""Log health, listing and store reports against brute-force versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

import bruteforce as bf
from helpers import norm, rows_of, same
from airstream.plans import listing as LP
from airstream.plans import log_health as LH
from airstream.plans import store as SP


@pytest.fixture(scope="module")
def log(tables):
    return bf.table(tables, "air_quality_log")


def _records(log):
    seen = {}
    for r in log.itertuples(index=False):
        seen.setdefault((r.topic, r.partition, r.offset), r)
    return seen


def test_partition_summary_and_gaps(spark, tables, log):
    recs = _records(log)
    by_part = defaultdict(list)
    for (t, p, o), r in recs.items():
        by_part[(t, p)].append(o)
    rows = defaultdict(int)
    times = defaultdict(list)
    for r in log.itertuples(index=False):
        rows[(r.topic, r.partition)] += 1
        times[(r.topic, r.partition)].append(r.timestamp)
    exp = []
    gaps = []
    for k, offs in by_part.items():
        offs = sorted(offs)
        exp.append((k[0], k[1], rows[k], len(offs), offs[0], offs[-1], offs[-1] + 1, offs[-1] + 1 - offs[0] - len(offs),
                    norm(min(times[k])), norm(max(times[k]))))
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                gaps.append((k[0], k[1], a + 1, b - 1, b - a - 1))
    same(rows_of(LH.partition_offset_summary(spark, tables)), exp)
    same(rows_of(LH.offset_gaps(spark, tables)), gaps)


def test_copies_and_dedup(spark, tables, log):
    counts = defaultdict(int)
    for r in log.itertuples(index=False):
        counts[(r.topic, r.partition, r.offset)] += 1
    same(rows_of(LH.repeated_envelopes(spark, tables)), [(*k, v) for k, v in counts.items() if v > 1])
    d = LH.deduplicated_envelopes(spark, tables)
    assert d.count() == len(counts)
    assert d.select("topic", "partition", "offset").distinct().count() == len(counts)
    assert d.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def test_repeated_payloads(spark, tables, log):
    g = defaultdict(list)
    for r in _records(log).values():
        if r.value is not None:
            g[bytes(r.value)].append(r.timestamp)
    exp = [(v, len(ts), norm(min(ts)), norm(max(ts))) for v, ts in g.items() if len(ts) > 1]
    got = [(bytes(r["value"]), r["records"], norm(r["first_ts"]), norm(r["last_ts"]))
           for r in LH.repeated_payloads(spark, tables).collect()]
    same(got, exp)


def test_late_messages(spark, tables, log):
    recs = _records(log)
    by_part = defaultdict(list)
    for (t, p, o), r in recs.items():
        if t == "air_quality":
            by_part[p].append((o, r.timestamp))
    exp = []
    for p, items in by_part.items():
        items.sort()
        prior = None
        for o, ts in items:
            if prior is not None and (prior - ts).total_seconds() > 60:
                exp.append((p, o, norm(ts), norm(prior), round((prior - ts).total_seconds(), 6)))
            prior = ts if prior is None else max(prior, ts)
    same(rows_of(LH.late_messages(spark, tables)), exp)


def test_sizes_and_topic_count(spark, tables, log):
    g = defaultdict(list)
    for r in _records(log).values():
        g[r.timestamp.tz_convert("UTC").date()].append(None if r.value is None else len(r.value))
    exp = [(d, len(s), sum(x is None for x in s), sum(x for x in s if x is not None),
            max((x for x in s if x is not None), default=None), sum(1 for x in s if x is not None and x > 1000))
           for d, s in g.items()]
    same(rows_of(LH.payload_size_stats(spark, tables)), exp)
    ends = defaultdict(lambda: defaultdict(int))
    for r in log.itertuples(index=False):
        ends[r.topic][r.partition] = max(ends[r.topic][r.partition], r.offset + 1)
    same(rows_of(LH.topic_message_count(spark, tables)), [(t, sum(p.values()), len(p)) for t, p in ends.items()])


LINE = re.compile(r"([A-Za-z0-9._-]+):([0-9]+):([0-9]+)")


def _parsed_listing(tables):
    out, bad = [], []
    for r in bf.table(tables, "offset_listing").itertuples(index=False):
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        m = LINE.fullmatch(line)
        if m:
            out.append((r.snapshot_id, r.line_no, r.listed_at, m.group(1), int(m.group(2)), int(m.group(3))))
        elif line:
            bad.append((r.snapshot_id, r.line_no, r.line))
    return out, bad


def test_listing_reports(spark, tables):
    lines, _ = _parsed_listing(tables)
    same(rows_of(LP.offset_listing_parse(spark, tables)), [tuple(norm(x) for x in e) for e in lines])
    runs = defaultdict(dict)
    at = {}
    for sid, _, when, topic, part, end in lines:
        runs[(sid, topic)][part] = max(runs[(sid, topic)].get(part, 0), end)
        at[sid] = when
    exp = [(sid, norm(at[sid]), topic, len(p), sum(p.values())) for (sid, topic), p in runs.items()]
    same(rows_of(LP.topic_size_per_snapshot(spark, tables)), exp)
    growth = []
    by_topic = defaultdict(list)
    for (sid, topic), p in runs.items():
        by_topic[topic].append((at[sid], sid, sum(p.values())))
    for topic, items in by_topic.items():
        items.sort()
        prev = None
        for when, sid, n in items:
            if prev is None:
                growth.append((topic, sid, norm(when), n, None, None))
            else:
                hours = (when - prev[0]).total_seconds() / 3600
                growth.append((topic, sid, norm(when), n, n - prev[2], norm((n - prev[2]) / hours) if hours else None))
            prev = (when, sid, n)
    same(rows_of(LP.topic_growth_rate(spark, tables)), growth)


def test_listing_vs_log(spark, tables, log):
    lines, _ = _parsed_listing(tables)
    latest = {}
    for sid, _, when, topic, part, end in lines:
        if topic == "air_quality":
            k = (when, sid, end)
            if part not in latest or k > latest[part]:
                latest[part] = k
    ends = defaultdict(int)
    for r in log.itertuples(index=False):
        if r.topic == "air_quality":
            ends[r.partition] = max(ends[r.partition], r.offset + 1)
    exp = [(p, e, norm(latest[p][0]) if p in latest else None, latest[p][2] if p in latest else None,
            e - latest[p][2] if p in latest else None) for p, e in ends.items()]
    same(rows_of(LP.listing_vs_log_end_offsets(spark, tables)), exp)


def _log_texts(log):
    out = []
    for (t, p, o), r in _records(log).items():
        if t != "air_quality" or r.value is None:
            continue
        try:
            out.append((p, o, r.timestamp, bytes(r.value).decode("utf-8")))
        except UnicodeDecodeError:
            pass
    return out


def test_store_reports(spark, tables, log):
    store = bf.table(tables, "stored_readings")
    texts = _log_texts(log)
    lc, sc = defaultdict(int), defaultdict(int)
    for *_, t in texts:
        lc[t] += 1
    for m in store["mensaje"]:
        if m is not None:
            sc[m] += 1
    exp = [(t, lc[t], sc[t], sc[t] - lc[t]) for t in set(lc) | set(sc) if lc[t] != sc[t]]
    same(rows_of(SP.store_archive_reconciliation(spark, tables)), exp)
    exp = [(p, o, norm(ts)) for p, o, ts, t in texts if sc[t] == 0]
    same(rows_of(SP.store_missing_messages(spark, tables)), exp)
    one_doc = {r.mensaje: r for r in store.itertuples(index=False) if r.mensaje is not None and sc[r.mensaje] == 1}
    exp = [(p, o, one_doc[t].doc_id, round(one_doc[t].timestamp - ts.timestamp(), 4))
           for p, o, ts, t in texts if lc[t] == 1 and t in one_doc]
    same(rows_of(SP.store_ingestion_latency(spark, tables), places=4), exp)
    hours = defaultdict(lambda: [0, 0])
    for r in store.itertuples(index=False):
        h = int(r.timestamp // 3600) * 3600
        hours[h][0] += 1
        hours[h][1] += r.mensaje == ""
    got = [(int(r["hour"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp()), r["documents"], r["empty"])
           for r in SP.store_hourly_inserts(spark, tables).collect()]
    same(got, [(h, v[0], v[1]) for h, v in hours.items()])
    exp = []
    for r in store.itertuples(index=False):
        f = bf.parse(None if r.mensaje is None else r.mensaje.encode("utf-8"))
        if bf.is_dangerous(f["mq7"], f["mq135"]):
            loc = f["location"] or []
            exp.append((r.doc_id, norm(loc[0] if len(loc) > 0 else None), norm(loc[1] if len(loc) > 1 else None),
                        norm(f["mq7"]), norm(f["mq135"]), f["city"], norm(r.timestamp)))
    same(rows_of(SP.stored_dangerous_readings(spark, tables)), exp)
