"""Jobs without reference SQL, checked against direct Python computations over the sample tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from relaykit.plans import errors, messages, tags
from relaykit.plans.chain import Chain


def _rows(base, name):
    table = pq.read_table(f"{base}/{name}.parquet").to_pylist()
    return table


def _dedupe(rows, key):
    out = {}
    for r in rows:
        out.setdefault(tuple(r[k] for k in key), r)
    return list(out.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tag_snapshots(spark, data_dir, folder):
    base = str(data_dir / folder)
    updates = _dedupe(_rows(base, "tag_updates"), ("source_id", "seq"))
    by_source = defaultdict(list)
    for u in updates:
        by_source[u["source_id"]].append(u)
    want = {}
    for source, rows in by_source.items():
        state = {}
        for u in sorted(rows, key=lambda r: r["seq"]):
            state[u["key"]] = u["value"]
            want[(source, u["seq"])] = dict(state)
    got = {(r.source_id, r.seq): dict(r.tags) for r in tags.tag_snapshots(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_error_events(spark, data_dir, folder):
    base = str(data_dir / folder)
    exc = _dedupe(_rows(base, "exceptions"), ("source_id", "seq", "exc_idx"))
    frames = _dedupe(_rows(base, "frames"), ("source_id", "seq", "exc_idx", "frame_idx"))
    fr = defaultdict(list)
    for f in frames:
        fr[(f["source_id"], f["seq"], f["exc_idx"])].append(f)
    caps = defaultdict(list)
    for e in exc:
        caps[(e["source_id"], e["seq"])].append(e)
    want = {}
    for (source, seq), chain in caps.items():
        values = []
        for e in sorted(chain, key=lambda x: x["exc_idx"]):
            fs = fr[(source, seq, e["exc_idx"])]
            bounds = [f["frame_idx"] for f in fs if f["is_boundary"]]
            if bounds:
                fs = [f for f in fs if f["frame_idx"] < max(bounds)]
            fs = sorted(fs, key=lambda f: -f["frame_idx"])
            values.append((e["type"], e["module"], e["msg"] if e["msg"] is not None else e["rendered"],
                           [(f["filename"], f["function"], f["lineno"]) for f in fs]))
        eid = hashlib.md5(f"event:{source}:{seq}".encode()).hexdigest()
        want[(source, seq)] = (eid, min(e["ts"] for e in chain).replace(tzinfo=None), values)
    got = {}
    for r in errors.error_events(spark, base).collect():
        got[(r.source_id, r.seq)] = (
            r.event_id, r.timestamp,
            [(x.type, x.module, x.value, [(f.filename, f.function, f.lineno) for f in x.frames])
             for x in r.exceptions])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_message_attachments(spark, data_dir, folder):
    base = str(data_dir / folder)
    logs = _dedupe(_rows(base, "logs"), ("source_id", "seq"))
    atts = _dedupe(_rows(base, "attachments"), ("source_id", "seq", "idx"))
    by_owner = defaultdict(list)
    for a in atts:
        by_owner[(a["source_id"], a["seq"])].append(a)
    want = {(l["source_id"], l["seq"]): [a["json"] for a in sorted(by_owner[(l["source_id"], l["seq"])],
                                                                     key=lambda a: a["idx"])]
            for l in logs}
    got = {(r.source_id, r.seq): list(r.attachments)
           for r in messages.message_attachments(spark, base).collect()}
    assert got == want


def test_issue_first_releases(spark, small):
    chain = Chain(spark, small)
    issues = defaultdict(list)
    captures = errors._issue_captures(chain, chain.routed_errors.select(
        "source_id", "seq", "timestamp", "release", "exceptions"))
    for r in captures.collect():
        issues[(tuple(r.types), r.function, r.filename)].append((r.timestamp, r.source_id, r.seq, r.release))
    want = {}
    for key, rows in issues.items():
        rows.sort(key=lambda r: r[:3])
        releases = [r[3] for r in rows]
        want[key] = (releases[0], rows[0][0], releases[-1], rows[-1][0], len(set(releases)), len(rows),
                     releases.count(releases[0]))
    got = {(tuple(r.types), r.function, r.filename): tuple(r)[3:] for r in errors.issue_first_releases(spark, small).collect()}
    assert got == want
