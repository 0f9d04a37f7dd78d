"""The span, sampling and transaction jobs against a sequential model run source by source.

The model replays each task's marks in seq order exactly as the tracing client does: a current
span per task, a start enclosed by it, the first finish restoring the finished span's enclosing
span, an adopt making the adopted span current. Then roots, trace ids, sampling and completions.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from relaykit.plans import spans as span_jobs
from relaykit.plans import transactions as tx_jobs

DSN = re.compile(r"[A-Za-z0-9_]+://[A-Za-z0-9_]+@[A-Za-z0-9_.]+(?::[0-9]+)?/[A-Za-z0-9_]+")


def _read(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _ok(c):
    dsn = c["dsn"] if c["dsn"] is not None else c["env_dsn"]
    rate, sampler = c["traces_sample_rate"], c["sampler"]
    if dsn is None or not (dsn == "fake" or DSN.search(dsn)):
        return False
    if rate is not None and sampler is not None:
        return False
    if rate is not None and (math.isnan(rate) or rate < 0 or rate > 1):
        return False
    return True


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def model(base, seed=42):
    marks = {}
    for m in _read(base, "span_marks"):
        marks.setdefault((m["source_id"], m["seq"]), m)
    configs = defaultdict(list)
    seen = set()
    for c in _read(base, "config_log"):
        if (c["source_id"], c["seq"]) in seen:
            continue
        seen.add((c["source_id"], c["seq"]))
        if _ok(c):
            configs[c["source_id"]].append(c)
    by_source = defaultdict(list)
    for (src, _), m in marks.items():
        by_source[src].append(m)
    out_spans, decisions, completions = {}, {}, {}
    for src, rows in by_source.items():
        rows.sort(key=lambda m: m["seq"])
        start, finish = {}, {}
        for m in rows:
            if m["kind"] == "start" and m["span_id"] not in start:
                start[m["span_id"]] = m
            if m["kind"] == "finish" and m["span_id"] not in finish:
                finish[m["span_id"]] = m
        current, enclosing = {}, {}
        for m in rows:
            sid, task = m["span_id"], m["task_id"]
            if m["kind"] == "start" and start.get(sid) is m:
                enclosing[sid] = current.get(task)
                current[task] = sid
            elif m["kind"] == "finish" and finish.get(sid) is m and sid in start:
                current[task] = enclosing[sid]
            elif m["kind"] == "adopt" and sid in start:
                current[task] = sid

        def is_root(sid):
            s = start[sid]
            named = s["name"] is not None and s["name"] != ""
            forced = s["force_new"] if s["force_new"] is not None else named
            return enclosing[sid] is None or forced

        def root_of(sid):
            while not is_root(sid):
                sid = enclosing[sid]
            return sid

        def top_of(sid):
            while enclosing[sid] is not None:
                sid = enclosing[sid]
            return sid

        def config_at(seq):
            best = None
            for c in configs[src]:
                if c["seq"] < seq and (best is None or c["seq"] > best["seq"]):
                    best = c
            return best

        for sid, s in start.items():
            r = root_of(sid)
            rs = start[r]
            trace = rs["trace_id"] if rs["trace_mode"] == "given" else _md5(f"trace:{src}:{rs['seq']}")
            parent = (rs["parent_span_id"] if rs["trace_mode"] == "given" else None) if sid == r \
                else enclosing[sid]
            out_spans[(src, sid)] = (is_root(sid), r, trace, parent)
        for r in [sid for sid in start if is_root(sid)]:
            rs = start[r]
            cfg = config_at(rs["seq"])
            top_cfg = config_at(start[top_of(r)]["seq"])
            if cfg is None or top_cfg is None:
                reason = "no_config"
            elif rs["trace_mode"] == "suppress":
                reason = "suppressed"
            elif cfg["traces_sample_rate"] is None and cfg["sampler"] is None:
                reason = "no_sampler"
            elif cfg["sampler"] is not None:
                reason = "sampler"
            else:
                reason = "rate"
            kept = reason == "rate" and int(_md5(f"{seed}:{src}:{r}")[:8], 16) / 2 ** 32 < cfg[
                "traces_sample_rate"]
            decisions[(src, r)] = (reason, kept)
            steps = []
            for sid in start:
                if out_spans[(src, sid)][1] == r:
                    steps.append((start[sid]["seq"], 1))
                    if sid in finish:
                        steps.append((finish[sid]["seq"], -1))
            total, revision = 0, 0
            for seq, step in sorted(steps):
                total += step
                if total == 0:
                    revision += 1
                    kids = sorted((finish[sid]["seq"], sid) for sid in start
                                  if sid != r and sid in finish and out_spans[(src, sid)][1] == r
                                  and finish[sid]["seq"] <= seq)
                    completions[(src, r, revision)] = (seq, [k for _, k in kids])
    return out_spans, decisions, completions


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_match_model(spark, data_dir, folder):
    base = str(data_dir / folder)
    want_spans, want_decisions, want_completions = model(base)
    got_spans = {(r.source_id, r.span_id): (r.is_root, r.root_span_id, r.trace_id, r.parent_span_id)
                 for r in span_jobs.span_roots(spark, base).collect()}
    assert got_spans == want_spans
    got_decisions = {(r.source_id, r.root_span_id): (r.reason, r.kept)
                     for r in tx_jobs.sampling_decisions(spark, base).collect()}
    assert got_decisions == want_decisions
    got_completions = {(r.source_id, r.root_span_id, r.revision): r.seq
                       for r in span_jobs.transaction_completions(spark, base).collect()}
    assert got_completions == {k: v[0] for k, v in want_completions.items()}
    got_tx = {(r.source_id, r.root_span_id, r.revision): (r.seq, [s.span_id for s in r.spans])
              for r in tx_jobs.transactions(spark, base).collect()}
    kept = {k: v for k, v in want_completions.items() if want_decisions[k[:2]][1]}
    assert got_tx == kept
