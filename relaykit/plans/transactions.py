"""Jobs over sampled and completed transactions, and the latency and sampling reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaykit.operators import transactions as tx
from relaykit.operators.configs import release_stretches
from relaykit.operators.ordered import asof_join
from relaykit.operators.samples import compare_samples
from relaykit.plans.chain import Chain


def _seconds(end, start):
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1e6)


def sampling_decisions(spark: SparkSession, base: str, seed: int = 42, samplers=None) -> DataFrame:
    """One repeatable keep-or-drop decision per transaction root, with its reason."""
    return (Chain(spark, base, seed=seed, samplers=samplers).decisions
            .select("source_id", "root_span_id", "start_seq", "reason", "kept"))


def transactions(spark: SparkSession, base: str, seed: int = 42, samplers=None) -> DataFrame:
    """One nested row per completion of a kept root: the root and its finished descendants."""
    return tx.transaction_rows(Chain(spark, base, seed=seed, samplers=samplers).transactions)


def _latest(p: Chain) -> DataFrame:
    return (tx.transaction_rows(p.latest_transactions)
            .select("source_id", "root_span_id", "event_id",
                    F.col("revision").alias("revisions"), "name", "trace_id", "start_timestamp",
                    "timestamp", F.size("spans").cast("int").alias("child_count")))


def latest_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The last revision of every emitted transaction."""
    return _latest(Chain(spark, base))


def reopened_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Transactions emitted more than once because a task reopened them after completion."""
    t = Chain(spark, base).transactions
    first_last = (t.groupBy("source_id", "root_span_id", "event_id")
                  .agg(F.count("*").cast("int").alias("revisions"),
                       F.min_by(F.struct("seq", F.size("spans").alias("n")), "revision").alias("f"),
                       F.max_by(F.struct("seq", F.size("spans").alias("n")), "revision").alias("l")))
    return (first_last.where(F.col("revisions") >= 2)
            .select("source_id", "root_span_id", "event_id", "revisions",
                    F.col("f.seq").alias("first_seq"), F.col("l.seq").alias("last_seq"),
                    (F.col("l.n") - F.col("f.n")).cast("int").alias("added")))


def split_trace_sampling(spark: SparkSession, base: str) -> DataFrame:
    """Traces whose transactions were sampled differently, leaving partial traces behind."""
    p = Chain(spark, base)
    roots = p.roots.where(F.col("is_root")).select(
        "source_id", F.col("span_id").alias("root_span_id"), "trace_id")
    d = p.decisions.join(roots, ["source_id", "root_span_id"], "inner")
    return (d.groupBy("trace_id")
            .agg(F.count_if(F.col("kept")).alias("kept"), F.count_if(~F.col("kept")).alias("dropped"),
                 F.count_distinct("source_id").alias("sources"))
            .where((F.col("kept") > 0) & (F.col("dropped") > 0)))


def sampling_rate_check(spark: SparkSession, base: str) -> DataFrame:
    """Achieved keep ratio per source and configured rate, over rate-based decisions."""
    d = Chain(spark, base).decisions.where(F.col("reason") == "rate")
    return (d.groupBy("source_id", "rate")
            .agg(F.count("*").alias("roots"), F.count_if(F.col("kept")).alias("kept"))
            .withColumn("achieved", F.col("kept").cast("double") / F.col("roots")))


def transaction_duration_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Per transaction name: count and approximate 50th, 95th and 99th percentile durations."""
    lt = _latest(Chain(spark, base))
    d = _seconds(F.col("timestamp"), F.col("start_timestamp"))
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], 10000)
    return (lt.groupBy("name").agg(F.count("*").alias("transactions"), q.alias("q"))
            .select("name", "transactions", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def slowest_transactions(spark: SparkSession, base: str, top: int = 100) -> DataFrame:
    """The slowest emitted transactions fleet-wide, ranked, for latency triage."""
    lt = _latest(Chain(spark, base)).withColumn(
        "duration_s", _seconds(F.col("timestamp"), F.col("start_timestamp")))
    order = [F.col("duration_s").desc(), F.col("source_id").asc(), F.col("root_span_id").asc()]
    best = lt.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "source_id", "root_span_id", "name", "duration_s", "child_count")


def transaction_op_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Where the time of emitted transactions goes: per transaction name and child span operation,
    the child spans in the last revision of each transaction and their total and longest
    duration in seconds. The spans of one transaction are exploded from its row, so the work
    spreads with the transactions."""
    rows = tx.transaction_rows(Chain(spark, base).latest_transactions)
    child = F.explode("spans").alias("c")
    d = _seconds(F.col("c.timestamp"), F.col("c.start_timestamp"))
    return (rows.select("name", child)
            .groupBy("name", F.col("c.op").alias("op"))
            .agg(F.count("*").alias("spans"), F.sum(d).alias("total_s"), F.max(d).alias("max_s")))


def late_finish_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source, spans whose first finish came after their transaction was first emitted."""
    p = Chain(spark, base)
    kept = p.decisions.where("kept").select("source_id", "root_span_id")
    first = (p.completions.where("revision = 1").join(kept, ["source_id", "root_span_id"], "left_semi")
             .select("source_id", "root_span_id", F.col("seq").alias("first_seq")))
    spans = p.roots.select("source_id", "root_span_id", "finish_seq", "timestamp")
    # The mark that completes a transaction is the first finish of one of its spans.
    marks = (spans.join(first, ["source_id", "root_span_id"]).groupBy("source_id", "root_span_id")
             .agg(F.max(F.when(F.col("finish_seq") == F.col("first_seq"), F.col("timestamp"))).alias("emitted_at"),
                  F.count_if(F.col("finish_seq") > F.col("first_seq")).alias("late")))
    late = (spans.join(first, ["source_id", "root_span_id"]).where(F.col("finish_seq") > F.col("first_seq"))
            .groupBy("source_id", "root_span_id").agg(F.max("timestamp").alias("last_finish")))
    return (marks.join(late, ["source_id", "root_span_id"], "left").groupBy("source_id")
            .agg(F.sum("late").alias("late_spans"), F.count_if(F.col("late") > 0).alias("transactions"),
                 F.count("*").alias("emitted"),
                 F.max(_seconds(F.col("last_finish"), F.col("emitted_at"))).alias("max_delay_s"))
            .where("late_spans > 0"))


def release_latency_regressions(spark: SparkSession, base: str) -> DataFrame:
    """Durations of the transactions of each name under a release against those under the release that the same
    sources ran before, whether sampled or not.

    A transaction counts for its own release and, where another one followed in its source, as what that one is
    compared with.
    """
    p = Chain(spark, base)
    stretches = release_stretches(p.configs)
    after = stretches.where("has_previous").select(
        "source_id", (F.col("stretch") - 1).alias("stretch"), F.struct("release").alias("next")).distinct()
    history = stretches.join(after, ["source_id", "stretch"], "left")
    configured = p.decisions.where("reason <> 'no_config'").select("source_id", F.col("root_span_id").alias("span_id"))
    finished = (p.roots.where(F.col("is_root") & F.col("finish_seq").isNotNull())
                .join(configured, ["source_id", "span_id"], "left_semi")
                .select("source_id", "start_seq", "name",
                        (F.unix_micros("timestamp") - F.unix_micros("start_timestamp")).alias("duration")))
    placed = asof_join(finished, history, ["source_id"], "start_seq", "config_seq",
                       ["release", "previous_release", "has_previous", "next"], how="inner")
    side = lambda release, previous, newer: F.struct(
        release.alias("release"), previous.alias("previous_release"), F.lit(newer).alias("newer"))
    sides = F.array_compact(F.array(
        F.when(F.col("has_previous"), side(F.col("release"), F.col("previous_release"), True)),
        F.when(F.col("next").isNotNull(), side(F.col("next")["release"], F.col("release"), False))))
    compared = compare_samples(placed.select("name", "duration", F.explode(sides).alias("s")).select("name", "duration", "s.*"),
                               ["name", "release", "previous_release"], "duration", "newer")
    return compared.select("name", "release", "previous_release", F.col("newer_count").alias("transactions"),
                           F.col("older_count").alias("previous_transactions"), (F.col("newer_median") / 1e6).alias("median_s"),
                           (F.col("older_median") / 1e6).alias("previous_median_s"), F.col("greater_share").alias("slower_share"))
