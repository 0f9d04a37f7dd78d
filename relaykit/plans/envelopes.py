"""Jobs that frame events and transactions as envelopes, merge them into a feed and size it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators.delivery import DEFAULT_CLIENT, build_outbox
from relaykit.operators.envelopes import number_envelopes
from relaykit.plans.chain import Chain

ENVELOPE_OUT = ("source_id", "seq", "event_id", "revision", "kind", "sent_at", "upstream",
                "project_id", "public_key", "body")


def event_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every routed message and error event framed as an envelope."""
    return Chain(spark, base).event_envelopes.select(*ENVELOPE_OUT)


def transaction_envelopes(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Every emitted transaction revision framed as an envelope with trace context and child spans."""
    return Chain(spark, base, seed=seed).transaction_envelopes.select(*ENVELOPE_OUT)


def merged_feed(spark: SparkSession, base: str) -> DataFrame:
    """Event and transaction envelopes in one feed, numbered in capture order per source."""
    p = Chain(spark, base)
    columns = ("seq", "kind", "event_id", "revision", "project_id", "body_bytes")
    # The ids are hexadecimal digests, half as long in binary form.
    short = p.feed.select("source_id", *columns).withColumn("event_id", F.unhex("event_id"))
    with p.buckets():
        return (number_envelopes(short).withColumn("event_id", F.lower(F.hex("event_id")))
                .select("source_id", "position", *columns))


def outbox_requests(spark: SparkSession, base: str, client: str = DEFAULT_CLIENT) -> DataFrame:
    """The delivery requests: address, header parts and payload of every envelope to send."""
    return build_outbox(Chain(spark, base).envelopes, client)


def payload_size_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Envelope body sizes per kind: count, largest and approximate 50th, 90th, 99th percentiles."""
    q = F.percentile_approx("body_bytes", [0.5, 0.9, 0.99], 10000)
    return (Chain(spark, base).feed.groupBy("kind")
            .agg(F.count("*").alias("envelopes"), F.max("body_bytes").alias("max_bytes"),
                 q.alias("q"))
            .select("kind", "envelopes", "max_bytes", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def project_volume(spark: SparkSession, base: str) -> DataFrame:
    """Daily envelopes, sources and bytes routed to each destination project, per kind."""
    return (Chain(spark, base).feed
            .groupBy("project_id", F.to_date("sent_at").alias("day"), "kind")
            .agg(F.count("*").alias("envelopes"), F.count_distinct("source_id").alias("sources"),
                 F.sum("body_bytes").cast("long").alias("bytes")))
