"""Jobs that reconcile delivery requests with server responses and report delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.operators.delivery import has_request, reconcile_deliveries, request_url
from relaykit.plans.chain import Chain


def delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """The ledger of delivered, failed and pending requests."""
    p = Chain(spark, base)
    return reconcile_deliveries(p.requests, p.t.responses)


def _sent(p: Chain) -> DataFrame:
    """The envelopes that are sent, without their bodies."""
    return p.feed.where(has_request())


def _with_feed(p: Chain) -> DataFrame:
    sent = _sent(p).select("event_id", "revision", "source_id", "project_id", "sent_at", "body_bytes")
    return reconcile_deliveries(sent, p.t.responses)


def delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily delivered, failed and pending requests and payload bytes per destination project."""
    j = _with_feed(Chain(spark, base))
    st = F.col("status")
    return (j.groupBy("project_id", F.to_date("sent_at").alias("day"))
            .agg(F.count_if(st == "delivered").alias("delivered"),
                 F.count_if(st == "failed").alias("failed"),
                 F.count_if(st == "pending").alias("pending"),
                 F.sum(F.col("body_bytes") + F.lit(1)).cast("long").alias("bytes"),
                 F.count("*").alias("__n"))
            .withColumn("success_rate", F.col("delivered").cast("double") / F.col("__n"))
            .drop("__n"))


def orphan_responses(spark: SparkSession, base: str) -> DataFrame:
    """Responses that match no request the fleet produced."""
    p = Chain(spark, base)
    return (p.t.responses.join(p.requests, ["event_id", "revision"], "left_anti")
            .select("event_id", "revision", "status", "error"))


def undelivered_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The resend list: failed and pending requests with their target, reason and size."""
    p = Chain(spark, base)
    sent = _sent(p).select("event_id", "revision", request_url().alias("url"),
                               (F.col("body_bytes") + 1).alias("payload_bytes"))
    ledger = reconcile_deliveries(sent, p.t.responses).where(F.col("status") != "delivered")
    reason = (F.when(F.col("status") == "pending", F.lit("no_response"))
              .when(F.col("http_status").isNull(), F.lit("transport"))
              .otherwise(F.concat(F.lit("http_"), F.col("http_status").cast("string"))))
    return ledger.select("event_id", "revision", "url", reason.alias("reason"), "payload_bytes")


def throttled_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per source and day, requests the server throttled (429) or rejected as too large (413)."""
    j = _with_feed(Chain(spark, base))
    return (j.groupBy("source_id", F.to_date("sent_at").alias("day"))
            .agg(F.count_if(F.col("http_status") == 429).alias("throttled"),
                 F.count_if(F.col("http_status") == 413).alias("too_large"),
                 F.count("*").alias("requests"))
            .where((F.col("throttled") > 0) | (F.col("too_large") > 0)))
