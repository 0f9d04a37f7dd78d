"""Delivery: the outbox of requests to send, and the ledger that reconciles it with responses.

Each envelope is one POST to ``{upstream}/api/{project_id}/envelope/`` with a gzip-encoded body and
an authentication header naming the protocol version, the client, the send time and the public
key. The 'fake' destination sends nothing, so it has no request. Only status 200 counts as
delivered; anything else, or a transport error, is failed; no response yet is pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaykit import __version__
from relaykit.functions import FAKE_DSN, envelope_time

#: Envelope protocol version sent in the authentication header.
PROTOCOL_VERSION = 7

#: Default client name and version sent as user agent and in the authentication header.
DEFAULT_CLIENT = f"relaykit/{__version__}"

LEDGER_STATUSES = ("delivered", "failed", "pending")


def request_url() -> Column:
    return F.format_string("%s/api/%s/envelope/", F.col("upstream"), F.col("project_id"))


def has_request() -> Column:
    """False for envelopes of the 'fake' destination, which are never sent."""
    return F.col("dsn_used") != F.lit(FAKE_DSN)


def build_outbox(feed: DataFrame, client: str = DEFAULT_CLIENT) -> DataFrame:
    """One request per envelope with a real destination: address, header parts and payload."""
    return (feed.where(has_request())
            .select("event_id", F.col("revision").cast("int").alias("revision"),
                    request_url().alias("url"),
                    F.lit("gzip").alias("content_encoding"),
                    F.lit(client).alias("user_agent"),
                    F.lit(PROTOCOL_VERSION).alias("protocol_version"),
                    envelope_time(F.col("sent_at")).alias("auth_timestamp"),
                    "public_key",
                    F.concat(F.col("body"), F.lit("\n")).alias("payload")))


def ledger_status(http_status, has_response):
    return (F.when(~has_response, F.lit("pending"))
            .when(http_status == 200, F.lit("delivered"))
            .otherwise(F.lit("failed")))


def reconcile_deliveries(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The ledger: each request with its response's status, delivered, failed or pending. Further columns of the
    requests follow.

    ``responses`` must hold one row per (event_id, revision). Responses naming no request are
    ignored.
    """
    resp = responses.select("event_id", "revision", F.col("status").alias("http_status"), "error",
                            F.lit(True).alias("__has"))
    return (requests.join(resp, ["event_id", "revision"], "left")
            .select("event_id", "revision",
                    ledger_status(F.col("http_status"), F.coalesce("__has", F.lit(False)))
                    .alias("status"),
                    "http_status", "error", *[c for c in requests.columns if c not in ("event_id", "revision")]))
