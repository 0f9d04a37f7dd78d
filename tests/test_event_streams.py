"""The event streams, restarted after every file: each ends equal to the batch job over all rows."""

import pytest
from pyspark.sql import functions as F

from relaykit.plans import delivery, envelopes, messages
from relaykit.plans.chain import Chain
from relaykit.sources.tables import read_raw
from relaykit.streaming import counts

PARTS = 3


def arrivals(df, key, folder):
    """Writes the rows to a folder in parts, so that captures are torn and some rows come again; yields after each."""
    h = F.pmod(F.xxhash64(*key), F.lit(100))
    for k in range(PARTS):
        df.where((h % PARTS == k) | ((h < 20) & F.lit(k > 0))).write.mode("append").parquet(folder)
        yield k


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return str(data_dir / request.param)


def rows(df, cols):
    return sorted(map(repr, df.select(*cols).collect()))


def test_message_counts(spark, base, tmp_path):
    p, work = Chain(spark, base), str(tmp_path)
    for _ in arrivals(read_raw(spark, base, "logs"), ["source_id", "seq"], f"{work}/logs"):
        counts.start_message_counts_stream(spark, p.configs, p.t.tag_updates, f"{work}/logs", f"{work}/out",
                                           f"{work}/checkpoint").awaitTermination()
    cols = ["level", "environment", "messages"]
    want = messages.message_level_environment_counts(spark, base)
    assert rows(counts.read_message_counts(spark, f"{work}/out"), cols) == rows(want, cols)
    # the same counts from the full tag maps
    full = p.tagged_messages.groupBy("level", F.coalesce(F.col("tags")["environment"], F.lit("(none)")).alias("environment"))
    assert rows(want, cols) == rows(full.agg(F.count("*").alias("messages")), cols)


def test_requests_are_the_sent_envelopes(spark, base):
    p = Chain(spark, base)
    cols = ["event_id", "revision"]
    assert rows(p.requests, cols) == rows(envelopes.outbox_requests(spark, base), cols)
    assert delivery.delivery_status(spark, base).count() == p.requests.count()
