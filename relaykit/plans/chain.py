"""The shared chain of intermediate results that the named jobs draw from.

``Chain(spark, base)`` reads the raw tables of folder ``base`` and builds each intermediate
result lazily, once, as a DataFrame plan: validated configs, tag snapshots, message and error
events, routed and tagged records, spans and their trees, sampling decisions, completions,
transactions and envelopes. A named job takes what it needs; Catalyst prunes the rest.

Results that several later steps read, and that take several shuffles or iterative rounds to
build (tag snapshots, spans, span roots, the envelope feed), are materialised once as Parquet
tables in the shared checkpoint folder. Later steps then read them instead of recomputing
them for every job, and the lineage a lost executor must replay stays short.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaykit.functions import event_id, transaction_event_id
from relaykit.operators import configs as cfg
from relaykit.operators import events as ev
from relaykit.operators import spans as sp
from relaykit.operators import tags as tg
from relaykit.operators import transactions as tx
from relaykit.operators import envelopes as en
from relaykit.operators.delivery import has_request
from relaykit.operators.ordered import UNCUT, any_large, bucket_width, fitting_bits, large_keys
from relaykit.session import ensure_utc, materialise
from relaykit.sources.tables import Tables


class planned(cached_property):
    """An intermediate result whose plan is built with buckets that fit the chain's tables."""

    def __get__(self, chain, owner=None):
        if chain is None or self.attrname in chain.__dict__:
            return super().__get__(chain, owner)
        with chain.buckets():
            return super().__get__(chain, owner)


class Chain:
    def __init__(self, spark: SparkSession, base: str, seed: int = 42, samplers=None, tables: Tables | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.base = base
        self.seed = seed
        self.samplers = samplers or {}
        self.t = tables or Tables(spark, base)

    @cached_property
    def large_sources(self) -> list[str]:
        return large_keys(self.t.orders(), "source_id")

    @cached_property
    def bucket_bits(self) -> int:
        return fitting_bits(self.t.orders(), "source_id", "seq", self.large_sources)

    def buckets(self) -> AbstractContextManager[None]:
        """For joins and sums in order that a job adds to the chain's results."""
        return bucket_width(self.bucket_bits, "source_id", self.large_sources)

    def buckets_within(self, rows: DataFrame, by: list[str]) -> AbstractContextManager[None]:
        """As ``buckets``, for sums and joins by parts of a source. A large source mostly has small ones, which stay whole."""
        if self.large_sources and any_large(rows.where(F.col("source_id").isin(self.large_sources)), by):
            return self.buckets()
        return bucket_width(UNCUT, "source_id", self.large_sources)

    # settings and tags
    @cached_property
    def configs(self) -> DataFrame:
        return cfg.validate_configs(self.t.config_log)

    def materialise(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` to the shared checkpoint folder and returns a plan reading it back."""
        return materialise(df, name)

    @planned
    def snapshots(self) -> DataFrame:
        return self.materialise(tg.tag_snapshots(self.t.tag_updates),
                                "tag-snapshots")

    # messages
    @planned
    def messages(self) -> DataFrame:
        return ev.capture_messages(self.t.logs)

    @planned
    def routed_messages(self) -> DataFrame:
        return cfg.route_records(self.messages, self.configs)

    @planned
    def tagged_messages(self) -> DataFrame:
        return self._route_and_tag(ev.capture_messages(self.t.raw("logs")), own="tags", copies=True)

    @planned
    def whole_messages(self) -> DataFrame:
        """Tagged messages with their attachments."""
        return self._route_and_tag(ev.capture_messages(self.t.raw("logs")), own="tags", copies=True,
                                   payloads=ev.nested_payloads(self.t.attachments))

    def _route_and_tag(self, events: DataFrame, **options) -> DataFrame:
        """An event's id follows from its key, so it isn't shuffled with the event."""
        return (tg.route_and_tag(events.drop("event_id"), self.configs, self.snapshots, **options)
                .withColumn("event_id", event_id(F.col("source_id"), F.col("seq"))))

    # errors
    @planned
    def errors(self) -> DataFrame:
        return ev.capture_exceptions(self.t.exceptions, self.t.frames)

    @planned
    def routed_errors(self) -> DataFrame:
        return self._route_and_tag(self.errors, own=None)

    @planned
    def routed_captures(self) -> DataFrame:
        """Routed error events without frames and tags, for reports that need neither."""
        return cfg.route_records(ev.capture_types(self.t.exceptions), self.configs)

    # spans and transactions
    @planned
    def spans(self) -> DataFrame:
        return self.materialise(sp.pair_spans(self.t.span_marks), "spans")

    @planned
    def parents(self) -> DataFrame:
        # Built from two materialised tables (spans, resolved links) by joins; not stored itself.
        adopts, spans = self.adopt_marks, self.spans
        with self.buckets_within(self.t.raw("span_marks"), ["source_id", "task_id"]):
            return sp.infer_parents(adopts, spans)

    @planned
    def adopt_marks(self) -> DataFrame:
        """Hand-over marks only: the one kind of mark parent inference reads raw (starts and
        finishes come from the paired spans), filtered at the scan."""
        return self.t.where("span_marks", F.col("kind") == "adopt")

    @planned
    def roots(self) -> DataFrame:
        return sp.with_traces(self.materialise(sp.find_roots(self.parents), "span-roots"))

    @planned
    def nesting(self) -> DataFrame:
        return sp.root_nesting(self.roots)

    @planned
    def depths(self) -> DataFrame:
        return sp.span_depths_across(self.roots, self.nesting)

    @planned
    def decisions(self) -> DataFrame:
        return self.materialise(tx.sample_transactions(self.roots, self.configs, self.nesting, seed=self.seed,
                                                       samplers=self.samplers), "decisions")

    @planned
    def completions(self) -> DataFrame:
        roots = self.roots
        marks = roots.select("source_id", "root_span_id", F.explode(F.array("start_seq", "finish_seq")))
        with self.buckets_within(marks, ["source_id", "root_span_id"]):
            return self.materialise(tx.find_completions(roots), "completions")

    @planned
    def transactions(self) -> DataFrame:
        return tx.assemble_transactions(self.roots, self.completions, self.decisions)

    @planned
    def latest_transactions(self) -> DataFrame:
        """Only the last revision of each transaction; earlier ones are never assembled."""
        return tx.assemble_transactions(self.roots, tx.last_completions(self.completions), self.decisions)

    # envelopes
    @planned
    def event_envelopes(self) -> DataFrame:
        return en.encode_events(self.whole_messages, self.routed_errors)

    @planned
    def transaction_envelopes(self) -> DataFrame:
        return en.encode_transactions(self.transactions, self.configs, self.snapshots)

    @planned
    def envelopes(self) -> DataFrame:
        return en.merge_envelopes(self.event_envelopes, self.transaction_envelopes)

    @planned
    def requests(self) -> DataFrame:
        """Event id and revision of every envelope that is sent. No event or transaction is built for it."""
        captures = self.t.logs.select("source_id", "seq").unionByName(
            self.t.raw("exceptions").select("source_id", "seq").distinct())
        events = captures.select("source_id", "seq", event_id(F.col("source_id"), F.col("seq")).alias("event_id"),
                                 F.lit(1).alias("revision"))
        kept = self.decisions.where("kept").select(
            "source_id", "root_span_id", transaction_event_id(F.col("source_id"), F.col("start_seq")).alias("event_id"))
        done = self.completions.join(kept, ["source_id", "root_span_id"]).select(*events.columns)
        return (cfg.route_records(events.unionByName(done), self.configs).where(has_request())
                .select("event_id", "revision"))

    @planned
    def framed(self) -> DataFrame:
        """The envelopes with their bodies, materialised, for jobs that write them more than once."""
        return self.materialise(self.envelopes, "framed")

    @planned
    def feed(self) -> DataFrame:
        """The envelopes without their bodies, materialised: all that delivery reports read."""
        return self.materialise(self.envelopes.drop("body"), "feed")
