"""relaykit: telemetry capture, tracing and delivery jobs as Spark DataFrame operators.

One API call of an instrumented process (a settings change, a tag change, a log call, an exception
capture, a span mark, a server response) is one row of an input table. The operators turn those rows
into routed and tagged events, span trees, sampled and completed transactions, framed envelopes,
compressed archives, a delivery ledger and data-quality reports, for a whole fleet at once.

Subpackages:

- ``sources``: declared input schemas, table readers, the envelope archive sink and its reader.
- ``functions``: column expressions shared by the operators (destination parsing, level names,
  stable ids, time formatting, the sampling draw).
- ``operators``: DataFrame-to-DataFrame building blocks (as-of joins, running sums, tree climbing,
  configs, tags, events, spans, transactions, envelopes, delivery, audits).
- ``plans``: the named jobs and reports, each a function of ``(spark, base_path)``.
- ``streaming``: Structured Streaming versions of the delivery and transaction jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
