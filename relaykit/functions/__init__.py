"""Column expressions shared by the operators. All are built-in Spark expressions (no Python UDFs)."""

from relaykit.functions.core import (
    DSN_PATTERN,
    FAKE_DSN,
    PLATFORM,
    STANDARD_LEVELS,
    dsn_parts,
    dsn_valid,
    envelope_time,
    event_id,
    normalised_level,
    sampling_draw,
    trace_id_for,
    transaction_event_id,
    utf8_bytes,
)

__all__ = [
    "DSN_PATTERN", "FAKE_DSN", "PLATFORM", "STANDARD_LEVELS", "dsn_parts", "dsn_valid",
    "envelope_time", "event_id", "normalised_level", "sampling_draw", "trace_id_for",
    "transaction_event_id", "utf8_bytes",
]
