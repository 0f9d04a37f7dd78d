"""Per-row helpers as Spark column expressions.

They run inside whole-stage code generation, so every operator that uses them stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Destination string: protocol://public_key@host[:port]/project. Protocol, key and project are runs
# of ASCII letters, digits or underscores; the host may also hold dots and ends in an optional port.
# The match is unanchored and the first one counts.
DSN_PATTERN = r"([A-Za-z0-9_]+)://([A-Za-z0-9_]+)@([A-Za-z0-9_.]+(?::[0-9]+)?)/([A-Za-z0-9_]+)"

#: The literal destination that frames envelopes but sends nothing.
FAKE_DSN = "fake"

#: Level names a destination understands without normalisation.
STANDARD_LEVELS = ("debug", "info", "warning", "error", "fatal")

#: Platform written into every event and transaction body.
PLATFORM = "julia"


def dsn_valid(dsn: Column) -> Column:
    """True when the text is exactly 'fake' or holds a destination match anywhere."""
    return (dsn == F.lit(FAKE_DSN)) | dsn.rlike(DSN_PATTERN)


def dsn_parts(dsn: Column) -> dict[str, Column]:
    """upstream ('protocol://host[:port]'), project_id and public_key of a destination string.

    'fake' gives three empty strings; text without a match gives nulls.
    """
    fake = dsn == F.lit(FAKE_DSN)
    ok = dsn.rlike(DSN_PATTERN)

    def part(expr: Column) -> Column:
        return F.when(fake, F.lit("")).when(ok, expr)

    upstream = F.concat(F.regexp_extract(dsn, DSN_PATTERN, 1), F.lit("://"),
                        F.regexp_extract(dsn, DSN_PATTERN, 3))
    return {
        "upstream": part(upstream),
        "project_id": part(F.regexp_extract(dsn, DSN_PATTERN, 4)),
        "public_key": part(F.regexp_extract(dsn, DSN_PATTERN, 2)),
    }


def normalised_level(log_level: Column, level_text: Column) -> Column:
    """The level a message is sent with.

    A free level text wins unchanged. Otherwise the level object's name: 'Warn' becomes 'warning',
    any other name its lower-case form, and no level at all is 'info'.
    """
    from_object = F.when(log_level == "Warn", F.lit("warning")).otherwise(F.lower(log_level))
    return F.coalesce(level_text, from_object, F.lit("info"))


def _md5_key(prefix: str, *parts: Column) -> Column:
    pieces: list[Column] = [F.lit(prefix)]
    for p in parts:
        pieces += [F.lit(":"), p.cast("string")]
    return F.md5(F.concat(*pieces))


def event_id(source_id: Column, seq: Column) -> Column:
    """Stable 32-hex-digit id of a log or exception capture: md5 of 'event:{source_id}:{seq}'."""
    return _md5_key("event", source_id, seq)


def transaction_event_id(source_id: Column, root_start_seq: Column) -> Column:
    """Stable id of a transaction, equal across its revisions: md5 of 'transaction:{source}:{seq}'."""
    return _md5_key("transaction", source_id, root_start_seq)


def trace_id_for(source_id: Column, root_start_seq: Column) -> Column:
    """Fresh trace id of a root that was given none: md5 of 'trace:{source_id}:{start_seq}'."""
    return _md5_key("trace", source_id, root_start_seq)


def sampling_draw(seed: Column | int, source_id: Column, root_span_id: Column) -> Column:
    """Repeatable uniform draw in [0, 1) for one root.

    The first 8 hex digits of md5('{seed}:{source_id}:{root_span_id}') read as an unsigned integer,
    divided by 2^32.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), source_id, F.lit(":"), root_span_id))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def envelope_time(ts: Column) -> Column:
    """UTC text 'yyyy-MM-ddTHH:mm:ss.SSSZ', with the fraction dropped on a whole second.

    Relies on a UTC session (see ``relaykit.session.ensure_utc``).
    """
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    return F.regexp_replace(text, r"\.000Z$", "Z")


def utf8_bytes(text: Column) -> Column:
    """Length of a text in UTF-8 bytes (not characters)."""
    return F.octet_length(text).cast("bigint")
