"""Validating parsers for raw behaviour CSV lines and access-log lines.

Both parsers are pure column expressions (split, regex, try_cast,
try_to_timestamp), so a scan of raw lines stays JVM-side and vectorised. Each
returns a struct with a ``reason`` (null when the line is accepted) and the
typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a behaviour CSV field: space, tab, carriage return.
FIELD_PAD = " \t\r"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
BLANK_LINE = r"^\s*\z"

# Access-log time token dd/MM/yyyy:HH:mm:ss and zone offset token +hhmm / -hhmm.
LOG_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_OFFSET_TEXT = r"^[+-][0-9]{4}\z"
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss Z"

BEHAVIOR_FIELDS = 5
ACCESS_TOKENS = 7


def _field(parts: Column, i: int) -> Column:
    return F.btrim(F.get(parts, i), F.lit(FIELD_PAD))


def _number_check(text: Column, type_name: str) -> Column:
    """Null if ``text`` is an integer fitting ``type_name``; else the reject reason."""
    return (
        F.when(~text.rlike(INTEGER_TEXT), F.lit("bad_number"))
        .when(text.try_cast(type_name).isNull(), F.lit("out_of_range"))
    )


def behavior_fields(line: Column) -> Column:
    """The comma-separated fields of a behaviour line, empty ones kept."""
    return F.split(line, ",", -1)


def parse_behavior_line(line: Column, parts: Column | None = None) -> Column:
    """Parse ``user_id,item_id,category_id,behavior,ts[,...]``.

    ``parts`` is :func:`behavior_fields` of the line; pass it as a column
    computed once in an earlier projection so the split is not repeated for
    every check and field.

    Fields 0, 1, 2 and 4 must be signed decimal integers after trimming spaces,
    tabs and carriage returns, fitting BIGINT (INT for the category). Field 3 is
    kept exactly as written. Extra fields are ignored. The first failing check
    names the reason: empty, too_few_fields, then bad_number / out_of_range for
    the first bad field in the order 0, 1, 2, 4.
    """
    if parts is None:
        parts = behavior_fields(line)
    user, item, category, ts = (_field(parts, i) for i in (0, 1, 2, 4))
    reason = F.coalesce(
        F.when(line.rlike(BLANK_LINE), F.lit("empty")),
        F.when(F.size(parts) < BEHAVIOR_FIELDS, F.lit("too_few_fields")),
        _number_check(user, "bigint"),
        _number_check(item, "bigint"),
        _number_check(category, "int"),
        _number_check(ts, "bigint"),
    )
    ok = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(ok, user.try_cast("bigint")).alias("user_id"),
        F.when(ok, item.try_cast("bigint")).alias("item_id"),
        F.when(ok, category.try_cast("int")).alias("category_id"),
        F.when(ok, F.get(parts, 3)).alias("behavior"),
        F.when(ok, ts.try_cast("bigint")).alias("ts"),
    )


def _offset_seconds(token: Column) -> Column:
    """Signed offset of a valid ``+hhmm`` token in seconds; null if out of range."""
    hh = F.substring(token, 2, 2).cast("int")
    mm = F.substring(token, 4, 2).cast("int")
    sign = F.when(F.substring(token, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return F.when(
        token.rlike(LOG_OFFSET_TEXT) & (hh <= 14) & (mm <= 59),
        sign * (hh * 3600 + mm * 60),
    )


def log_local_seconds(token: Column) -> Column:
    """Epoch seconds of a ``dd/MM/yyyy:HH:mm:ss`` wall-clock reading taken as UTC.

    Null unless the token has exactly that shape and names a real calendar date
    and a time from 00:00:00 to 23:59:59 (the parser resolves strictly).
    """
    parsed = F.try_to_timestamp(F.concat(token, F.lit(" +0000")), F.lit(LOG_TIME_PATTERN))
    return F.when(token.rlike(LOG_TIME_TEXT), F.unix_seconds(parsed))


def _tok(toks: Column, i: int) -> Column:
    return F.get(toks, i)


def access_tokens(line: Column) -> Column:
    """The tokens of an access-log line, split at every single space."""
    return F.split(line, " ", -1)


def parse_access_line(line: Column, toks: Column | None = None) -> Column:
    """Parse ``ip user - dd/MM/yyyy:HH:mm:ss +hhmm METHOD URL[ ...]``.

    ``toks`` is :func:`access_tokens` of the line, best computed once in an
    earlier projection.

    Tokens are split at every single space. Tokens 0, 1, 5 and 6 must be
    non-empty. The event time is the local time minus its zone offset. Reasons:
    empty, too_few_tokens, empty_token, bad_time.
    """
    if toks is None:
        toks = access_tokens(line)
    local = log_local_seconds(_tok(toks, 3))
    offset = _offset_seconds(_tok(toks, 4))
    reason = F.coalesce(
        F.when(line.rlike(BLANK_LINE), F.lit("empty")),
        F.when(F.size(toks) < ACCESS_TOKENS, F.lit("too_few_tokens")),
        F.when(
            (_tok(toks, 0) == "") | (_tok(toks, 1) == "") | (_tok(toks, 5) == "") | (_tok(toks, 6) == ""),
            F.lit("empty_token"),
        ),
        F.when(local.isNull() | offset.isNull(), F.lit("bad_time")),
    )
    ok = reason.isNull()
    return F.struct(
        reason.alias("reason"),
        F.when(ok, _tok(toks, 0)).alias("ip"),
        F.when(ok, _tok(toks, 1)).alias("user_id"),
        F.when(ok, F.timestamp_seconds(local - offset)).alias("event_time"),
        F.when(ok, _tok(toks, 5)).alias("method"),
        F.when(ok, _tok(toks, 6)).alias("url"),
    )
