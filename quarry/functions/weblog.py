"""Field extraction from combined-format access-log lines.

A line is cut at every single space (see ``split_on_space``); fields are taken
by token position, so a doubled space shifts the fields after it, exactly as a
positional log parser does.  Tokens (0-based): 0 address, 1 ident user,
3 ``[time``, 4 zone, 6 request path, 8 status, 9 bytes, 10 referrer,
11 and 12 the first two words of the agent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import parse_int, split_on_space

# Minimum number of tokens for a line to carry all fields.
MIN_TOKENS = 12

# Wall-clock log time ``d/MMM/yyyy:HH:mm:ss``: one- or two-digit day,
# English month abbreviation (any case), four-digit year, 24-hour clock.  The
# zone offset is a separate token and is not applied.
LOG_TIME_SHAPE = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# English month abbreviations in calendar order (upper case).
MONTHS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]


def log_fields_from_tokens(tokens: Column | str, status: Column | str | None = None) -> list[Column]:
    """Columns of a parsed log line from its single-space ``tokens``.

    Returns ``remote_addr, remote_user, time_local, request, status,
    body_bytes_sent, http_referer, http_user_agent, n_tokens, valid``; all
    fields are NULL when there are fewer than 12 tokens.  ``valid`` holds
    when there are at least 12 tokens and the status is an integer below 400.
    Pass ``status`` when it is already a column, so it is parsed once.
    """
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    n = F.size(tokens)
    full = n >= MIN_TOKENS

    def tok(i: int) -> Column:
        return F.get(tokens, i)

    def field(c: Column) -> Column:
        return F.when(full, c)

    if status is None:
        status = field(parse_int(tok(8), "int"))
    elif isinstance(status, str):
        status = F.col(status)
    agent = F.when(n == MIN_TOKENS, tok(11)).otherwise(F.concat_ws(" ", tok(11), tok(12)))
    return [
        field(tok(0)).alias("remote_addr"),
        field(tok(1)).alias("remote_user"),
        field(F.substring(tok(3), 2, 1 << 30)).alias("time_local"),
        field(tok(6)).alias("request"),
        status.alias("status"),
        field(parse_int(tok(9), "bigint")).alias("body_bytes_sent"),
        field(tok(10)).alias("http_referer"),
        field(agent).alias("http_user_agent"),
        n.alias("n_tokens"),
        (full & status.isNotNull() & (status < 400)).alias("valid"),
    ]


def log_status(tokens: Column | str) -> Column:
    """HTTP status (token 8) as int, NULL unless a full line holds an integer."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.when(F.size(tokens) >= MIN_TOKENS, parse_int(F.get(tokens, 8), "int"))


def parse_log_fields(line: Column | str) -> list[Column]:
    """Columns of a parsed log line (see ``log_fields_from_tokens``)."""
    line = F.col(line) if isinstance(line, str) else line
    return log_fields_from_tokens(split_on_space(line))


def _time_fields(time_local: Column | str) -> tuple[Column, dict[str, Column]]:
    """``(ok, fields)`` of a log time; ``fields`` holds the text of ``year``,
    ``month`` (two digits), ``day`` (two digits), ``hour``, ``minute`` and
    ``second``, and their integer values under ``*_n``.

    ``ok`` holds for a well-formed, real calendar date and clock time.  The
    fields are cut from the text at fixed offsets after the day, so no time
    zone and no per-row formatter is involved.
    """
    c = F.col(time_local) if isinstance(time_local, str) else time_local
    shaped = c.rlike(LOG_TIME_SHAPE)
    day_text = F.substring_index(c, "/", 1)
    off = F.length(day_text)

    def cut(start: int, length: int) -> Column:
        return c.substr(off + F.lit(start), F.lit(length))

    month_n = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(cut(2, 3))).cast("int")
    fields = {
        "year": cut(6, 4),
        "month": F.lpad(month_n.cast("string"), 2, "0"),
        "day": F.lpad(day_text, 2, "0"),
        "hour": cut(11, 2),
        "minute": cut(14, 2),
        "second": cut(17, 2),
    }
    numbers = {
        "year_n": fields["year"].try_cast("int"),
        "month_n": month_n,
        "day_n": day_text.try_cast("int"),
        "hour_n": fields["hour"].try_cast("int"),
        "minute_n": fields["minute"].try_cast("int"),
        "second_n": fields["second"].try_cast("int"),
    }
    parts = [numbers[k] for k in ("year_n", "month_n", "day_n", "hour_n", "minute_n", "second_n")]
    real = F.try_make_timestamp_ntz(*parts).isNotNull() & (numbers["second_n"] < 60)
    ok = F.coalesce(shaped & (month_n > 0) & real, F.lit(False))
    return ok, {**fields, **numbers}


def _parts(f: dict[str, Column]) -> list[Column]:
    return [f[k] for k in ("year_n", "month_n", "day_n", "hour_n", "minute_n", "second_n")]


def log_timestamp(time_local: Column | str) -> Column:
    """The log time as a zone-free ``timestamp_ntz``; impossible dates and
    malformed text give NULL."""
    ok, f = _time_fields(time_local)
    return F.when(ok, F.try_make_timestamp_ntz(*_parts(f)))


def log_instant(time_local: Column | str) -> Column:
    """The log's wall-clock time read as UTC, as a ``timestamp`` instant."""
    ok, f = _time_fields(time_local)
    return F.when(ok, F.try_make_timestamp(*_parts(f), F.lit("UTC")))


def log_hour(time_local: Column | str) -> Column:
    """Hour label ``yyyyMMddHH`` of the log time, or NULL."""
    ok, f = _time_fields(time_local)
    return F.when(ok, F.concat(f["year"], f["month"], f["day"], f["hour"]))


def log_day(time_local: Column | str) -> Column:
    """Day label ``yyyyMMdd`` of the log time, or NULL."""
    ok, f = _time_fields(time_local)
    return F.when(ok, F.concat(f["year"], f["month"], f["day"]))


def log_stamp(time_local: Column | str) -> Column:
    """Log time reformatted as ``yyyy.MM.dd:HH:mm:ss``, or NULL."""
    ok, f = _time_fields(time_local)
    return F.when(
        ok,
        F.concat(
            f["year"], F.lit("."), f["month"], F.lit("."), f["day"], F.lit(":"),
            f["hour"], F.lit(":"), f["minute"], F.lit(":"), f["second"],
        ),
    )


def referrer_domain(referer: Column | str) -> Column:
    """Referring domain of a quoted referrer field.

    Under 8 characters the field is returned unchanged (``"-"`` stays with its
    quotes).  Otherwise every double quote, ``http://`` and ``https://`` is
    removed, and the text is cut before the first ``/`` unless that slash is
    the first character.  Ports, case and user info are kept.
    """
    r = F.col(referer) if isinstance(referer, str) else referer
    stripped = F.replace(
        F.replace(F.replace(r, F.lit('"'), F.lit("")), F.lit("http://"), F.lit("")),
        F.lit("https://"),
        F.lit(""),
    )
    slash = F.instr(stripped, "/")
    cut = F.when(slash > 1, F.substring_index(stripped, "/", 1)).otherwise(stripped)
    return F.when(F.length(r) < 8, r).otherwise(cut)
