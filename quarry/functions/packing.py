"""Array and map packing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(ts: Column | str) -> Column:
    """``[year, month, day]`` of a timestamp's UTC date as ``array<int>``.

    The date comes from the epoch day, so the session time zone plays no
    part.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
    return F.array(F.year(day), F.month(day), F.dayofmonth(day))


def date_label(parts: Column | str) -> Column:
    """Label ``year=Y,month=M,date=D`` from a ``[y, m, d]`` array, unpadded."""
    p = F.col(parts) if isinstance(parts, str) else parts
    return F.format_string("year=%d,month=%d,date=%d", F.get(p, 0), F.get(p, 1), F.get(p, 2))


def pack_map(fields: dict[str, Column | str]) -> Column:
    """A ``map<string,string>`` of the given fields; NULL values stay entries."""
    kv = []
    for key, c in fields.items():
        kv += [F.lit(key), (F.col(c) if isinstance(c, str) else c).cast("string")]
    return F.create_map(*kv)


def lookup(m: Column | str, key: str) -> Column:
    """Value for ``key`` in map ``m``; NULL (never an error) when absent."""
    mc = F.col(m) if isinstance(m, str) else m
    return F.try_element_at(mc, F.lit(key))
