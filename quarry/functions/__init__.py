"""Column expressions: pure ``Column -> Column`` helpers built from Spark's
native functions, so they stay inside whole-stage code generation."""

from quarry.functions.text import (
    byte_find,
    byte_length,
    parse_int,
    render_fields,
    split_on_space,
    tokenize_whitespace,
)
from quarry.functions.weblog import (
    log_day,
    log_hour,
    log_instant,
    log_stamp,
    log_timestamp,
    parse_log_fields,
    referrer_domain,
)
from quarry.functions.packing import date_label, date_parts, lookup, pack_map

__all__ = [
    "byte_find",
    "byte_length",
    "date_label",
    "date_parts",
    "log_day",
    "log_hour",
    "log_instant",
    "log_stamp",
    "log_timestamp",
    "lookup",
    "pack_map",
    "parse_int",
    "parse_log_fields",
    "referrer_domain",
    "render_fields",
    "split_on_space",
    "tokenize_whitespace",
]
