"""Web access-log operators: parsing, valid hits and the five KPIs.

Input is a DataFrame of raw lines with a delivery id (``line_id``, ``line``).
A line delivered twice carries the same id and counts once.  Every operator
filters and projects before it de-duplicates, so only the columns a KPI needs
cross the shuffle, and the de-duplication shuffle is keyed on the uniformly
spread ``line_id`` rather than on the skewed page or client keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import split_on_space
from quarry.functions.weblog import (
    MIN_TOKENS,
    log_day,
    log_fields_from_tokens,
    log_hour,
    log_instant,
    log_stamp,
    log_status,
    log_timestamp,
    referrer_domain,
)
from quarry.operators.common import broadcast_if_small, top_k, top_k_per_group

RECORD_COLUMNS = [
    "line_id",
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
]


def parse_log(lines: DataFrame, keep_line: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One parsed record per input row (no de-duplication).

    Adds the fields of ``log_fields_from_tokens`` (with ``n_tokens`` and
    ``valid``);
    ``keep_line`` also keeps the raw ``line`` and ``keep`` other input columns.
    """
    extra = (["line"] if keep_line else []) + list(keep or [])
    # The tokens come out of a one-element generator: filters on the parsed
    # fields cannot be pushed beneath it, so each line is split exactly once
    # instead of once per field referenced by a filter.
    tokens = lines.select("line_id", *extra, F.explode(F.array(split_on_space("line"))).alias("_tokens"))
    status = tokens.select("*", log_status("_tokens").alias("_status"))
    return status.select("line_id", *extra, *log_fields_from_tokens("_tokens", "_status"))


def one_per_line_id(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies.

    Rows with equal ``line_id`` are exact copies, so after projection they
    are equal rows: a hash ``distinct`` on the few projected columns removes
    them (partially, per task, before the shuffle).
    """
    return df.distinct()


def derive(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns through a one-row generator.

    Filters on these columns cannot be pushed beneath the generator, so a
    large expression (such as the log-time parse) is evaluated once per row,
    after the de-duplication, instead of being inlined into every filter.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def allowlist_pages(allowlist: DataFrame, distinct: bool = False) -> DataFrame:
    """The allow-list as a ``request`` column, broadcast after a size check."""
    pages = allowlist.select(F.col("page").alias("request"))
    return broadcast_if_small(pages.distinct() if distinct else pages)


def valid_hits(
    lines: DataFrame, columns: list[str] | None = None, allowlist: DataFrame | None = None
) -> DataFrame:
    """Valid hits, one per distinct ``line_id``.

    A hit is valid with at least 12 tokens and an integer status below 400.
    With ``allowlist`` only requests equal (byte for byte) to a listed page
    are kept; the list is joined as a broadcast semi-join before the
    de-duplication, so unlisted hits never reach the shuffle.
    """
    cols = columns or RECORD_COLUMNS[1:]
    hits = parse_log(lines).where("valid")
    if allowlist is not None:
        hits = hits.join(allowlist_pages(allowlist), "request", "left_semi")
    return one_per_line_id(hits.select("line_id", *cols))


def with_tokens_at_least(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Parsed columns for distinct lines with at least 12 tokens."""
    parsed = parse_log(lines).where(F.col("n_tokens") >= MIN_TOKENS)
    return one_per_line_id(parsed.select("line_id", *columns))


def time_buckets(lines: DataFrame) -> DataFrame:
    """``line_id, time_local, hour, stamp`` for every distinct full line."""
    base = with_tokens_at_least(lines, ["time_local"])
    return derive(base, {"hour": log_hour("time_local"), "stamp": log_stamp("time_local")})


def referrer_domains_per_line(lines: DataFrame) -> DataFrame:
    """``line_id, http_referer, domain`` for every distinct full line."""
    base = with_tokens_at_least(lines, ["http_referer"])
    return base.select("line_id", "http_referer", referrer_domain("http_referer").alias("domain"))


def page_views(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Valid hits per allow-listed page: ``request, views``."""
    hits = valid_hits(lines, ["request"], allowlist)
    return hits.groupBy("request").agg(F.count(F.lit(1)).alias("views"))


def unique_ips(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Exact distinct client addresses per allow-listed page.

    Copies of a line carry the same address, so no line de-duplication is
    needed: the distinct count is aggregated partially on (page, address)
    before the shuffle.
    """
    hits = parse_log(lines).where("valid").join(allowlist_pages(allowlist), "request", "left_semi")
    return hits.groupBy("request").agg(F.count_distinct("remote_addr").alias("unique_ips"))


# log2 of the number of HLL buckets; 2^14 buckets give about 0.8% standard
# error, and small sets are counted exactly in the sketch's list mode.
HLL_LG_K = 14


def unique_ips_sketch(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Mergeable HLL sketches of client addresses per allow-listed page."""
    hits = parse_log(lines).where("valid").join(allowlist_pages(allowlist), "request", "left_semi")
    return hits.groupBy("request").agg(F.hll_sketch_agg("remote_addr", HLL_LG_K).alias("sketch"))


def unique_ips_approx(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Estimated distinct client addresses per allow-listed page."""
    sketches = unique_ips_sketch(lines, allowlist)
    return sketches.select("request", F.hll_sketch_estimate("sketch").cast("double").alias("unique_ips_est"))


def daily_unique_ips(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """``day, request, unique_ips, hits``: distinct client addresses and
    valid hits per logged day and allow-listed page.  Hits whose time does
    not parse are left out; copies of a line count once."""
    listed = valid_hits(lines, ["remote_addr", "request", "time_local"], allowlist)
    hits = derive(listed, {"day": log_day("time_local")})
    return (
        hits.where(F.col("day").isNotNull())
        .groupBy("day", "request")
        .agg(F.count_distinct("remote_addr").alias("unique_ips"), F.count(F.lit(1)).alias("hits"))
    )


def hourly_views(lines: DataFrame) -> DataFrame:
    """Valid hits per logged wall-clock hour ``yyyyMMddHH``."""
    hits = derive(valid_hits(lines, ["time_local"]), {"hour": log_hour("time_local")})
    return hits.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("views"))


def browsers(lines: DataFrame) -> DataFrame:
    """Valid hits per user-agent prefix: ``agent, hits``."""
    hits = valid_hits(lines, ["http_user_agent"])
    return hits.groupBy(F.col("http_user_agent").alias("agent")).agg(F.count(F.lit(1)).alias("hits"))


def referrer_domain_hits(lines: DataFrame) -> DataFrame:
    """Valid hits per referring domain: ``domain, hits``."""
    hits = valid_hits(lines, ["http_referer"])
    return hits.groupBy(referrer_domain("http_referer").alias("domain")).agg(F.count(F.lit(1)).alias("hits"))


def top_pages_per_hour(lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested paths per logged hour among valid hits."""
    hits = derive(valid_hits(lines, ["time_local", "request"]), {"hour": log_hour("time_local")})
    counts = hits.where(F.col("hour").isNotNull()).groupBy("hour", "request").agg(F.count(F.lit(1)).alias("views"))
    ranked = top_k_per_group(counts, ["hour"], [F.desc("views"), F.asc("request")], k)
    return ranked.select("hour", F.col("rank").cast("int"), "request", "views")


def top_clients(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` client addresses with the most valid hits and their share."""
    hits = valid_hits(lines, ["remote_addr"])
    per_addr = hits.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("hits"))
    # The total is a scalar subquery over the same de-duplicated hits; Spark
    # reuses that shuffle, so the log is parsed once.
    total = hits.agg(F.count(F.lit(1)))
    head = top_k(per_addr, [F.desc("hits"), F.asc("remote_addr")], k)
    return head.select(
        F.col("rank").cast("int"), "remote_addr", "hits", (F.col("hits") / total.scalar()).alias("share")
    )


# Seconds without a hit after which a client's next hit opens a new session.
SESSION_GAP = 1800


def sessions(lines: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``remote_addr, started_at, hits, duration_s``: each client's valid hits,
    cut wherever more than ``gap`` seconds pass without one.

    Two hits in one slot of ``gap`` seconds are never that far apart, so hits
    are first combined per client and slot, partially in each task.  The
    window then orders slots, not hits: a client has as many rows as its
    active slots, however many hits it sends.
    """
    hits = derive(valid_hits(lines, ["remote_addr", "time_local"]), {"at": F.unix_seconds(log_instant("time_local"))})
    slots = hits.where(F.col("at").isNotNull()).groupBy("remote_addr", F.floor(F.col("at") / gap).alias("slot"))
    slots = slots.agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("hits"))
    return _number_sessions(slots, gap).groupBy("remote_addr", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("started_at"),
        F.sum("hits").alias("hits"),
        (F.max("last") - F.min("first")).alias("duration_s"),
    ).drop("session")


def _number_sessions(slots: DataFrame, gap: int) -> DataFrame:
    """Add ``session``, counted per client, to slots with a ``first`` and
    ``last`` hit."""
    in_time = Window.partitionBy("remote_addr").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_time) > gap, F.lit(True))
    return slots.withColumn("opens", opens.cast("long")).withColumn("session", F.sum("opens").over(in_time))


def page_flow(lines: DataFrame, allowlist: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """``from_page, to_page, moves`` between allow-listed pages in a session.

    A session's first listed hit is a move from null, its last one is followed
    by a move to null.  Hits on other pages keep a session open but are no
    moves.  Hits of one second follow each other by ``line_id``.

    Moves inside a slot of ``gap`` seconds, which never spans two sessions, are
    found per client and slot.  Only the first and last listed hit of each slot
    take part in the order over a client's whole time, so a client that never
    pauses is still dealt to as many tasks as it has slots.
    """
    pages = allowlist_pages(allowlist, distinct=True).withColumn("listed", F.lit(True))
    valid = parse_log(lines).where("valid").join(pages, "request", "left")
    page = F.when(F.col("listed"), F.col("request")).alias("page")
    hits = one_per_line_id(valid.select("line_id", "remote_addr", "time_local", page))
    hits = derive(hits, {"at": F.unix_seconds(log_instant("time_local"))}).where(F.col("at").isNotNull())
    hits = hits.select("line_id", "remote_addr", "page", "at", F.floor(F.col("at") / gap).alias("slot"))

    order = Window.partitionBy("remote_addr", "slot").orderBy("at", "line_id")
    listed = hits.where(F.col("page").isNotNull()).withColumn("from_page", F.lag("page").over(order))
    inside = listed.where(F.col("from_page").isNotNull()).select("from_page", F.col("page").alias("to_page"))

    hit = F.when(F.col("page").isNotNull(), F.struct("at", "line_id", "page"))
    slots = hits.groupBy("remote_addr", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min(hit)["page"].alias("enters"), F.max(hit)["page"].alias("leaves")
    )
    in_session = Window.partitionBy("remote_addr", "session").orderBy("slot")
    visited = _number_sessions(slots, gap).where(F.col("enters").isNotNull())
    visited = visited.select("enters", "leaves", F.lag("leaves").over(in_session).alias("before"), F.lead("slot").over(in_session).alias("next"))
    move = lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page"))
    ends = F.when(F.col("next").isNull(), move(F.col("leaves"), F.lit(None).cast("string")))
    between = visited.select(F.explode(F.array(move(F.col("before"), F.col("enters")), ends)).alias("m")).where(F.col("m").isNotNull())
    return inside.unionByName(between.select("m.*")).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))


def retention(lines: DataFrame) -> DataFrame:
    """``cohort, week_no, clients, share``: of the clients whose first valid
    hit lies in the week that starts on Monday ``cohort``, how many have one
    ``week_no`` weeks later.

    Hits are reduced to distinct clients and weeks in each task first, so copies
    of a line do not matter and a client moves as one row per active week.
    """
    hits = derive(parse_log(lines).where("valid"), {"at": log_timestamp("time_local")}).where(F.col("at").isNotNull())
    weeks = hits.select("remote_addr", F.date_trunc("week", "at").cast("date").alias("week")).distinct()
    weeks = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("remote_addr")))
    number = F.floor(F.date_diff("week", "cohort") / 7).cast("int").alias("week_no")
    counts = weeks.groupBy("cohort", number).agg(F.count(F.lit(1)).alias("clients"))
    size = F.max(F.when(F.col("week_no") == 0, F.col("clients"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("clients") / size)


def failed_requests(lines: DataFrame) -> DataFrame:
    """``request, status, failures, unique_ips, top_domain`` for requests
    answered with a status of 400 or more, one record per ``line_id``.

    ``top_domain`` is the site that refers to most of a request's failures
    (ties to the first in binary order, null where none has a referrer).
    Clients and sites are counted in one aggregation, partially in each task,
    so a request that fails very often never meets in one task row by row.
    """
    failed = parse_log(lines).where(F.col("status") >= 400)
    records = one_per_line_id(failed.select("line_id", "request", "status", "remote_addr", "http_referer"))
    linked = F.col("http_referer") != F.lit('"-"')
    names = F.array(
        F.struct(F.lit("client").alias("kind"), F.col("remote_addr").alias("name")),
        F.struct(F.when(linked, "site").alias("kind"), referrer_domain("http_referer").alias("name")),
    )
    named = records.select("request", "status", F.inline(names)).where(F.col("kind").isNotNull())
    counts = named.groupBy("request", "status", "kind", "name").agg(F.count(F.lit(1)).alias("n"))
    client, site = F.col("kind") == "client", F.col("kind") == "site"
    return counts.groupBy("request", "status").agg(
        F.sum(F.when(client, F.col("n"))).alias("failures"),
        F.count_if(client).alias("unique_ips"),
        F.min(F.when(site, F.struct((-F.col("n")).alias("order"), "name")))["name"].alias("top_domain"),
    )


def report_hits(lines: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Valid hits with every KPI key, one row per distinct ``line_id``.

    This is the single parse behind the combined KPI report: ``listed`` marks
    allow-listed requests (broadcast left join after a size check).
    """
    pages = allowlist_pages(allowlist, distinct=True).withColumn("listed", F.lit(True))
    hits = parse_log(lines).where("valid").join(pages, "request", "left")
    distinct_hits = one_per_line_id(
        hits.select(
            "line_id",
            "remote_addr",
            "request",
            F.coalesce("listed", F.lit(False)).alias("listed"),
            "time_local",
            F.col("http_user_agent").alias("agent"),
            "http_referer",
        )
    )
    keyed = derive(distinct_hits, {"hour": log_hour("time_local"), "domain": referrer_domain("http_referer")})
    return keyed.select("line_id", "remote_addr", "request", "listed", "hour", "agent", "domain")


def report_from_hits(hits: DataFrame) -> DataFrame:
    """The five KPIs in long form ``kpi, name, value`` from ``report_hits``.

    The four counting KPIs come from one aggregation: each hit is expanded
    into one ``(kpi, name)`` entry per KPI it belongs to and counted
    (partially per task).  Distinct addresses per listed page are counted
    separately; both read the same de-duplicated hits.
    """

    def entry(kpi: str, name: Column) -> Column:
        return F.struct(F.lit(kpi).alias("kpi"), name.alias("name"))

    entries = F.array(
        F.when(F.col("listed"), entry("page_views", F.col("request"))),
        F.when(F.col("hour").isNotNull(), entry("hourly_views", F.col("hour"))),
        entry("browsers", F.col("agent")),
        entry("referrer_domains", F.col("domain")),
    )
    expanded = hits.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull())
    counted = expanded.groupBy("e.kpi", "e.name").agg(F.count(F.lit(1)).alias("value"))
    uniques = (
        hits.where("listed")
        .groupBy(F.col("request").alias("name"))
        .agg(F.count_distinct("remote_addr").alias("value"))
        .select(F.lit("unique_ips").alias("kpi"), "name", "value")
    )
    return counted.unionByName(uniques)
