"""Web-log KPI jobs over the raw access-log table.

Inputs: ``weblog_lines`` (``line_id``, ``line`` and delivery metadata) and
``page_allowlist`` (``page``).  Each job returns its result table; jobs with a
written output store the result as Parquet once (cutting the lineage) and
render the text output from that copy, so the log is read and parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import log_store
from quarry.operators import weblog as W
from quarry.operators.common import one_per_id
from quarry.plans._io import output_dir
from quarry.sources.sinks import kv_line, materialize, write_kv_text
from quarry.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblog_lines").select("line_id", "line")


def _allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_allowlist").select("page")


def _kpi_job(result: DataFrame, key: str, value: str, out: str) -> DataFrame:
    table = materialize(result, f"{out}/table")
    write_kv_text(table, key, value, f"{out}/text")
    return table


def weblog_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every distinct log line; write the parsed table and quarantine
    invalid lines (``line_id``, raw ``line``) in their own folder."""
    out = output_dir(spark, "weblog_parse", out_dir)
    lines = one_per_id(_lines(spark, tables_dir), "line_id", f"{out}/repeated_ids")
    parsed = W.parse_log(lines, keep_line=True).select(
        *W.RECORD_COLUMNS, "valid", F.when(~F.col("valid"), F.col("line")).alias("raw_line")
    )
    # The parsed table keeps the raw text of invalid lines only; the
    # quarantine folder is cut from that written copy, so the log is parsed
    # once.
    table = materialize(parsed, f"{out}/parsed")
    table.where(~F.col("valid")).select("line_id", F.col("raw_line").alias("line")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/quarantine")
    return table.select(*W.RECORD_COLUMNS, "valid")


def filter_valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hits with all parsed fields, one per distinct ``line_id``."""
    return W.valid_hits(_lines(spark, tables_dir), W.RECORD_COLUMNS[1:])


def filter_page_allowlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hits for allow-listed pages: ``line_id, remote_addr, request``."""
    return W.valid_hits(_lines(spark, tables_dir), ["remote_addr", "request"], _allowlist(spark, tables_dir))


def weblog_page_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page views per allow-listed page, also written as ``page<TAB>views``."""
    out = output_dir(spark, "weblog_page_views", out_dir)
    result = W.page_views(_lines(spark, tables_dir), _allowlist(spark, tables_dir))
    return _kpi_job(result, "request", "views", out)


def weblog_unique_ips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact distinct addresses per allow-listed page, written as text too."""
    out = output_dir(spark, "weblog_unique_ips", out_dir)
    result = W.unique_ips(_lines(spark, tables_dir), _allowlist(spark, tables_dir))
    return _kpi_job(result, "request", "unique_ips", out)


def weblog_unique_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HLL estimate of distinct addresses per allow-listed page."""
    return W.unique_ips_approx(_lines(spark, tables_dir), _allowlist(spark, tables_dir))


def weblog_daily_unique_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses and hits per logged day and allow-listed page."""
    return W.daily_unique_ips(_lines(spark, tables_dir), _allowlist(spark, tables_dir))


def weblog_hourly_views(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid hits per logged hour, written as ``hour<TAB>views``."""
    out = output_dir(spark, "weblog_hourly_views", out_dir)
    return _kpi_job(W.hourly_views(_lines(spark, tables_dir)), "hour", "views", out)


def weblog_browsers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid hits per agent prefix, written as ``agent<TAB>hits``."""
    out = output_dir(spark, "weblog_browsers", out_dir)
    return _kpi_job(W.browsers(_lines(spark, tables_dir)), "agent", "hits", out)


def weblog_referrer_domains(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid hits per referring domain, written as ``domain<TAB>hits``."""
    out = output_dir(spark, "weblog_referrer_domains", out_dir)
    return _kpi_job(W.referrer_domain_hits(_lines(spark, tables_dir)), "domain", "hits", out)


def log_time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour label and reformatted stamp of every distinct full log line."""
    return W.time_buckets(_lines(spark, tables_dir))


def referrer_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring domain of every distinct full log line."""
    return W.referrer_domains_per_line(_lines(spark, tables_dir))


def weblog_top_pages_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most requested paths in each logged hour."""
    return W.top_pages_per_hour(_lines(spark, tables_dir), 3)


def weblog_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 busiest client addresses with their share of valid hits."""
    return W.top_clients(_lines(spark, tables_dir), 20)


def weblog_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every client's visits: start, valid hits and length in seconds."""
    return W.sessions(_lines(spark, tables_dir))


def weblog_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing requests by status: how often, for how many clients, and the
    site that links to them most."""
    return W.failed_requests(_lines(spark, tables_dir))


def weblog_page_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between allow-listed pages, with entries and exits as null."""
    return W.page_flow(_lines(spark, tables_dir), _allowlist(spark, tables_dir))


def weblog_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients of each first week come back in later weeks."""
    return W.retention(_lines(spark, tables_dir))


def weblog_daily_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the log one arrival day at a time into a table split by logged day,
    repeat the last load, as a restarted job would, and sum up the table."""
    out = output_dir(spark, "weblog_daily_load", out_dir)
    table = f"{out}/records"
    lines = read_table(spark, tables_dir, "weblog_lines").select("line_id", "line", "ingested_at")
    arrived = log_store.split_by_arrival(lines, f"{out}/arrived")
    days = list(arrived)
    for day in days + days[-1:]:
        log_store.load_day(arrived[day], table, day)
    return log_store.day_summary(log_store.read_records(spark, table))


KPI_NAMES = ["page_views", "unique_ips", "hourly_views", "browsers", "referrer_domains"]


def weblog_kpi_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five KPIs from one parse of the log, each written to its folder.

    The de-duplicated valid hits, with every KPI key, are written once, so
    the raw log is read and parsed a single time; the KPIs are computed from
    that copy into one small long-form table ``kpi, name, value``, and one
    partitioned write produces a ``kpi=<name>`` folder of ``name<TAB>value``
    lines per KPI.
    """
    out = output_dir(spark, "weblog_kpi_report", out_dir)
    hits = materialize(W.report_hits(_lines(spark, tables_dir), _allowlist(spark, tables_dir)), f"{out}/hits")
    report = materialize(W.report_from_hits(hits), f"{out}/report")
    report.select(kv_line("name", "value"), "kpi").write.mode("errorifexists").partitionBy("kpi").text(f"{out}/kpis")
    return report


# Reference SQL (DuckDB) for the parsed log: tokens cut at single spaces with
# trailing empty tokens dropped, fields by position, strict integers.
LOG_RECORDS_SQL = r"""
WITH d AS (SELECT DISTINCT line_id, line FROM weblog_lines),
t AS (
  SELECT line_id, line,
         CASE WHEN length(line) > 0 AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tk
  FROM d),
p AS (
  SELECT line_id, len(tk) AS n_tokens,
    CASE WHEN len(tk) >= 12 THEN tk[1] END AS remote_addr,
    CASE WHEN len(tk) >= 12 THEN tk[2] END AS remote_user,
    CASE WHEN len(tk) >= 12 THEN substr(tk[4], 2) END AS time_local,
    CASE WHEN len(tk) >= 12 THEN tk[7] END AS request,
    CASE WHEN len(tk) >= 12 AND regexp_full_match(tk[9], '[+-]?[0-9]+') THEN TRY_CAST(tk[9] AS INTEGER) END AS status,
    CASE WHEN len(tk) >= 12 AND regexp_full_match(tk[10], '[+-]?[0-9]+') THEN TRY_CAST(tk[10] AS BIGINT) END AS body_bytes_sent,
    CASE WHEN len(tk) >= 12 THEN tk[11] END AS http_referer,
    CASE WHEN len(tk) = 12 THEN tk[12] WHEN len(tk) > 12 THEN tk[12] || ' ' || tk[13] END AS http_user_agent
  FROM t),
r AS (
  SELECT *, (n_tokens >= 12 AND status IS NOT NULL AND status < 400) AS valid,
    CASE WHEN length(http_referer) < 8 THEN http_referer
         ELSE CASE WHEN strpos(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/') > 1
                   THEN split_part(replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', ''), '/', 1)
                   ELSE replace(replace(replace(http_referer, '"', ''), 'http://', ''), 'https://', '') END
    END AS domain,
    strftime(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S'), '%Y%m%d%H') AS hour,
    strftime(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S'), '%Y%m%d') AS day,
    strftime(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S'), '%Y.%m.%d:%H:%M:%S') AS stamp
  FROM p)
"""

WEBLOG_PARSE_SQL = LOG_RECORDS_SQL + """
SELECT line_id, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
       http_referer, http_user_agent, valid FROM r
"""

FILTER_VALID_REQUESTS_SQL = LOG_RECORDS_SQL + """
SELECT line_id, remote_addr, remote_user, time_local, request, status, body_bytes_sent,
       http_referer, http_user_agent FROM r WHERE valid
"""

FILTER_PAGE_ALLOWLIST_SQL = LOG_RECORDS_SQL + """
SELECT line_id, remote_addr, request FROM r
WHERE valid AND request IN (SELECT page FROM page_allowlist)
"""

WEBLOG_PAGE_VIEWS_SQL = LOG_RECORDS_SQL + """
SELECT request, count(*) AS views FROM r
WHERE valid AND request IN (SELECT page FROM page_allowlist) GROUP BY request
"""

WEBLOG_UNIQUE_IPS_SQL = LOG_RECORDS_SQL + """
SELECT request, count(DISTINCT remote_addr) AS unique_ips FROM r
WHERE valid AND request IN (SELECT page FROM page_allowlist) GROUP BY request
"""

WEBLOG_HOURLY_VIEWS_SQL = LOG_RECORDS_SQL + """
SELECT hour, count(*) AS views FROM r WHERE valid AND hour IS NOT NULL GROUP BY hour
"""

WEBLOG_BROWSERS_SQL = LOG_RECORDS_SQL + """
SELECT http_user_agent AS agent, count(*) AS hits FROM r WHERE valid GROUP BY 1
"""

WEBLOG_REFERRER_DOMAINS_SQL = LOG_RECORDS_SQL + """
SELECT domain, count(*) AS hits FROM r WHERE valid GROUP BY 1
"""

LOG_TIME_BUCKETS_SQL = LOG_RECORDS_SQL + """
SELECT line_id, time_local, hour, stamp FROM r WHERE n_tokens >= 12
"""

REFERRER_DOMAIN_SQL = LOG_RECORDS_SQL + """
SELECT line_id, http_referer, domain FROM r WHERE n_tokens >= 12
"""

WEBLOG_TOP_PAGES_PER_HOUR_SQL = LOG_RECORDS_SQL + """
SELECT hour, rank, request, views FROM (
  SELECT hour, request, views,
         CAST(row_number() OVER (PARTITION BY hour ORDER BY views DESC, request) AS INTEGER) AS rank
  FROM (SELECT hour, request, count(*) AS views FROM r
        WHERE valid AND hour IS NOT NULL GROUP BY hour, request))
WHERE rank <= 3
"""

WEBLOG_TOP_CLIENTS_SQL = LOG_RECORDS_SQL + """
SELECT CAST(rank AS INTEGER) AS rank, remote_addr, hits, hits / total AS share FROM (
  SELECT remote_addr, hits, sum(hits) OVER () AS total,
         row_number() OVER (ORDER BY hits DESC, remote_addr) AS rank
  FROM (SELECT remote_addr, count(*) AS hits FROM r WHERE valid GROUP BY remote_addr))
WHERE rank <= 20
"""

WEBLOG_KPI_REPORT_SQL = LOG_RECORDS_SQL + """
SELECT 'page_views' AS kpi, request AS name, count(*) AS value FROM r
  WHERE valid AND request IN (SELECT page FROM page_allowlist) GROUP BY request
UNION ALL
SELECT 'unique_ips', request, count(DISTINCT remote_addr) FROM r
  WHERE valid AND request IN (SELECT page FROM page_allowlist) GROUP BY request
UNION ALL
SELECT 'hourly_views', hour, count(*) FROM r WHERE valid AND hour IS NOT NULL GROUP BY hour
UNION ALL
SELECT 'browsers', http_user_agent, count(*) FROM r WHERE valid GROUP BY http_user_agent
UNION ALL
SELECT 'referrer_domains', domain, count(*) FROM r WHERE valid GROUP BY domain
"""

WEBLOG_DAILY_UNIQUE_IPS_SQL = LOG_RECORDS_SQL + """
SELECT day, request, count(DISTINCT remote_addr) AS unique_ips, count(*) AS hits FROM r
WHERE valid AND day IS NOT NULL AND request IN (SELECT page FROM page_allowlist) GROUP BY day, request
"""

WEBLOG_SESSIONS_SQL = LOG_RECORDS_SQL + """,
h AS (
  SELECT remote_addr, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS t FROM r WHERE valid AND stamp IS NOT NULL),
s AS (
  SELECT *, CASE WHEN date_diff('second', lag(t) OVER (PARTITION BY remote_addr ORDER BY t), t) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM h),
g AS (
  SELECT *, sum(opens) OVER (PARTITION BY remote_addr ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT remote_addr, min(t) AS started_at, count(*) AS hits, date_diff('second', min(t), max(t)) AS duration_s
FROM g GROUP BY remote_addr, session
"""

WEBLOG_FAILED_REQUESTS_SQL = LOG_RECORDS_SQL + """,
f AS (SELECT * FROM r WHERE status >= 400),
sites AS (
  SELECT request, status, domain, row_number() OVER (PARTITION BY request, status ORDER BY count(*) DESC, domain) AS k
  FROM f WHERE http_referer <> '"-"' GROUP BY request, status, domain)
SELECT f.request, f.status, count(*) AS failures, count(DISTINCT remote_addr) AS unique_ips, any_value(s.domain) AS top_domain
FROM f LEFT JOIN sites s ON s.request = f.request AND s.status = f.status AND s.k = 1 GROUP BY f.request, f.status
"""

WEBLOG_PAGE_FLOW_SQL = LOG_RECORDS_SQL + """,
h AS (
  SELECT remote_addr, line_id, request, try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS t FROM r WHERE valid AND stamp IS NOT NULL),
s AS (
  SELECT *, CASE WHEN date_diff('second', lag(t) OVER (PARTITION BY remote_addr ORDER BY t, line_id), t) <= 1800 THEN 0 ELSE 1 END AS opens
  FROM h),
g AS (
  SELECT *, sum(opens) OVER (PARTITION BY remote_addr ORDER BY t, line_id ROWS UNBOUNDED PRECEDING) AS session FROM s),
m AS (
  SELECT request, lag(request) OVER w AS before, lead(request) OVER w AS after
  FROM g WHERE request IN (SELECT page FROM page_allowlist) WINDOW w AS (PARTITION BY remote_addr, session ORDER BY t, line_id))
SELECT from_page, to_page, count(*) AS moves FROM (
  SELECT before AS from_page, request AS to_page FROM m UNION ALL SELECT request, NULL FROM m WHERE after IS NULL)
GROUP BY from_page, to_page
"""

WEBLOG_RETENTION_SQL = LOG_RECORDS_SQL + """,
h AS (
  SELECT DISTINCT remote_addr, CAST(date_trunc('week', try_strptime(time_local, '%d/%b/%Y:%H:%M:%S')) AS DATE) AS week
  FROM r WHERE valid AND stamp IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY remote_addr) AS cohort FROM h),
n AS (SELECT cohort, CAST((week - cohort) // 7 AS INTEGER) AS week_no, count(*) AS clients FROM c GROUP BY 1, 2)
SELECT *, clients / max(clients) FILTER (WHERE week_no = 0) OVER (PARTITION BY cohort) AS share FROM n
"""

WEBLOG_DAILY_LOAD_SQL = LOG_RECORDS_SQL + """,
arrivals AS (SELECT DISTINCT line_id, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS loaded FROM weblog_lines),
dated AS (
  SELECT r.*, loaded, CASE WHEN stamp IS NOT NULL THEN CAST(try_strptime(time_local, '%d/%b/%Y:%H:%M:%S') AS DATE) END AS log_day
  FROM r JOIN arrivals USING (line_id) WHERE n_tokens >= 12)
SELECT log_day, count(*) AS records, count(*) FILTER (WHERE valid) AS valid_hits,
       count(*) FILTER (WHERE loaded > log_day) AS late, max(loaded) AS last_loaded
FROM dated GROUP BY log_day
"""
