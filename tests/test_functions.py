"""Column helpers on small inline rows, including awkward ones."""

from __future__ import annotations


from quarry.functions import (
    byte_find,
    byte_length,
    date_label,
    date_parts,
    log_hour,
    log_stamp,
    lookup,
    pack_map,
    parse_int,
    parse_log_fields,
    referrer_domain,
    render_fields,
    split_on_space,
    tokenize_whitespace,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_split_on_space_keeps_inner_and_drops_trailing_empties(spark):
    got = _one(spark, [("a  b  ",), (" a",), ("",), ("  ",), ("a\tb c\r",)], "s string", split_on_space("s"))
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c\r"]]


def test_tokenize_whitespace_separators(spark):
    # U+00A0 and the vertical tab are word characters; the five ASCII
    # separators split.
    got = _one(
        spark, [("Hello  World\t!",), ("a b\x0bc\fd\re\nf",), ("",), (" \t ",)], "s string", tokenize_whitespace("s")
    )
    assert got == [["Hello", "World", "!"], ["a b\x0bc", "d", "e", "f"], [], []]


def test_parse_int_is_strict(spark):
    rows = [("+8",), ("-0",), (" 5",), ("5 ",), ("2147483647",), ("2147483648",), ("3.5",), ("1e3",), ("0x1F",), ("٣",), ("",), (None,)]
    got = _one(spark, rows, "s string", parse_int("s"))
    assert got == [8, 0, None, None, 2147483647, None, None, None, None, None, None, None]
    assert _one(spark, [("2147483648",)], "s string", parse_int("s", "bigint")) == [2147483648]


def test_byte_length_and_find(spark):
    df = spark.createDataFrame([("hello hadoop!",), ("张三a",), ("xyz",)], "s string")
    got = df.select(byte_length("s"), byte_find("s", "a")).collect()
    assert [tuple(r) for r in got] == [(13, 7), (7, 6), (3, -1)]


SAMPLE_LOG = (
    '198.51.100.23 ann - [03/Nov/2025:21:14:05 +0100] "GET /docs/start.html HTTP/2.0" 206 5120 '
    '"https://portal.example.org/list" "Quartz/2.4 (Linux arm64) Reader/1.0"'
)


def test_parse_log_line_fields(spark):
    df = spark.createDataFrame([(SAMPLE_LOG,)], "line string").select(*parse_log_fields("line"))
    r = df.first()
    assert r.remote_addr == "198.51.100.23" and r.remote_user == "ann"
    assert r.time_local == "03/Nov/2025:21:14:05" and r.request == "/docs/start.html"
    assert r.status == 206 and r.body_bytes_sent == 5120
    assert r.http_referer == '"https://portal.example.org/list"'
    assert r.http_user_agent == '"Quartz/2.4 (Linux'
    assert r.valid is True and r.n_tokens == 15


def test_log_validity_edges(spark):
    base = '1.2.3.4 - - [5/Oct/2025:10:00:00 +0800] "GET /about HTTP/1.1" {status} - "-" "curl"'
    lines = [
        base.format(status="399"),  # 12 tokens, one-token agent
        base.format(status="400"),
        base.format(status="abc"),
        base.format(status="200").rsplit(" ", 1)[0],  # 11 tokens
        "",
        "   ",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string").select(*parse_log_fields("line"))
    rows = df.collect()
    assert [r.valid for r in rows] == [True, False, False, False, False, False]
    assert rows[0].http_user_agent == '"curl"' and rows[0].body_bytes_sent is None
    assert rows[3].request is None and rows[4].n_tokens == 1 and rows[5].n_tokens == 0


def test_log_time_buckets_strict_and_zone_free(spark):
    rows = [("18/Sep/2013:06:49:57",), ("5/Oct/2025:23:01:02",), ("31/Sep/2013:06:49:57",), ("junk",)]
    df = spark.createDataFrame(rows, "t string").select(log_hour("t"), log_stamp("t"))
    assert [tuple(r) for r in df.collect()] == [
        ("2013091806", "2013.09.18:06:49:57"),
        ("2025100523", "2025.10.05:23:01:02"),
        (None, None),
        (None, None),
    ]


def test_referrer_domain_rules(spark):
    rows = [('"-"',), ('"https://a.example:8080/x"',), ('"https://portal.example.org/list"',), ('"/local/path"',), ('"http://x.y/"',)]
    got = _one(spark, rows, "r string", referrer_domain("r"))
    assert got == ['"-"', "a.example:8080", "portal.example.org", "/local/path", "x.y"]


def test_render_and_map_packing(spark):
    df = spark.createDataFrame([(1, "tom", None, 30)], "id long, fname string, lname string, age int")
    assert df.select(render_fields(["id", "fname", "lname", "age"])).first()[0] == "[1,tom,null,30]"
    packed = df.select(pack_map({"fname": "fname", "lname": "lname"}).alias("m"))
    r = packed.select("m", lookup("m", "lname"), lookup("m", "nickname")).first()
    assert r[0] == {"fname": "tom", "lname": None} and r[1] is None and r[2] is None


def test_date_label(spark):
    df = spark.createDataFrame([([2017, 7, 1],)], "d array<int>")
    assert df.select(date_label("d")).first()[0] == "year=2017,month=7,date=1"


def test_log_time_ignores_session_time_zone(spark):
    rows = [("9/Mar/2025:02:30:00",), ("30/Mar/2025:02:15:09",), ("29/Feb/2024:23:59:59",), ("29/Feb/2025:00:00:00",), ("1/Jan/2025:00:00:60",), ("01/jan/2025:24:00:00",)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "t string").select(log_hour("t"), log_stamp("t"))
            assert [tuple(r) for r in df.collect()] == [
                ("2025030902", "2025.03.09:02:30:00"),
                ("2025033002", "2025.03.30:02:15:09"),
                ("2024022923", "2024.02.29:23:59:59"),
                (None, None),
                (None, None),
                (None, None),
            ]
            d = spark.sql("SELECT TIMESTAMP '2025-09-03 23:30:00 UTC' AS ts").select(date_parts("ts"))
            assert d.first()[0] == [2025, 9, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
