"""Sources, sinks and streams on small files written by the tests."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from quarry.plans import warehouse as WH
from quarry.sources.seqfile import read_sequence_file, write_sequence_file
from quarry.sources.sinks import read_lines, save_with_mode, write_kv_text


def _write(path, data: bytes, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_sequence_file_round_trip(spark, scratch):
    rows = [("a", 1), ("", 0), ("张三", 2**40), ("x" * 300, -5)] + [(f"w{i}", i) for i in range(5000)]
    df = spark.createDataFrame(rows, "word string, n long").repartition(3)
    write_sequence_file(df, "word", "n", f"{scratch}/seq")
    back = sorted(tuple(r) for r in read_sequence_file(spark, f"{scratch}/seq", "word", "n").collect())
    assert back == sorted(rows)


def test_sequence_files_without_records(spark, scratch):
    # Two rows over four partitions leave two files with a header only.
    df = spark.range(0, 2, 1, 4).selectExpr("string(id) AS word", "id AS n")
    write_sequence_file(df, "word", "n", f"{scratch}/seq")
    assert len([f for f in os.listdir(f"{scratch}/seq") if f.startswith("part-")]) == 4
    assert read_sequence_file(spark, f"{scratch}/seq", "word", "n").count() == 2


def test_kv_text_round_trip(spark, scratch):
    df = spark.createDataFrame([("a b", 3), ("c,d", None)], "k string, v long")
    write_kv_text(df, "k", "v", f"{scratch}/kv", compression="gzip")
    assert all(f.endswith(".gz") or f.startswith(("_", ".")) for f in os.listdir(f"{scratch}/kv"))
    assert sorted(r.line for r in read_lines(spark, f"{scratch}/kv").collect()) == ["a b\t3", "c,d\tnull"]


def test_save_modes(spark, scratch):
    a = spark.range(5)
    target = f"{scratch}/target"
    assert save_with_mode(a, target, "errorifexists") == "ok"
    assert save_with_mode(a, target, "errorifexists") == "error"
    assert spark.read.parquet(target).count() == 5
    assert save_with_mode(spark.range(2), target, "overwrite") == "ok"
    assert save_with_mode(a, target, "append") == "ok"
    assert spark.read.parquet(target).count() == 7


def test_warehouse_csv_keeps_awkward_values(spark, scratch):
    db = WH.create_database(spark, f"{scratch}/wh")
    table = WH.recreate_members(spark, db)
    # Made-up names covering the awkward cases.
    rows = [(1, "a,b", ' "q" '), (2, "", None), (3, "  spaced  ", "x\\y")]
    df = spark.createDataFrame(rows, "person_id long, fname string, lname string")
    WH.insert_values(spark, table, ["person_id", "fname", "lname"], [(222, "yang", "yang2")])
    WH.write_delimited_file(df, f"{scratch}/file")
    WH.load_overwrite(spark, table, f"{scratch}/file")
    assert sorted(tuple(r) for r in spark.table(table).collect()) == sorted(rows)
    assert [r.table_name for r in WH.list_tables(spark, db).collect()] == ["members"]
    cols = [tuple(r) for r in WH.describe_columns(spark, table).collect()]
    assert cols == [(1, "person_id", "bigint"), (2, "fname", "string"), (3, "lname", "string")]


def _log_line(addr: str, when: str, path: str = "/a", status: int = 200) -> str:
    return f'{addr} - - [{when} +0000] "GET {path} HTTP/1.1" {status} 10 "-" "agent"'


def _write_log_batch(path: str, rows, mtime: int) -> None:
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table(
        {
            "line_id": pa.array([r[0] for r in rows], pa.int64()),
            "line": pa.array([r[1] for r in rows], pa.string()),
            "ingested_at": pa.array([dt.datetime(2025, 9, 1, 20, 0) for _ in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_hourly_stream_closes_hours_and_drops_too_late_rows(spark, scratch):
    from quarry.streaming import weblog as WS

    src, ck, out = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/hourly"
    day = "01/Sep/2025"
    # Batch 1: the watermark starts at zero; nothing is late.
    _write_log_batch(f"{src}/b1.parquet", [(1, _log_line("a", f"{day}:10:05:00")), (2, _log_line("b", f"{day}:10:20:00")), (3, _log_line("c", f"{day}:11:10:00"))], 1_700_000_000)
    # Batch 2: watermark 11:10 - 2h = 09:10, so 10:50 still counts; line 5 is delivered twice.
    _write_log_batch(f"{src}/b2.parquet", [(4, _log_line("d", f"{day}:13:30:00")), (5, _log_line("e", f"{day}:10:50:00")), (5, _log_line("e", f"{day}:10:50:00")), (6, _log_line("f", f"{day}:10:55:00", status=404))], 1_700_000_100)
    # Batch 3: the watermark moves to 13:30 - 2h = 11:30, but late rows are
    # judged against the previous batch's watermark (09:10), so 10:40 counts.
    _write_log_batch(f"{src}/b3.parquet", [(7, _log_line("g", f"{day}:10:40:00")), (8, _log_line("h", f"{day}:14:05:00"))], 1_700_000_200)
    # Batch 4: judged against 11:30, so 10:45 is too late and dropped.
    _write_log_batch(f"{src}/b4.parquet", [(9, _log_line("i", f"{day}:10:45:00")), (10, _log_line("j", f"{day}:12:30:00"))], 1_700_000_300)
    WS.run_hourly_late_stream(spark, src, ck, out, lateness="2 hours")
    got = sorted(tuple(r) for r in WS.read_hourly(spark, out).collect())
    # Final watermark 14:05 - 2h = 12:05 closes hours 10 and 11; 12 to 14 stay open.
    assert got == [("2025090110", 4), ("2025090111", 1)]


def test_lines_of_one_arriving_file_are_parsed_by_several_tasks(spark, scratch, monkeypatch):
    from quarry.streaming import weblog as WS

    parse = WS.W.parse_log
    # Only what tasks other than the first parse gets through.
    monkeypatch.setattr(WS.W, "parse_log", lambda lines: parse(lines).where(F.spark_partition_id() > 0))
    day = "01/Sep/2025"
    rows = [(i, _log_line("a", f"{day}:10:05:00")) for i in range(40)] + [(i, _log_line("a", f"{day}:18:00:00")) for i in range(40, 80)]
    _write_log_batch(f"{scratch}/src/b1.parquet", rows, 1_700_000_000)
    WS.run_hourly_late_stream(spark, f"{scratch}/src", f"{scratch}/ck", f"{scratch}/hourly", state_partitions=4)
    assert [r.hour for r in WS.read_hourly(spark, f"{scratch}/hourly").collect()] == ["2025090110"]


def _write_feedback(path: str, rows, mtime: int) -> None:
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    table = pa.table(
        {
            "fb_id": pa.array([r[0] for r in rows], pa.int64()),
            "label": pa.array([r[1] for r in rows], pa.string()),
            "text": pa.array([r[2] for r in rows], pa.string()),
            "submitted_at": pa.array([dt.datetime(2025, 9, 2, r[3]) for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


def test_feedback_retraining_counts_each_feedback_once(spark, scratch):
    from quarry.operators import spam as S
    from quarry.streaming import spam as SS

    # Made-up messages and feedback for the test.
    training = spark.createDataFrame([(1, "ham", "hello now"), (2, "spam", "Free now")], "msg_id long, label string, text string")
    src, ck, work = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/work"
    _write_feedback(f"{src}/f1.parquet", [(10, "spam", "Free Free", 1), (11, "ham", "hello", 2)], 1_700_000_000)
    SS.run_feedback_retrain(spark, training, src, ck, work)
    # The second release repeats feedback 11 and adds one more.
    _write_feedback(f"{src}/f2.parquet", [(11, "ham", "hello", 2), (12, "Ham", "now", 3)], 1_700_000_100)
    current = SS.run_feedback_retrain(spark, training, src, ck, work)
    got = {r.word: (r.ham_count, r.spam_count) for r in spark.read.parquet(current).collect()}
    everything = training.unionByName(
        spark.createDataFrame([(10, "spam", "Free Free"), (11, "ham", "hello"), (12, "Ham", "now")], "msg_id long, label string, text string")
    )
    want = {r.word: (r.ham_count, r.spam_count) for r in S.train(S.labelled(everything)).collect()}
    assert got == want == {"hello": (2, 0), "now": (1, 2), "Free": (0, 3)}


def test_teenagers_from_name_age_file(spark, scratch):
    from quarry.plans.people import teenagers_from_file

    # The sample people plus odd lines: a name with a comma, padded and
    # signed ages, a missing age and an age beyond 32 bits.
    lines = ["tom,11", "john,22", "lisa,33", "jack,44", "a,b,16", "pad, 17 ", "plus,+18", "none,", "big,2147483648", " sp ,15"]
    _write(f"{scratch}/people.txt", ("\n".join(lines) + "\n").encode())
    got = sorted(r.name for r in teenagers_from_file(spark, f"{scratch}/people.txt").collect())
    assert got == [" sp ", "pad", "plus", "tom"]


def test_greeting_function(spark):
    from quarry.operators.records_sql import register_greeting

    name = register_greeting(spark)
    rows = spark.sql(f"SELECT {name}('tom') AS a, {name}(CAST(NULL AS STRING)) AS b, {name}(' x,y ') AS c").first()
    assert (rows.a, rows.b, rows.c) == ("Hello tom", "Hello null", "Hello  x,y ")
