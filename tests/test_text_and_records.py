"""Word counts, dedup, averages, global numbering and rectangles on the
sample inputs described by the reference's jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import records as R
from quarry.operators import text as T
from quarry.operators.ordering import number_globally, quantiles


def test_word_count_sample(spark):
    lines = spark.createDataFrame([("Hello World",), ("Bye World",), ("Hello Hadoop",), ("Bye Hadoop",)], "line string")
    got = {r.word: r.n for r in T.word_counts(lines).collect()}
    assert got == {"Hello": 2, "World": 2, "Bye": 2, "Hadoop": 2}


def test_distinct_lines_keeps_blank_and_case(spark):
    days = ["2012-3-1 a", "2012-3-2 b", "2012-3-3 c", "2012-3-4 d", "2012-3-5 a", "2012-3-6 b", "2012-3-7 c", "2012-3-3 c"]
    first = [x for d in days for x in (d, "")]
    second = ["2012-3-1 b", "2012-3-2 a", "2012-3-3 b", "2012-3-4 d", "2012-3-5 a", "2012-3-6 c", "2012-3-7 d", "2012-3-3 c", ""]
    lines = spark.createDataFrame([(x,) for x in first + second + ["A", "a", "a "]], "line string")
    assert T.distinct_lines(lines).count() == 13 + 3


def test_count_lines_containing(spark):
    lines = spark.createDataFrame([("abc",), ("aaa",), ("B",), ("",)], "line string")
    got = {r.substring: r.lines for r in T.count_lines_containing(lines, ["a", "b", "B"]).collect()}
    assert got == {"a": 2, "b": 1, "B": 1}


def test_union_line_counts_law(spark):
    a = spark.createDataFrame([("x",), ("",), ("x",)], "line string")
    b = spark.createDataFrame([("x",), ("y",)], "line string")
    got = {r.line: r.copies for r in T.union_line_counts([a, b]).collect()}
    assert got == {"x": 3, "": 1, "y": 1} and sum(got.values()) == a.count() + b.count()


def test_average_truncates_toward_zero_over_all_scores(spark):
    rows = [
        "张三 78", "张三 88", "张三 80",
        "赵六 67", "赵六 77", "赵六 86",
        "z 0", "z 0", "z 90",
        "n -7", "n 0", "bad abc", "", "tab\t5",
    ]
    lines = spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "line_no long, line string").repartition(3)
    scores = R.parse_scores(lines, ["line_no"])
    assert scores.count() == len(rows) - 1  # the blank line is skipped
    got = {r.name: (r.avg_score, r.n_scores) for r in R.average_scores(scores).collect()}
    assert got["张三"] == (82, 3) and got["赵六"] == (76, 3)
    assert got["z"] == (30, 3) and got["n"] == (-3, 2) and got["tab"] == (5, 1) and "bad" not in got


def test_global_numbering_sample_and_duplicates(spark, scratch):
    values = [2, 32, 654, 32, 15, 756, 65223, 5956, 22, 650, 92, 26, 54, 6]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "value int, k long").repartition(4)
    numbered = number_globally(df, [F.asc("value"), F.asc("k")], f"{scratch}/sorted")
    got = [(r.position, r.value) for r in numbered.orderBy("position").collect()]
    assert got == list(enumerate(sorted(values), start=1))


def test_global_numbering_dominant_value(spark, scratch):
    # One value fills most of the input: positions must still be 1..N.
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("value"), "id")
    numbered = number_globally(df, [F.asc("value"), F.asc("id")], f"{scratch}/sorted")
    rows = numbered.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    vals = [r.value for r in rows]
    assert vals == sorted(vals)


def test_quantiles_are_input_values(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("int").alias("value"))
    got = {r.q: r.value for r in quantiles(df, "value", [0.01, 0.5, 0.99]).collect()}
    assert abs(got[0.5] - 500) <= 10 and abs(got[0.01] - 10) <= 10 and abs(got[0.99] - 990) <= 10


def test_rectangles_one_per_area(spark):
    rows = [(1, 9, 9), (2, 4, 5), (3, 7, 8), (4, 1, 1), (5, 3, 6), (6, 2, 6), (7, 3, 4), (8, 2, 2), (9, 1, 4), (10, None, 3), (11, 0, 5), (12, 100000, 100000)]
    rects = spark.createDataFrame(rows, "rect_id long, length int, width int")
    got = sorted(tuple(r) for r in R.one_per_area(rects).collect())
    assert (0, 10_000_000_000, 100000, 100000) in got
    assert (1, 12, 2, 6) in got and (1, 12, 3, 4) not in got
    assert (0, 4, 2, 2) in got and (1, 4, 1, 4) in got
    assert (1, 0, 0, 5) in got and len(got) == 10


def test_global_numbering_with_several_files_per_task(spark, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    try:
        df = spark.range(0, 300).select((F.col("id") % 17).cast("int").alias("value"), "id").repartition(3)
        numbered = number_globally(df, [F.asc("value"), F.asc("id")], f"{scratch}/sorted")
        rows = numbered.orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert [r.position for r in rows] == list(range(1, 301))
    assert [r.value for r in rows] == sorted(r.value for r in rows)
