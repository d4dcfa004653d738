"""Rating files, recommender evaluation, search index and model drift."""

from __future__ import annotations

import datetime as dt
from quarry.operators import spam as S
from quarry.operators import text as T
from quarry.plans import spam
from quarry.sources.ratings import load_ratings, parse_ratings, read_rating_files


def test_every_rating_line_is_a_row_or_rejected(spark, scratch):
    good = {"1,2,5": (1, 2, 5.0), " 1 \t-2, 4.5 ,99": (1, -2, 4.5), "+7,8,.5\r": (7, 8, 0.5), "1,2,3,": (1, 2, 3.0), "9223372036854775807,1,0": (2**63 - 1, 1, 0.0)}
    bad = ["user,item,pref", "", "\r", "1,2", "1,2,", "1,,5", "1,2,NaN", "1,2,1e3", "1,2,5d", "1,2,abc", "1,item-17,4", "9223372036854775808,1,1", "1,2,5\r\r", "1;2;5", "1,2,\xa05", "1,2," + "9" * 400]
    rows = [("f", i, line) for i, line in enumerate([*good, *bad])] + [("g", 0, None)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = load_ratings(lines, ["file_name", "line_no"], scratch)
    assert got.columns == ["file_name", "line_no", "user_id", "item_id", "pref"]
    assert {r.line_no: tuple(r)[2:] for r in got.collect()} == dict(enumerate(good.values()))
    rejected = {(r.file_name, r.line_no): r.line for r in spark.read.parquet(f"{scratch}/rejected").collect()}
    assert rejected == {("f", len(good) + i): line for i, line in enumerate(bad)} | {("g", 0): ""}


def test_rating_files_keep_their_carriage_returns(spark, scratch):
    with open(f"{scratch}/a.csv", "wb") as fh:
        fh.write(b"1,2,3\r\n4\t5\t.5\n")
    got = parse_ratings(read_rating_files(spark, scratch), ["path"]).collect()
    assert {tuple(r) for r in got} == {("/a.csv", 1, 2, 3.0), ("/a.csv", 4, 5, 0.5)}


def test_postings_add_up_to_word_counts(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    index = {r.word: r for r in T.inverted_index(lines).collect()}
    assert {w: sum(p.n for p in r.postings) for w, r in index.items()} == {r.word: r.n for r in T.word_counts(lines).collect()}
    assert all(r.files == len(r.postings) and r.postings == sorted(r.postings, key=lambda p: (-p.n, p.path.encode())) for r in index.values())


def test_drift_of_a_model_from_itself_and_back(spark, sf0001, scratch):
    got = {r.word: r for r in spam.spam_model_drift(spark, sf0001, scratch).collect()}
    current, retrained = (spam.load_model(spark, f"{scratch}/{name}") for name in ("current", "retrained"))
    assert S.drift(current, current).where("ham_change <> 0 OR spam_change <> 0").count() == 0
    back = {r.word: r for r in S.drift(retrained, current).collect()}
    assert back.keys() == got.keys() and all(back[w].ham_change == -got[w].ham_change and back[w].spam_change == -got[w].spam_change for w in got)
    assert any(r.ham_old == r.spam_old == 0 for r in got.values())


def test_campaigns_ignore_white_space_only(spark):
    """Made-up messages: one text in three spacings, one in another case."""
    at = lambda day: dt.datetime(2025, 10, day)
    rows = [
        ("Buy  now", "a", "spam", at(3)), (" Buy\tnow\n", "a", "ham", at(1)), ("Buy now", "b", None, at(2)), ("buy now", "c", "spam", at(1)),
        ("", "a", None, at(1)), (" ", "a", None, at(1)), ("x y", "a", "Ham", at(1)), ("x y", "a", "Ham", at(1)), ("x y", "a", None, at(1)),
    ]
    messages = spark.createDataFrame(rows, "text string, sender string, label string, received_at timestamp_ntz")
    got = {tuple(r) for r in S.campaigns(messages).collect()}
    assert got == {("Buy now", 3, 2, 1, 1, 1, at(1), at(3)), ("x y", 2, 1, 0, 2, 0, at(1), at(1))}
