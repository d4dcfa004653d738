"""Recommender, spam filter and keyed cells on the documented sample data."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from quarry.operators import cells as C
from quarry.operators import spam as S

# The 21 sample ratings (user, item, preference).
SAMPLE_RATINGS = [
    (1, 101, 5.0), (1, 102, 3.0), (1, 103, 2.5),
    (2, 101, 2.0), (2, 102, 2.5), (2, 103, 5.0), (2, 104, 2.0),
    (3, 101, 2.0), (3, 104, 4.0), (3, 105, 4.5), (3, 107, 5.0),
    (4, 101, 5.0), (4, 103, 3.0), (4, 104, 4.5), (4, 106, 4.0),
    (5, 101, 4.0), (5, 102, 3.0), (5, 103, 2.0), (5, 104, 4.0), (5, 105, 3.5), (5, 106, 4.0),
]

# Documented scores of users 1 to 5 for items 101 to 107.
EXPECTED_SCORES = {
    1: [44.0, 31.5, 39.0, 33.5, 15.5, 18.0, 5.0],
    2: [45.5, 32.5, 41.5, 36.0, 15.5, 20.5, 4.0],
    3: [40.0, 18.5, 24.5, 38.0, 26.0, 16.5, 15.5],
    4: [63.0, 37.0, 53.5, 55.0, 26.0, 33.0, 9.5],
    5: [68.0, 42.5, 56.5, 59.0, 32.0, 34.5, 11.5],
}


def _ratings(spark, extra=()):
    return spark.createDataFrame(list(SAMPLE_RATINGS) + list(extra), "user_id long, item_id long, pref double")


# Made-up training corpus for the spam tests.
TRAINING = [(1, "ham", "hello friend"), (2, "ham", "hello now"), (3, "spam", "Free Free now"), (4, "spam", "Free now")]


def _model(spark):
    msgs = spark.createDataFrame(TRAINING, "msg_id long, label string, text string")
    return S.train(S.labelled(msgs))


def test_spam_weights(spark):
    got = {r.word: (r.ham_count, r.spam_count, r.ham_weight, r.spam_weight) for r in _model(spark).collect()}
    assert got["hello"] == (2, 0, 2 / 3, 0.0)
    assert got["friend"] == (1, 0, 0.5, 0.0)
    assert got["now"] == (1, 2, 0.5, 2 / 3)
    assert got["Free"] == (0, 3, 0.0, 0.75)


def test_spam_verdicts(spark):
    probes = [
        (10, "Free Free Free"),
        (11, "hello stranger"),
        (12, "now"),
        (13, "hello Free"),
        (14, "free"),
        (15, " ".join(["now"] * 2000)),
        (16, "   "),
        (17, ""),
    ]
    msgs = spark.createDataFrame(probes, "msg_id long, text string")
    got = {r.msg_id: r for r in S.classify(msgs, _model(spark)).collect()}
    assert [got[i].is_spam for i in range(10, 18)] == [True, False, True, False, False, True, False, False]
    assert got[15].known_tokens == 2000 and math.isclose(got[15].log_spam, 2000 * math.log(2 / 3))
    assert got[14].known_tokens == 0 and got[14].log_ham == 0.0 and got[16].known_tokens == 0


def test_token_lookup_keeps_unknown_and_empty(spark):
    msgs = spark.createDataFrame([(1, "now free"), (2, "  ")], "msg_id long, text string")
    rows = {(r.msg_id, r.pos): r for r in S.token_lookup(msgs, _model(spark)).collect()}
    assert rows[(1, 0)].spam_weight == 2 / 3 and rows[(1, 1)].ham_weight is None
    assert rows[(2, None)].word is None


def test_class_counts_byte_exact_labels(spark):
    # 'Ham', 'ham ' and '' are spam labels; NULL is unlabelled.
    rows = [(1, "ham", "a"), (2, "Ham", "a"), (3, "ham ", "a"), (4, "", "a"), (5, None, "a"), (6, "junk", "a")]
    msgs = spark.createDataFrame(rows, "msg_id long, label string, text string")
    r = S.class_message_counts(S.labelled(msgs)).first()
    assert (r.ham_messages, r.spam_messages, r.total_messages) == (1, 4, 5)


# Made-up plays of four tunes.
PLAYS = ["waltz", "polka", "waltz", "tango", "polka", "waltz", "reel", "waltz"]


def _cells(spark):
    rows = [(f"{i}_row", "info", "name", name, 1) for i, name in enumerate(PLAYS)]
    rows += [("0_row", "info", "name", "waltz", 1), ("1_row", "info", "device", "pc", 1), ("1_row", "info", "device", "tv", 2)]
    return spark.createDataFrame(rows, "row_key string, family string, qualifier string, value string, version long")


def test_play_counts(spark):
    got = {r.name: r.play_count for r in C.play_counts(_cells(spark)).collect()}
    assert got == {"waltz": 4, "polka": 2, "tango": 1, "reel": 1}


def test_latest_and_lookup(spark):
    cells = _cells(spark)
    latest = {(r.row_key, r.qualifier): r.value for r in C.latest_cells(cells).collect()}
    assert latest[("1_row", "device")] == "tv"
    requests = spark.createDataFrame(
        [("1_row", "info", "device"), ("1_row", "info", "device"), ("1_row", "info", "mood")],
        "row_key string, family string, qualifier string",
    )
    assert [tuple(r) for r in C.lookup_cells(cells, requests).collect()] == [("1_row", "info", "device", "tv")]


def test_upsert_replaces_only_put_cells(spark):
    target = spark.createDataFrame(
        [("song1", "details", "rank", "1"), ("song1", "details", "genre", "rock")],
        "row_key string, family string, qualifier string, value string",
    )
    puts = spark.createDataFrame(
        [("song1", "details", "rank", "5", 1), ("song1", "details", "rank", "7", 2), ("song9", "details", "rank", "2", 1)],
        "row_key string, family string, qualifier string, value string, seq long",
    )
    got = sorted(tuple(r) for r in C.upsert(target, puts, sequence="seq").collect())
    assert got == [
        ("song1", "details", "genre", "rock"),
        ("song1", "details", "rank", "7"),
        ("song9", "details", "rank", "2"),
    ]


def test_salted_join_equals_plain_join(spark):
    from quarry.operators.common import salted_join

    left = spark.createDataFrame([(k % 3, i) for i, k in enumerate([0] * 40 + [1] * 5 + [2, 7])], "k long, v long")
    right = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (5, "d")], "k long, w string")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in left.join(right, ["k"], how).collect())
        salted = sorted(tuple(r) for r in salted_join(left, right, ["k"], how, hot_rows=4).collect())
        assert plain == salted, how


def test_large_model_path_matches_broadcast(spark, monkeypatch):
    from quarry.operators import common

    msgs = spark.createDataFrame([(1, "now now Free"), (2, "hello"), (3, "  "), (4, "zzz")], "msg_id long, text string")
    model = _model(spark)
    small = sorted(tuple(r) for r in S.classify(msgs, model).collect())
    monkeypatch.setattr(common, "BROADCAST_MAX_ROWS", 1)
    monkeypatch.setattr(common, "HOT_KEY_ROWS", 1)
    large = sorted(tuple(r) for r in S.classify(msgs, model).collect())
    assert small == large


def test_salted_join_spreads_a_hot_key_over_tasks(spark):
    from quarry.operators.common import salted_join

    # One key holds most of the left rows.
    left = spark.range(0, 4000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    right = spark.createDataFrame([(0, "a"), (0, "b"), (5, "c")], "k long, w string")
    joined = salted_join(left, right, ["k"], hot_rows=300)
    tasks = joined.where("k = 0").select(F.spark_partition_id().alias("p")).distinct().count()
    assert joined.where("k = 0").count() == 6000
    assert tasks > 1
