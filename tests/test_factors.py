"""Factor model: accuracy on held-out preferences, and the choice of items."""

from __future__ import annotations

import numpy as np

from quarry.operators import factors

RATING = "user_id long, item_id long, pref double"
FAR = 2**40


def planted(users: int = 80, items: int = 50) -> np.ndarray:
    """Made-up preferences that two factors explain."""
    rng = np.random.default_rng(7)
    return 1 + 4 * (rng.random((users, 2)) @ rng.random((2, items))) / 2


def test_held_out_preferences_are_predicted(spark, scratch):
    truth = planted()
    known = np.random.default_rng(8).random(truth.shape) < 0.6
    known[0, :-3] = True  # one user has seen almost everything
    rows = [(FAR + u, -FAR * i, float(truth[u, i])) for u, i in np.argwhere(known).tolist()]
    ratings = spark.createDataFrame(rows, RATING)
    factors.learn(factors.usable(ratings), scratch, rank=4, regularisation=0.01)
    got = {(r.user_id - FAR, -r.item_id // FAR): r.predicted for r in factors.best_unseen(ratings, scratch, truth.shape[1]).collect()}
    assert got.keys() == set(zip(*np.nonzero(~known)))
    hidden = truth[~known]
    errors = np.array([got[key] for key in zip(*np.nonzero(~known))]) - hidden
    assert np.sqrt(np.mean(errors**2)) < 0.25 * hidden.std()


def test_odd_ratings(spark, scratch):
    """Made-up rows: repeats are averaged, missing and endless values ignored,
    but an item with such a row still counts as seen."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, 10, 2.0), (1, 10, 4.0), (1, 11, None), (1, 12, nan), (2, 11, 5.0), (2, 12, 1.0), (2, 13, 3.0), (3, 10, -inf), (4, 10, None)]
    ratings = spark.createDataFrame(rows, RATING)
    usable = factors.usable(ratings)
    assert {tuple(r) for r in usable.collect()} == {(1, 10, 3.0), (2, 11, 5.0), (2, 12, 1.0), (2, 13, 3.0)}
    factors.learn(usable, scratch)
    assert {(r.user_id, r.item_id) for r in factors.best_unseen(ratings, scratch).collect()} == {(1, 13), (2, 10)}
