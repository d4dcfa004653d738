"""Hidden factors of users and items, learned from ratings by alternating least
squares.

The learner wants small whole numbers as ids, so users and items are numbered
first.  A stored model is a folder with both numberings and the factors.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import lookup_join, top_k_per_group
from quarry.operators.ordering import number_globally
from quarry.sources.sinks import materialize

PREDICTED = "user_id long, rank int, item_id long, predicted float"


def usable(ratings: DataFrame) -> DataFrame:
    """``user_id, item_id, pref``: each user's mean preference for an item, from
    the rows that hold a finite one."""
    finite = ratings.where(F.abs("pref") < float("inf"))
    return finite.groupBy("user_id", "item_id").agg(F.avg("pref").alias("pref"))


def _numbered(rows: DataFrame, key: str, name: str, path: str) -> DataFrame:
    numbers = number_globally(rows.select(key).distinct(), [F.col(key)], f"{path}/sorted_{name}s", "_n")
    return materialize(numbers.select(key, F.col("_n").cast("int").alias(name)), f"{path}/{name}s")


def learn(rows: DataFrame, path: str, rank: int = 16, rounds: int = 10, regularisation: float = 0.1) -> None:
    """Learn ``rank`` factors from ``usable`` rows (at least one) and store the
    model at ``path``.

    Work and memory are spread over as many blocks of users and of items as
    there are cores; one item's ratings stay in one block.
    """
    users, items = _numbered(rows, "user_id", "user", path), _numbered(rows, "item_id", "item", path)
    coded = lookup_join(lookup_join(rows, users, ["user_id"]), items, ["item_id"])
    coded = materialize(coded.select("user", "item", F.col("pref").cast("float")), f"{path}/ratings")
    blocks = max(10, rows.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank, maxIter=rounds, regParam=regularisation, numUserBlocks=blocks, numItemBlocks=blocks,
        userCol="user", itemCol="item", ratingCol="pref", seed=42,
    )
    als.fit(coded).write().save(f"{path}/factors")


def best_unseen(ratings: DataFrame, path: str, k: int = 10) -> DataFrame:
    """``user_id, rank, item_id, predicted``: the ``k`` items with the highest
    predicted preference among those without any rating row of the user.

    Users are compared with all items in blocks that keep only the best items of
    each user.  As these may include items already seen, a user with ``s`` of
    them is given ``k`` more than ``s``.  Users with similar ``s`` go together,
    so what is kept grows with the ratings, not with users times items.  Users
    unknown to the model get no rows.
    """
    spark = ratings.sparkSession
    model = ALSModel.load(f"{path}/factors")
    users, items = spark.read.parquet(f"{path}/users"), spark.read.parquet(f"{path}/items")
    seen = materialize(ratings.select("user_id", "item_id").distinct(), f"{path}/seen")
    counts = seen.groupBy("user_id").agg(F.ceil(F.log(4.0, F.count(F.lit(1)))).cast("int").alias("size"))
    sized = materialize(users.join(counts, "user_id"), f"{path}/sizes")
    best = None
    # At most 16 sizes: a user has seen fewer than 4^16 items.
    for size in sorted(r.size for r in sized.select("size").distinct().collect()):
        group = model.recommendForUserSubset(sized.where(F.col("size") == size), k + 4**size)
        best = group if best is None else best.unionByName(group)
    if best is None:
        return spark.createDataFrame([], PREDICTED)
    pairs = best.select("user", F.inline("recommendations")).join(users, "user")
    unseen = lookup_join(pairs, items, ["item"]).join(seen, ["user_id", "item_id"], "left_anti")
    ranked = top_k_per_group(unseen, ["user_id"], [F.desc("rating"), F.asc("item_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int"), "item_id", F.col("rating").alias("predicted"))
