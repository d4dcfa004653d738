"""Conversion funnels: how many keys pass a sequence of steps in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.common import lookup_join
from quarry.sources.sinks import materialize


def reached(events: DataFrame, steps: list[str], key: str, out: str) -> list[DataFrame]:
    """For each step, the keys that reach it and the time ``at`` which they do.

    A key reaches the first step with its earliest event of that type, and
    each later one with its earliest event after the time it reached the step
    before.  Every step looks at the events of its own type once: they meet the
    keys still in the funnel, split where a key has very many events, and only
    each task's earliest time per key is shuffled.  The tables are stored under
    ``out``, so that no step repeats the ones before it.
    """
    tables: list[DataFrame] = []
    for number, step in enumerate(steps, 1):
        of_type = events.where(F.col("type") == step).select(key, "ts")
        if tables:
            before = tables[-1].withColumnRenamed("at", "before")
            of_type = lookup_join(of_type, before, [key]).where(F.col("ts") > F.col("before"))
        tables.append(materialize(of_type.groupBy(key).agg(F.min("ts").alias("at")), f"{out}/step_{number}"))
    return tables


def funnel(events: DataFrame, steps: list[str], key: str, out: str) -> DataFrame:
    """``step, type, customers, share``: one row per step, with the number of
    keys that reach it and their share of those that reach the first (NULL if
    there are none).  ``events`` has ``key``, ``ts`` and ``type``; rows without
    a key or time do not count."""
    known = events.where(F.col(key).isNotNull() & F.col("ts").isNotNull())
    counts = [
        table.agg(F.count(F.lit(1)).alias("customers")).select(F.lit(number).alias("step"), F.lit(step).alias("type"), "customers")
        for number, (step, table) in enumerate(zip(steps, reached(known, steps, key, out)), 1)
    ]
    # One row per step: the window is as long as the funnel.
    first = F.first("customers").over(Window.orderBy("step"))
    return reduce(DataFrame.unionAll, counts).withColumn("share", F.try_divide("customers", first))
