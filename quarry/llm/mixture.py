"""Mix corpus sources to target weights, by DataFrame operations alone.

A token budget flows down a tree (domain, language, source).  Each node shares
its budget among its children by weight; a child that cannot use its share,
even when all its documents are repeated the permitted number of times, takes
what it can, and the rest goes to its siblings.  Only what a whole family
cannot use goes back to the siblings of its parent.  Each source then fills
its budget with whole epochs and the beginning of one more, in seeded order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import Workspace, read_table

# Times that a document may be repeated.
MAX_EPOCHS = 4

# Tokens wanted, as a multiple of the tokens there are.
BUDGET = 1.0

SEED = 17

# Parts into which a source's seeded order is cut.  Sums per part find the part
# where the budget runs out, and only that part's documents are sorted.
SLOTS = 4096

LEVELS = ["domain", "lang", "source"]

# Target weights by language; a language that is not named weighs 0.1, and
# domains and sources weigh the same as their siblings.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.2}

DOMAINS = 4


def tokens_of(text: Column) -> Column:
    """Number of words, the unit of the budget."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long")


def domain_of(source: Column) -> Column:
    """Domain of a source.  The documents name none, so sources are dealt to
    ``DOMAINS`` domains by a hash of their name."""
    return F.concat(F.lit("domain"), F.pmod(F.crc32(source.cast("binary")), F.lit(DOMAINS)).cast("string"))


def language_weight(lang: Column) -> Column:
    named = F.create_map(*[F.lit(x) for pair in LANGUAGE_WEIGHTS.items() for x in pair])
    return F.coalesce(F.element_at(named, lang), F.lit(0.1))


def _share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Add ``budget`` to ``nodes`` (``weight``, ``room``, ``given`` to the parent).

    Children are taken by the budget per weight at which they are full.  While
    the level that the others would reach fills the next child, it is full;
    from the first that is not, all get that level times their weight.
    """
    family = Window.partitionBy(*parents)
    by_need = family.orderBy(F.col("room") / F.col("weight"), "node")
    full_before = F.coalesce(F.sum("room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = nodes.withColumn("level", (F.col("given") - full_before) / weight_left)
    is_full = F.col("room") <= F.col("level") * F.col("weight")
    common = F.max(F.when(~is_full, F.col("level"))).over(family)
    return level.withColumn("budget", F.when(is_full, F.col("room")).otherwise(F.greatest(common, F.lit(0.0)) * F.col("weight")))


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, Column], total: Column, max_epochs: int) -> DataFrame:
    """Budget of every leaf.

    ``leaves`` holds the level columns and ``tokens``.  ``weights`` gives a
    level's weight by its column; siblings of other levels weigh the same.
    """
    leaves = leaves.withColumn("root", F.lit(0))
    given = leaves.groupBy("root").agg((F.sum("tokens") * total).cast("double").alias("given"))
    for depth, level in enumerate(levels):
        parents = ["root", *levels[:depth]]
        nodes = leaves.groupBy(*parents, level).agg((F.sum("tokens") * max_epochs).cast("double").alias("room"))
        nodes = nodes.withColumn("weight", F.greatest(weights.get(level, F.lit(1.0)).cast("double"), F.lit(1e-9))).withColumn("node", F.col(level))
        given = _share_out(nodes.join(given, parents), parents).select(*parents, level, F.col("budget").alias("given"))
    return given.drop("root").withColumnRenamed("given", "budget")


def mix(
    rows: DataFrame,
    size: Column,
    levels: dict[str, Column],
    weights: dict[str, Column],
    budget: float = BUDGET,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Rows that the mixture uses, with ``copies``: how often each is used.

    ``size`` is a row's token count and ``levels`` the tree from the root
    down.  Rows need a ``doc_id``, whose seeded hash orders an epoch.  An
    epoch's beginning ends with the document that reaches the budget, so a
    source exceeds it by less than one document.  A null level counts as an
    empty name; rows without tokens are free and come with the part of the
    order that is taken; repeated rows count each; a column ``copies`` of the
    input is replaced.  An empty table gives an empty mixture.
    """
    names = [f"_{name}" for name in levels]
    placed = rows.withColumns(
        {f"_{name}": F.coalesce(column.cast("string"), F.lit("")) for name, column in levels.items()} | {"_size": size}
    )
    store = Workspace(rows.sparkSession, "mixture")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    slot = F.pmod(F.shiftright(order, 40), F.lit(SLOTS))
    slots = store.store(placed.groupBy(*names, slot.alias("slot")).agg(F.sum("_size").alias("tokens")), "slots")
    leaves = slots.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    wanted = budgets(leaves, names, {f"_{k}": w for k, w in weights.items()}, F.lit(budget), max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).cast("int")
    plan = leaves.join(wanted, names).withColumn("epochs", F.least(epochs, F.lit(max_epochs)))
    rest = F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0))
    plan = plan.select(*names, "epochs", F.when(F.col("epochs") < max_epochs, rest).otherwise(0.0).alias("rest"))

    # The slot in which the beginning of the last epoch ends, and what is left there.
    running = Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.withColumn("before", F.coalesce(F.sum("tokens").over(running), F.lit(0)))
    last = before.join(plan, names).where("before < rest").groupBy(*names).agg(F.max(F.struct("slot", (F.col("rest") - F.col("before")).alias("left"))).alias("end"))
    plan = store.store(plan.join(last, names, "left").select(*names, "epochs", "end.slot", "end.left"), "plan")

    chosen = placed.withColumns({"_order": order, "_at": slot}).join(plan, names)
    inside = F.coalesce(F.col("_at") < F.col("slot"), F.lit(False))
    at_end = F.coalesce(F.col("_at") == F.col("slot"), F.lit(False))
    in_order = Window.partitionBy(*names).orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, -1)
    cut = chosen.where(at_end).withColumn("_before", F.coalesce(F.sum("_size").over(in_order), F.lit(0)))
    parts = [
        chosen.where(~at_end).withColumn("copies", F.col("epochs") + inside.cast("int")),
        cut.withColumn("copies", F.col("epochs") + (F.col("_before") < F.col("left")).cast("int")).drop("_before"),
    ]
    kept = [c for c in rows.columns if c != "copies"]
    return reduce(DataFrame.unionByName, [p.where("copies > 0").select(*kept, "copies") for p in parts])


def mix_documents(docs: DataFrame, size: Column, **options) -> DataFrame:
    """``mix`` over the domain, language and source of a document table."""
    levels = {"domain": domain_of(F.coalesce("source", F.lit(""))), "lang": F.col("lang"), "source": F.col("source")}
    return mix(docs, size, levels, {"lang": language_weight(F.col("_lang"))}, **options)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the mixture: ``doc_id, lang, source, n_tokens, copies``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", tokens_of(F.col("text")).alias("n_tokens"))
    counted = Workspace(spark, "mixture").store(docs, "counted")
    return mix_documents(counted, F.col("n_tokens"))
