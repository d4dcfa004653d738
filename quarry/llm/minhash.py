"""Near-duplicate documents by MinHash signatures.

A document's signature holds, for each of many universal hash functions, the
smallest hash among its word n-grams.  Runs of a few minima (bands) are bucket
keys: documents as similar as required share at least one but for a chance
below one in a million.

Buckets are never paired off.  Each is led by its best connected document, and
a document is first compared with the leaders of its buckets; links found so
are joined by alternating stars.  Only where a leader's documents are then
still apart are they compared with each other, in blocks: signatures rule out
most pairs, and full sets decide the rest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import hashing
from quarry.llm.common import Workspace, read_table, sliced, whole_text
from quarry.llm.components import components
from quarry.llm.overlaps import overlaps
from quarry.llm.passages import list_column, signed

WORDS = 3
PERCENT = 85

# Minima in a band, and the chance that a pair just similar enough shares none.
ROWS = 5
MISSED = 1e-6

# Two similar sets agree in fewer minima than this many standard deviations
# below the expected number about once in three million pairs.
DEVIATIONS = 5

# Documents in a block, and n-grams that they hold in all.
BLOCK = 4096
BLOCK_VALUES = 1 << 22

# Bytes of text that are split into words, and n-grams that are hashed, at once.
_CHUNK = 1 << 20
_HASHED = 1 << 12

_SPACE = re.compile(rb"[ \t-\r]")


@lru_cache(maxsize=None)
def bands(percent: int) -> int:
    """Bands of a signature for this similarity."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(percent / 100, 0.99) ** ROWS))


@lru_cache(maxsize=None)
def _functions(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and terms of the hash functions."""
    drawn = np.random.default_rng(85).integers(0, 2**63, (2, bands(percent) * ROWS, 1), dtype=np.uint64)
    return drawn[0] * np.uint64(2) + np.uint64(1), drawn[1]


def word_hashes(text: bytes) -> np.ndarray:
    """Hash of every word with A to Z lower-cased, split chunk by chunk."""
    parts, begin = [np.zeros(0, np.uint64)], 0
    while begin < len(text):
        space = _SPACE.search(text, begin + _CHUNK)
        end = space.start() if space else len(text)
        parts.append(hashing.words(text[begin:end], fold_case=True))
        begin = end
    return np.concatenate(parts)


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct word n-grams; a shorter text is one
    n-gram, and a text without words has none."""
    tokens = word_hashes(text)
    if len(tokens) < words:
        return hashing.windows(tokens, len(tokens)) if len(tokens) else tokens
    found = [np.unique(hashing.windows(tokens[i : i + _CHUNK + words - 1], words)) for i in range(0, len(tokens) - words + 1, _CHUNK)]
    return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]


def signature(members: np.ndarray, percent: int) -> np.ndarray:
    """The upper halves of the smallest hashes of a set that is not empty."""
    factors, terms = _functions(percent)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for begin in range(0, len(members), _HASHED):
        hashed = members[begin : begin + _HASHED] * factors
        hashed += terms
        np.minimum(least, hashed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    begins = np.arange(0, len(minima), ROWS)
    return hashing.stretches(minima.astype(np.uint64) + np.uint64(1), begins, begins + ROWS) + begins.astype(np.uint64)


def least_agreement(percent: int) -> int:
    """Fewest equal minima with which a pair is still compared exactly."""
    share, n = percent / 100, bands(percent) * ROWS
    return int(share * n - DEVIATIONS * (n * share * (1 - share)) ** 0.5)


# Two hashes that name a set.
SET = ["set_a", "set_b"]


def _measure(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [shingles(text.as_py(), words) for text in batch.column("text")]
            minima = [signature(s, percent) if len(s) else np.zeros(0, np.uint32) for s in sets]
            keys = [signed(band_keys(m)) if len(m) else np.zeros(0, np.int64) for m in minima]
            names = [signed(np.array([f.reduce(hashing.mixed(s)) if len(s) else 0 for s in sets], np.uint64)) for f in (np.add, np.bitwise_xor)]
            columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), *map(pa.array, names), pa.array([m.tobytes() for m in minima], pa.binary()), list_column(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", *SET, "minima", "keys"])

    return run


def _members(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [signed(shingles(text.as_py(), words)) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), list_column(sets, pa.int64())], ["doc_id", "members"])

    return run


def _arrays(column: pa.Array) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for row in column]


def _signatures(column: pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint32).reshape(len(rows), -1)


def _agreeing(percent: int):
    """Keep the pairs whose signatures agree well enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            equal = (_signatures(batch.column("minima")) == _signatures(batch.column("leader_minima"))).sum(axis=1)
            yield batch.select(["doc_id", "leader"]).filter(pa.array(equal >= least_agreement(percent)))

    return run


def _linked(percent: int):
    """Keep the pairs whose full sets overlap enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "members", 1 << 20):
            linked = []
            for a, b in zip(_arrays(batch.column("members")), _arrays(batch.column("leader_members"))):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["doc_id", "leader"]).filter(pa.array(linked, pa.bool_())).rename_columns(["a", "b"])

    return run


def link_apart(rows: pa.Table, percent: int) -> pa.Table:
    """Links between documents of one tile that are in separate components, as
    many as join all components that similar documents connect."""
    ids, joined, block = rows["doc_id"].to_numpy(), rows["component"].to_numpy().copy(), rows["block"].to_numpy()
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    minima, members = _signatures(rows["minima"].combine_chunks()), _arrays(rows["members"].combine_chunks())
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    near = np.zeros((len(one), len(other)), bool)
    for i, row in enumerate(one):
        apart = np.flatnonzero((joined[other] != joined[row]) & (ids[other] > ids[row] if low == high else True))
        near[i, apart] = (minima[other[apart]] == minima[row]).sum(axis=1) >= least_agreement(percent)
    links = []
    if near.any():
        one, other, near = one[near.any(axis=1)], other[near.any(axis=0)], near[np.ix_(near.any(axis=1), near.any(axis=0))]
        common = overlaps([members[i] for i in one], [members[j] for j in other])
        size = np.array(list(map(len, members)))
        near &= 100 * common >= percent * (size[one][:, None] + size[other] - common)
        for i, row in enumerate(one):
            for j in other[near[i]]:
                if joined[row] != joined[j]:
                    links.append((ids[row], ids[j]))
                    joined[joined == joined[j]] = joined[row]
    return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


TILE = ["leader", "low", "high"]


def _by_tile(percent: int):
    """Solve tile after tile; rows come sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in sliced(batches, "members", 1 << 22):
            tile = np.stack([batch.column(c).to_numpy() for c in TILE], axis=1)
            cuts = [0, *(np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1).tolist(), len(tile)]
            for begin, end in zip(cuts, cuts[1:]):
                part = pa.Table.from_batches([batch.slice(begin, end - begin)])
                if held and any(held[0][c][0] != part[c][0] for c in TILE):
                    yield from link_apart(pa.concat_tables(held), percent).to_batches()
                    held = []
                held.append(part)
        if held:
            yield from link_apart(pa.concat_tables(held), percent).to_batches()

    return run


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Components of documents that share at least ``percent`` in a hundred of
    their distinct ``words``-grams.

    Words end at ASCII white space, and A to Z are lower-cased.  Returns
    ``doc_id, n_shingles, component_id, kept`` for every row; a component is
    named by its smallest document id, and that document is the one to keep.  A
    text of fewer words is one shorter n-gram; null, empty and blank texts have
    none and are linked with nothing.  Rows with equal ids count as one document.

    Links are exact.  A pair is missed if no band of its signatures agrees, with
    a chance of ``MISSED`` at most, and far less for closer pairs.
    """
    store = Workspace(docs.sparkSession, "minhash")
    kind = "doc_id long, size long, set_a long, set_b long, minima binary, keys array<long>"
    measured = store.store(whole_text(docs).mapInArrow(_measure(words, percent), kind), "measured")
    rows = measured.select("doc_id", "size", *SET)
    first = store.store(rows.where("size > 0").groupBy(*SET).agg(F.min("doc_id").alias("first_id")), "first")
    # One document stands for all with the same set.
    distinct = measured.join(first.withColumnRenamed("first_id", "doc_id"), [*SET, "doc_id"], "left_semi")
    places = distinct.select("doc_id", F.explode("keys").alias("key")).distinct()
    several = store.store(places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "several")
    buckets = store.store(places.join(several.hint("shuffle_hash"), "key"), "buckets")
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    leaders = buckets.join(company, "doc_id").groupBy("key").agg(F.max(F.struct("company", "doc_id")).alias("top"))
    led = store.store(buckets.join(leaders.select("key", F.col("top.doc_id").alias("leader")), "key").select("leader", "doc_id").distinct(), "led")

    # Every document against the leaders of its buckets.
    busy = led.select("doc_id").distinct()
    minima = store.store(distinct.select("doc_id", "minima").join(busy, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "minima")
    members = whole_text(docs).join(busy, "doc_id", "left_semi").mapInArrow(_members(words), "doc_id long, members array<long>")
    members = store.store(members.where(F.size("members") > 0).dropDuplicates(["doc_id"]), "members")
    of_leader = lambda side: side.toDF("leader", f"leader_{side.columns[1]}")
    pairs = led.where("doc_id <> leader").join(minima, "doc_id").join(of_leader(minima), "leader")
    near = store.store(pairs.mapInArrow(_agreeing(percent), "doc_id long, leader long"), "near")
    compared = near.join(members, "doc_id").join(of_leader(members), "leader")
    links = store.store(compared.mapInArrow(_linked(percent), "a long, b long"), "links")
    joined = components(links, store, "joined")

    # Leaders whose documents are still in several components.
    node = joined.withColumnRenamed("node", "doc_id")
    labelled = led.join(node, "doc_id", "left").select("leader", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    labelled = store.store(labelled.join(members.select("doc_id", F.size("members").alias("values")), "doc_id"), "labelled")
    held = labelled.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.sum("values").alias("held"), F.min("component").alias("x"), F.max("component").alias("y"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("held") / BLOCK_VALUES)).cast("int")
    held = held.where("x <> y").select("leader", blocks.alias("blocks"))
    dealt = labelled.join(held, "leader").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = dealt.select("leader", "doc_id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tiles = tiles.join(minima, "doc_id").join(members, "doc_id").repartition(*TILE).sortWithinPartitions(*TILE)
    more = store.store(tiles.mapInArrow(_by_tile(percent), "a long, b long"), "more")
    whole = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), store, "whole")

    named = first.join(whole, F.col("first_id") == F.col("node"), "left").select(*SET, F.coalesce("component", "first_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, SET, "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among the documents, and which of each group to keep."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
