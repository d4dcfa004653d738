"""Documents whose sets of word n-grams overlap almost fully.

Candidates come from tiles, one for each band of sizes of a pair's smaller set.
In a tile the hash space is cut into more parts than two similar sets of that
size can differ in, so they agree on a whole part; each part's content is a key.  Pairs
that share a key are compared by hashed bitmaps, whose differing bits bound the
overlap from above, and then by intersecting the sorted sets.

Large groups are never paired off.  Every key is led by its most connected
document, and a document is first compared with one of its leaders only.  A key is looked at again, in blocks of
bounded size, only if its documents are still in separate components.

Similar documents are always in one component, so their links are counted by
comparing all distinct sets of each component, once, in tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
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
PERCENT = 90

# Ways of cutting the hash space that are tried for a set with empty parts.
SEEDS = 4

# 64-bit cells of a bitmap signature.
BITMAP = 64

# Documents in a block of a tile comparison, and n-grams that they hold in all
# where whole sets are compared.  Crowds that fit one block are copied nowhere.
BLOCK = 4096
BLOCK_VALUES = 1 << 22

# Sets in a block when links are counted, and values that they hold in all.
COUNTED_BLOCK = 1024
COUNTED_VALUES = 1 << 20

# Largest set size of each band; bands grow by half.
_BAND_ENDS = [1]
while _BAND_ENDS[-1] < 2**40:
    _BAND_ENDS.append(_BAND_ENDS[-1] * 3 // 2 + 1)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the text's distinct word n-grams; a shorter text is one
    n-gram, and a text without words has none."""
    tokens = hashing.words(text, fold_case=True)
    if 0 < len(tokens) < words:
        return signed(hashing.windows(tokens, len(tokens)))
    return np.unique(signed(hashing.windows(tokens, words)))


def _similar(common: int, a: int, b: int, percent: int) -> bool:
    return 100 * common >= percent * (a + b - common)


@lru_cache(maxsize=None)
def _parts(tile: int, percent: int) -> tuple[int, int]:
    """Most places in which similar sets differ if the smaller belongs to the
    tile's band, and a number of parts so much larger that hardly any set has
    as many empty ones as the surplus."""
    differences = _BAND_ENDS[tile] * (100 - percent) // percent
    smallest, parts = _BAND_ENDS[tile - 1] + 1, differences + 2
    while parts < 2 * differences and parts * math.exp(-smallest / parts) > 0.6 * (parts - differences):
        parts += 1 + parts // 100
    return differences, parts


def tile_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, at least one of which every similar set has too.

    Two similar sets of at most ``n`` members differ in at most ``n * (100 -
    percent) / percent`` places, so among more parts than that, some are equal.
    If those could all be empty, the set is cut anew with another seed; a
    partner with the same trouble does the same.  After ``SEEDS`` cuts the
    smallest members serve as keys: among one more of them than there can be
    differences, similar sets have one in common.
    """
    size, values = len(members), members.view(np.uint64)
    band = int(np.searchsorted(_BAND_ENDS, size))
    keys = []
    smallest_partner = -(-size * percent // 100)
    for tile in range(int(np.searchsorted(_BAND_ENDS, smallest_partner)), band + 1):
        differences, parts = _parts(tile, percent)
        if not differences:
            continue  # only equal sets are similar, and those are joined before
        for seed in range(SEEDS):
            spread = hashing.mixed(values + np.uint64(seed + 1))
            part = ((spread >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            begins = np.flatnonzero(np.diff(part[order].astype(np.int64), prepend=-1))
            content = np.add.reduceat(spread[order], begins)
            place = part[order][begins] + np.uint64((tile * (SEEDS + 1) + seed) << 40)
            keys.append(hashing.mixed(content ^ hashing.mixed(place)))
            if parts - len(begins) < parts - differences:
                break
        else:
            keys.append(hashing.mixed(np.sort(values)[: differences + 1] + np.uint64(tile)))
    return signed(np.unique(np.concatenate(keys))) if keys else np.zeros(0, np.int64)


def bitmap(members: np.ndarray) -> np.ndarray:
    """Signature with one bit set for each member."""
    cells = np.zeros(BITMAP, np.uint64)
    spread = members.view(np.uint64)
    np.bitwise_or.at(cells, (spread & np.uint64(BITMAP - 1)).astype(int), np.uint64(1) << (spread >> np.uint64(58)))
    return cells


def overlap_bound(a: np.ndarray, size_a: np.ndarray, b: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most members that sets with these bitmaps and sizes can share: a bit
    that only one bitmap has stands for a member that the other set lacks."""
    only_a, only_b = (np.bitwise_count(x).sum(axis=-1, dtype=np.int64) for x in (a & ~b, b & ~a))
    return np.minimum(size_a - only_a, size_b - only_b)


# Two hashes that name a set.
SET = ["set_a", "set_b"]


def _names(sets: list[np.ndarray]) -> list[pa.Array]:
    spread = [hashing.mixed(s.view(np.uint64)) for s in sets]
    names = [[int(f.reduce(x)) if len(x) else 0 for x in spread] for f in (np.add, np.bitwise_xor)]
    return [pa.array(signed(np.array(n, np.uint64))) for n in names]


def _measure(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), *_names(sets)]
            yield pa.RecordBatch.from_arrays([*columns, list_column([tile_keys(s, percent) if len(s) else s for s in sets], pa.int64())], ["doc_id", "size", *SET, "keys"])

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            bits = [signed(bitmap(s)) for s in sets]
            columns = [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), list_column(bits, pa.int64()), list_column(sets, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *_names(sets)], ["doc_id", "size", "bits", "members", *SET])

    return run


def _numpy(column: pa.Array) -> list[np.ndarray]:
    return [row.values.to_numpy(zero_copy_only=False) for row in column]


def _may_be_similar(percent: int) -> F.Column:
    """``overlap_bound`` as a column, for a document and its leader."""

    def only(one: str, other: str) -> F.Column:
        cells = F.zip_with(one, other, lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        return F.aggregate(cells, F.lit(0).cast("long"), lambda total, n: total + n)

    bound = F.least(F.col("size") - only("bits", "leader_bits"), F.col("leader_size") - only("leader_bits", "bits"))
    return 100 * bound >= percent * (F.col("size") + F.col("leader_size") - bound)


def _links_to_leader(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "members", 1 << 20):
            pairs = zip(_numpy(batch.column("members")), _numpy(batch.column("leader_members")))
            linked = [_similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b), percent) for a, b in pairs]
            out = batch.filter(pa.array(linked, pa.bool_()))
            yield pa.RecordBatch.from_arrays([out.column("doc_id"), out.column("leader")], ["a", "b"])

    return run


def _near(rows: pa.Table, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a tile the later rows that its bitmap does not rule out:
    those of the other block, or of the tile's only one."""
    size, block = rows["size"].to_numpy(), rows["block"].to_numpy()
    crossing = rows["low"][0].as_py() != rows["high"][0].as_py()
    bits = np.array(_numpy(rows["bits"].combine_chunks())).view(np.uint64)
    for i in range(len(size) - 1):
        later = slice(i + 1, None)
        bound = overlap_bound(bits[i], size[i], bits[later], size[later])
        near = 100 * bound >= percent * (size[i] + size[later] - bound)
        if crossing:
            near &= block[later] != block[i]
        yield i, np.flatnonzero(near) + i + 1


def _link(rows: pa.Table, percent: int, exact: bool) -> pa.Table:
    """Links of a tile between documents in separate components.

    With ``exact`` they are the similar pairs that join components; without,
    the pairs that the bitmaps allow, as far as they join documents anew.
    """
    ids, component = rows["doc_id"].to_pylist(), rows["component"].to_numpy()
    joined = component.copy() if exact else np.arange(len(ids))
    near = [(i, later[component[later] != component[i]]) for i, later in _near(rows, percent)]
    near = [(i, later) for i, later in near if len(later)]
    if exact and near:
        near = _confirmed(rows, near, percent)
    links = []
    for i, later in near:
        for j in later[joined[later] != joined[i]].tolist():
            if joined[i] != joined[j]:
                links.append((ids[i], ids[j]))
                joined[joined == joined[j]] = joined[i]
    return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def _confirmed(rows: pa.Table, near: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Of the pairs in ``near`` those whose sets are similar."""
    size, block, sets = rows["size"].to_numpy(), rows["block"].to_numpy(), _numpy(rows["members"].combine_chunks())
    sides = [np.flatnonzero(block == rows[c][0].as_py()) for c in ("low", "high")]
    shared = overlaps(*([sets[i] for i in side] for side in sides))
    place = np.zeros((2, len(size)), np.int64)
    for side, at in zip(sides, place):
        at[side] = np.arange(len(side))
    for i, later in near:
        low = block[i] == rows["low"][0].as_py()
        common = shared[place[0][i], place[1][later]] if low else shared[place[0][later], place[1][i]]
        yield i, later[100 * common >= percent * (size[i] + size[later] - common)]


TILE = ["key", "low", "high"]


def _by_tile(solve: Callable[[pa.Table], pa.Table], column: str):
    """Apply ``solve`` to every tile.  Rows come sorted by tile, and a tile has
    two blocks at most; ``column`` is the largest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in sliced(batches, column, 1 << 20):
            rows = pa.Table.from_batches([batch])
            tile = np.stack([batch.column(c).to_numpy() for c in TILE], axis=1)
            cuts = [0, *(np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1).tolist(), len(tile)]
            for begin, end in zip(cuts, cuts[1:]):
                part = rows.slice(begin, end - begin)
                if held and any(held[0][c][0] != part[c][0] for c in TILE):
                    yield from solve(pa.concat_tables(held)).to_batches()
                    held = []
                held.append(part)
        if held:
            yield from solve(pa.concat_tables(held)).to_batches()

    return run


def _dealt(groups: DataFrame, name: list[str], blocks: F.Column) -> DataFrame:
    """Deal the members of every group into blocks, and copy them to each tile
    of two blocks."""
    dealt = groups.withColumn("block", F.pmod(F.xxhash64(*name), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def _link_groups(groups: DataFrame, content: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Compare the documents of every group (``key, doc_id, component``, and
    the group's size ``n``) in tiles of two blocks."""
    tiles = _dealt(groups, ["doc_id"], F.ceil(F.col("n") / BLOCK).cast("int")).select("key", "doc_id", "component", "block", "low", "high")
    rows = tiles.join(content, "doc_id").repartition(*TILE).sortWithinPartitions(*TILE)
    return rows.mapInArrow(_by_tile(lambda tile: _link(tile, percent, exact), "members" if exact else "bits"), "a long, b long")


def _apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each set by its difference from the leader's."""
    for batch in sliced(batches, "members", 1 << 20):
        pairs = zip(_numpy(batch.column("members")), _numpy(batch.column("leader_members")))
        apart = list_column([np.setxor1d(a, b, assume_unique=True) for a, b in pairs], pa.int64())
        columns = ["key", *SET, "size", "copies"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, columns), apart], [*columns, "apart"])


def _count(rows: pa.Table, percent: int) -> pa.Table:
    """For each set of a tile the documents with another, similar set: in the
    other block, or in the tile's only one.

    Two sets differ where their differences from the leader do.
    """
    size, copies, block = (rows[c].to_numpy() for c in ("size", "copies", "block"))
    apart = _numpy(rows["apart"].combine_chunks())
    lengths = np.array([len(x) for x in apart])
    low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
    one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
    _, value, times = np.unique(np.concatenate(apart), return_inverse=True, return_counts=True)
    # Only values that several sets have can be shared; they are numbered anew.
    number = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[value]
    row = np.repeat(np.arange(len(apart)), lengths)
    order = np.argsort(number, kind="stable")
    number, row = number[order], row[order]
    shared = np.zeros((len(one), len(other)), np.int64)
    width = 2048
    for start in range(0, int((times > 1).sum()), width):
        begin, end = np.searchsorted(number, [start, start + width])
        has = np.zeros((len(apart), width), np.float32)
        has[row[begin:end], number[begin:end] - start] = 1
        shared += (has[one] @ has[other].T).astype(np.int64)
    total = size[one][:, None] + size[other]
    common = (total - (lengths[one][:, None] + lengths[other] - 2 * shared)) // 2
    similar = 100 * common >= percent * (total - common)
    links = np.zeros(len(apart), np.int64)
    if low == high:
        np.fill_diagonal(similar, False)
    else:
        links[other] = copies[one] @ similar
    links[one] = similar @ copies[other]
    return pa.table([rows["set_a"], rows["set_b"], pa.array(links)], [*SET, "links"])


def _count_links(named: DataFrame, sets: DataFrame, store: Workspace, percent: int) -> DataFrame:
    """``set_a, set_b, links``: for every set (with its ``component_id`` and the
    number of documents that are ``copies`` of it) the documents whose set is
    another, similar one."""
    together = named.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*SET)).alias("leader")).where("n > 1")
    grouped = named.join(together, "component_id").withColumnRenamed("component_id", "key")
    content = store.store(grouped.join(sets.select(*SET, "size", "members"), SET).dropDuplicates(SET), "content")
    leaders = content.where(F.struct(*SET) == F.col("leader")).select("key", F.col("members").alias("leader_members"))
    kind = "key long, set_a long, set_b long, size long, copies long, apart array<long>"
    apart = store.store(content.join(leaders, "key").select("key", *SET, "size", "copies", "members", "leader_members").mapInArrow(_apart, kind), "differences")
    held = apart.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("apart")).alias("values"))
    blocks = F.ceil(F.greatest(F.col("n") / COUNTED_BLOCK, F.col("values") / COUNTED_VALUES)).cast("int")
    tiles = _dealt(apart.join(held, "key"), SET, blocks).drop("n", "values", "other").repartition(*TILE).sortWithinPartitions(*TILE)
    counted = tiles.mapInArrow(_by_tile(lambda tile: _count(tile, percent), "apart"), "set_a long, set_b long, links long")
    return store.store(counted.groupBy(*SET).agg(F.sum("links").alias("links")), "counted")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, count_links: bool = False) -> DataFrame:
    """Components of documents linked by similarity.

    Two documents are linked when their sets of distinct ``words``-grams, over
    words with A to Z lower-cased, share at least ``percent`` in a hundred of
    their union.  Returns ``doc_id, n_shingles, component_id`` for every input
    row; the component is named by its smallest document id.  A text of fewer
    words is one shorter n-gram; null, empty and blank texts have none and are
    linked with nothing.  Rows with equal ids count as one document.

    With ``count_links`` a column ``n_links`` holds the number of other documents
    that the row's text is linked with, copies included; an id that stands with
    several texts counts once for each.
    """
    store = Workspace(docs.sparkSession, "similar_documents")
    measured = whole_text(docs).mapInArrow(_measure(words, percent), "doc_id long, size long, set_a long, set_b long, keys array<long>")
    measured = store.store(measured, "measured")
    copies = [F.count_distinct("doc_id").alias("copies")] if count_links else []
    first = store.store(measured.where("size > 0").groupBy(*SET).agg(F.min("doc_id").alias("first_id"), *copies), "first")

    # Keys that several distinct sets have, with the first document of each set.
    places = measured.select("doc_id", *SET, F.explode("keys").alias("key"))
    several = store.store(places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "several")
    found = places.join(several.hint("shuffle_hash"), "key").join(first.select(*SET, F.col("first_id").alias("doc_id")), [*SET, "doc_id"])
    shared = store.store(found.select("doc_id", "key").distinct(), "shared")
    rows = store.store(measured.select("doc_id", "size", *SET), "rows")
    store.discard("measured")
    crowds = store.store(shared.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "crowds")
    crowded = store.store(shared.join(crowds.hint("shuffle_hash"), "key"), "crowded")
    store.keep("first", "rows", "crowded")

    # The document whose keys have the most company leads each of its keys.
    company = store.store(crowded.groupBy("doc_id").agg(F.sum("n").alias("company")), "company")
    leaders = store.store(crowded.join(company, "doc_id").groupBy("key").agg(F.max_by("doc_id", "company").alias("leader")), "leaders")
    texts = whole_text(docs).join(company.select("doc_id").hint("shuffle_hash"), "doc_id")
    sets = store.store(texts.mapInArrow(_sets(words), "doc_id long, size long, bits array<long>, members array<long>, set_a long, set_b long"), "sets")
    # Of its keys' leaders, a document is compared with the one it meets most.
    met = crowded.join(leaders, "key").groupBy("doc_id", "leader").agg(F.count(F.lit(1)).alias("times"))
    pairs = store.store(met.groupBy("doc_id").agg(F.max_by("leader", "times").alias("leader")).where("doc_id <> leader"), "pairs")
    # Bitmaps first; only pairs that they do not rule out bring their sets along.
    bits, members = sets.select("doc_id", "size", "bits"), sets.select("doc_id", "members")
    of_leader = lambda side: side.toDF("leader", *(f"leader_{c}" for c in side.columns[1:]))
    near = pairs.join(bits, "doc_id").join(of_leader(bits), "leader").where(_may_be_similar(percent))
    near = store.store(near.select("doc_id", "leader"), "near")
    whole_pairs = near.join(members, "doc_id").join(of_leader(members), "leader")
    links = store.store(whole_pairs.mapInArrow(_links_to_leader(percent), "a long, b long"), "links")
    joined = components(links, store, "joined")

    # Keys whose documents are still apart; of keys with the same documents, one.
    node = joined.withColumnRenamed("node", "doc_id")
    labelled = store.store(crowded.join(node, "doc_id", "left").select("key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")), "labelled")
    apart = labelled.groupBy("key", "n").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("sum")
    )
    apart = store.store(apart.where("x <> y").groupBy("who", "sum", "n").agg(F.min("key").alias("key")).select("key"), "apart")
    # Bitmaps leave few documents that may be linked.  Those that hang together
    # are compared exactly, once, however many keys they share.
    maybe = store.store(_link_groups(labelled.join(apart, "key"), bits, percent, exact=False), "maybe")
    group = components(maybe, store, "group")
    group = group.unionByName(group.select(F.col("component").alias("node"), "component").distinct()).toDF("doc_id", "key")
    # A group counts as more documents if their sets are large.
    held = F.sum("size") * (BLOCK / BLOCK_VALUES)
    sizes = group.join(sets.select("doc_id", "size"), "doc_id").groupBy("key").agg(F.greatest(F.count(F.lit(1)), held).alias("n"))
    group = group.join(sizes, "key")
    group = group.join(labelled.select("doc_id", "component").distinct(), "doc_id")
    more = store.store(_link_groups(group, sets.drop(*SET), percent, exact=True), "more")
    whole = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more), store, "whole")

    named = first.join(whole, F.col("first_id") == F.col("node"), "left").withColumn("component_id", F.coalesce("component", "first_id"))
    named = store.store(named.drop("first_id", "node", "component"), "named")
    own = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), own.alias("component_id")]
    if count_links:
        named = named.join(_count_links(named, sets, store, percent), SET, "left")
        columns.append(F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))
    store.keep("rows", "named", "counted")
    return rows.join(named, SET, "left").select(*columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similarity component and number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents"), count_links=True)
