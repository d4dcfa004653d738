"""Exact BM25 search of documents by documents, with block-max WAND pruning.

Each task cuts its documents into shards of a bounded number of postings and
builds an inverted index of one shard at a time.  The best hits that a query has
found so far set the score that a document of the next shard has to reach:

* the lists of common words are read for many queries at once, as one product of
  their weights with a matrix of score parts;
* of the other lists the weakest, which together add little, are left for later;
* a document is a pivot if its score so far can still reach the needed one with
  the largest parts of the weak lists, first over all documents and then in the
  document's own block;
* the weak lists are read only in the blocks of pivots.

Document frequencies and the mean length come from all documents, so the best
hits of all tasks merge into the exact ranking.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import hashing
from quarry.llm.common import Workspace, read_table, sliced, whole_text
from quarry.llm.passages import list_column, signed

HITS = 10

# The usual saturation and length parameters of BM25.
K1 = 1.2
B = 0.75

# Bytes of terms in a shard (eight a posting), documents in a block, and words
# of all queries that are sent to the tasks at once (16 bytes each).
SHARD = 8 << 20
BLOCK = 8
QUERY_WORDS = 1 << 19

# Words in one of this many documents of a shard or more are common, as far as their
# matrix stays within so many cells (eight bytes each).
COMMON = 30
CELLS = 1 << 20

# Lists are weak as long as they add up to this share of the score to reach.  A
# larger share reads fewer lists but leaves more pivots (at 1/4, about one in a
# hundred documents).
WEAK = 0.25

# Scores are rounded to this many places before hits are ordered.
PLACES = 9


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        found = [np.unique(signed(hashing.words(t.as_py(), fold_case=True)), return_counts=True) for t in batch.column("text")]
        columns = [list_column([f[0] for f in found], pa.int64()), list_column([f[1] for f in found], pa.int32())]
        lengths = pa.array([int(f[1].sum()) for f in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lengths, *columns], ["doc_id", "length", "terms", "times"])


def _expand(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``begin`` to ``end``, one range after another."""
    sizes = ends - begins
    return np.arange(sizes.sum()) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)


class Shard:
    """Inverted index of some documents, each with at least one word.

    Every list, and every block of neighbouring documents in it, comes with its
    largest score part.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, times: np.ndarray, mean: float) -> None:
        self.ids = ids
        doc = np.repeat(np.arange(len(ids)), sizes)
        part = times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[doc] / mean))
        order = np.argsort(terms, kind="stable")
        terms, self.doc, self.part = terms[order], doc[order], part[order]
        block = self.doc // BLOCK
        opens_list = np.append(True, terms[1:] != terms[:-1])
        self.begins = np.flatnonzero(opens_list | np.append(True, block[1:] != block[:-1]))
        self.ends = np.append(self.begins[1:], len(terms))
        self.block = block[self.begins]
        self.block_most = np.maximum.reduceat(self.part, self.begins)
        lists = np.flatnonzero(opens_list)
        self.terms, self.most = terms[lists], np.maximum.reduceat(self.part, lists)
        self.lists = np.append(lists, len(terms))
        self.blocks = np.searchsorted(self.begins, self.lists)

    def places(self, terms: np.ndarray) -> np.ndarray:
        """The number of each term's list, or -1."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def _scores(self, begins: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
        postings = _expand(begins, ends)
        return np.bincount(self.doc[postings], np.repeat(weights, ends - begins) * self.part[postings], len(self.ids))

    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the longest lists, and their score parts by list and
        document."""
        sizes = np.diff(self.lists)
        longest = np.argsort(-sizes, kind="stable")[: CELLS // len(self.ids)]
        longest = longest[sizes[longest] * COMMON >= len(self.ids)]
        postings = _expand(self.lists[longest], self.lists[longest + 1])
        parts = np.zeros((len(longest), len(self.ids)))
        parts[np.repeat(np.arange(len(longest)), sizes[longest]), self.doc[postings]] = self.part[postings]
        return longest, parts

    def search(self, lists: np.ndarray, weights: np.ndarray, least: float, known: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that share a word and score at
        least ``least``; ``known`` holds every document's score in other lists."""
        reach = weights * self.most[lists]
        order = np.argsort(reach)
        lists, weights, reach = lists[order], weights[order], np.cumsum(reach[order])
        weak = int(np.searchsorted(reach, least * WEAK))
        strong = lists[weak:]
        scores = self._scores(self.lists[strong], self.lists[strong + 1], weights[weak:]) + known
        pivots = np.flatnonzero((scores > 0) & (scores + (reach[weak - 1] if weak else 0.0) >= least))
        if weak and len(pivots):
            first, last = self.blocks[lists[:weak]], self.blocks[lists[:weak] + 1]
            entries, weight = _expand(first, last), np.repeat(weights[:weak], last - first)
            rest = np.bincount(self.block[entries], weight * self.block_most[entries], len(self.ids) // BLOCK + 1)
            pivots = pivots[scores[pivots] + rest[pivots // BLOCK] >= least]
            opened = np.zeros(len(rest), bool)
            opened[pivots // BLOCK] = True
            taken = opened[self.block[entries]]
            scores += self._scores(self.begins[entries[taken]], self.ends[entries[taken]], weight[taken])
        hits = pivots[scores[pivots] >= least]
        return self.ids[hits], scores[hits]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best different ids, ties to the smaller one."""
    order = np.lexsort((ids, -scores))
    first = np.sort(np.unique(ids[order], return_index=True)[1])[:k]
    return ids[order][first], scores[order][first]


class Queries(NamedTuple):
    """Queries with the words of all of them in one array; those of query ``i``
    end at ``ends[i]``."""

    ids: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _flat(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False)


def _lengths(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False)


def _by_query(shard: Shard, asked: Queries, places: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's number, which of its words have a list still to read, and
    every document's score in the lists of common words."""
    longest, parts = shard.common()
    row = np.full(len(shard.terms) + 1, -1)
    row[longest] = np.arange(len(longest))
    # Words without a list have place -1, the last row.
    row = row[places]
    begins = np.append(0, asked.ends)
    step = max(1, CELLS // max(parts.shape))
    for first in range(0, len(asked.ids), step):
        ends = begins[first : first + step + 1]
        words = np.flatnonzero(row[ends[0] : ends[-1]] >= 0) + ends[0]
        weights = np.zeros((len(ends) - 1, len(longest)))
        weights[np.searchsorted(ends, words, side="right") - 1, row[words]] = asked.weights[words]
        scores = weights @ parts
        for i, (begin, end) in enumerate(zip(ends, ends[1:])):
            yield first + i, np.flatnonzero((places[begin:end] >= 0) & (row[begin:end] < 0)) + begin, scores[i]


def _search(sent, k: int, mean: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search one partition's documents for the broadcast queries ``sent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked: Queries = sent.value
        best = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked.ids)
        for batch in sliced(batches, "terms", SHARD):
            ids, lengths, terms, times = (batch.column(c) for c in ("doc_id", "length", "terms", "times"))
            shard = Shard(ids.to_numpy(), lengths.to_numpy(), _lengths(terms), _flat(terms), _flat(times), mean)
            places = shard.places(asked.terms)
            # So many rows hold k different ids besides the query's own.
            enough = (k + 1) * int(np.unique(shard.ids, return_counts=True)[1].max())
            for i, rare, scored in _by_query(shard, asked, places):
                # A score just below the worst hit's may still round to a tie with it.
                least = max(best[i][1][-1] - 10.0**-PLACES, 0.0) if len(best[i][0]) == k else 0.0
                found, scores = shard.search(places[rare], asked.weights[rare], least, scored)
                if len(found) > enough:
                    top = scores >= np.partition(scores, -enough)[-enough] - 10.0**-PLACES
                    found, scores = found[top], scores[top]
                other = found != asked.ids[i]
                if other.any():
                    found, scores = found[other], np.round(scores[other], PLACES)
                    best[i] = _best(np.append(best[i][0], found), np.append(best[i][1], scores), k)
        if best:
            query = np.repeat(asked.ids, [len(b[0]) for b in best])
            hits = [np.concatenate([b[i] for b in best]) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (query, *hits)], ["query_id", "doc_id", "score"])

    return run


def _weighted_queries(counted: DataFrame, is_query: F.Column, store: Workspace, documents: int) -> tuple[DataFrame, int]:
    """``query_id, words, weights, turn`` and the number of turns.  Each turn
    holds about ``QUERY_WORDS`` words (a longer query stands alone at worst)."""
    asked = counted.where(is_query).select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term")).distinct()
    asked = store.store(asked, "asked")
    turns = max(1, -(-asked.count() // QUERY_WORDS))
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(documents) - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight")
    wanted = held.join(asked.select("term").distinct(), "term").select("term", rarity)
    listed = asked.join(store.store(wanted, "weights"), "term").groupBy("query_id").agg(F.collect_list(F.struct("term", "weight")).alias("x"))
    turn = F.pmod(F.xxhash64("query_id"), F.lit(turns)).alias("turn")
    return store.store(listed.select("query_id", F.col("x.term").alias("words"), F.col("x.weight").alias("weights"), turn), "queries"), turns


def search(docs: DataFrame, is_query: F.Column, k: int = HITS) -> DataFrame:
    """``query_id, rank, doc_id, score``: for each document that meets
    ``is_query`` the ``k`` other documents of largest BM25 score.

    The whole text is the query, each distinct word counting once; words end at
    ASCII white space and A to Z are lower-cased.  Documents that share no word
    with the query are no hits, so null, empty and blank texts have and are
    none.  Scores are rounded to nine places, and ties then go to the smaller
    id.  Rows that repeat an id are one query with the words of all of them,
    and one hit with the best of their scores.

    Queries are sent to the tasks in turns of bounded size; each turn reads the
    stored terms of all documents once and stores its hits.
    """
    spark = docs.sparkSession
    store = Workspace(spark, "ranked_search")
    counted = whole_text(docs).mapInArrow(_terms, "doc_id long, length long, terms array<long>, times array<int>")
    counted = store.store(counted.where("length > 0"), "terms")
    total = counted.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    queries, turns = _weighted_queries(counted, is_query, store, total.n)
    found = []
    for turn in range(turns):
        block = queries.where(F.col("turn") == turn).toArrow()
        sent = spark.sparkContext.broadcast(
            Queries(block["query_id"].to_numpy(), np.cumsum(_lengths(block["words"])), _flat(block["words"]), _flat(block["weights"]))
        )
        hits = counted.mapInArrow(_search(sent, k, total.mean or 1.0), "query_id long, doc_id long, score double")
        found.append(store.store(hits, f"found/{turn}"))
        sent.destroy()
    hits = spark.read.schema(found[0].schema).option("recursiveFileLookup", True).parquet(f"{store.root}/found")
    merged = hits.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def documents_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best hits for every hundredth document of ``documents``."""
    return search(read_table(spark, tables_dir, "documents"), F.col("doc_id") % 100 == 0)
