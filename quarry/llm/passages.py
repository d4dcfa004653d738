"""Where a corpus repeats itself: the steps that passage removers share.

Windows of a fixed width are compared across all texts without sending every
window through a shuffle.  Each window has an anchor (``hashing.anchors``);
only anchors are counted across the corpus, and only windows whose anchor is
found in several places are looked at further.  Texts that occur several times
as a whole are looked at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm import hashing
from quarry.llm.common import Workspace, sliced

# Two 64-bit hashes name a text; with its document id they name a row.
TEXT = ["text_a", "text_b"]
ROW = ["doc_id", *TEXT]


def byte_values(text: bytes) -> np.ndarray:
    return hashing.BYTE_VALUES[np.frombuffer(text, np.uint8)]


def keyed_text(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the text's bytes (null becomes empty), its name, and the
    columns of ``carry`` in a struct ``row``."""
    row = [F.struct(*carry).alias("row")] if carry else []
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *row)
    return texts.withColumns({"text_a": F.xxhash64("text"), "text_b": F.xxhash64(F.lit(1), "text")})


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """Arrow list column from one numpy array a row."""
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(kind.to_pandas_dtype(), copy=False), kind))


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def mark_anchors(texts: DataFrame, values: Callable[[bytes], np.ndarray], width: int, gram: int, twice: bool) -> DataFrame:
    """Each row's distinct anchors; with ``twice``, an anchor at several places
    of one text is listed two times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = []
            for text in batch.column("text"):
                distinct, places = np.unique(hashing.anchors(values(text.as_py()), width, gram)[1], return_counts=True)
                found.append(signed(np.repeat(distinct, np.minimum(places, 2)) if twice else distinct))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ROW), list_column(found, pa.int64())], [*ROW, "anchors"])

    return texts.mapInArrow(run, "doc_id long, text_a long, text_b long, anchors array<long>")


def whole_copies(marked: DataFrame) -> DataFrame:
    """Every distinct text: its smallest document id and its number of rows."""
    return marked.groupBy(*TEXT).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))


def shared_anchors(marked: DataFrame, texts: DataFrame, common: int, store: Workspace) -> DataFrame:
    """The anchors of each distinct text that are found in other places too.

    Returns ``doc_id, text_a, text_b, shared, common`` for the first document
    of every text in ``texts`` that has any; ``common`` lists those at more
    than ``common`` places.
    """
    places = marked.select(*ROW, F.explode("anchors").alias("anchor"))
    counts = places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A stored side lets Spark split the partition of a frequent anchor.
    counts = store.store(counts.select("anchor", (F.col("n") > common).alias("often")), "counts")
    found = places.join(counts.hint("shuffle_hash"), "anchor")
    lists = found.groupBy(*ROW).agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("often"), F.col("anchor"))).alias("common")
    )
    first = texts.select(F.col("first_id").alias("doc_id"), *TEXT)
    return lists.join(first, ROW)


def prepare(docs: DataFrame, store: Workspace, values: Callable[[bytes], np.ndarray], width: int, gram: int, twice: bool, common: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The row names, the distinct texts, and the texts to compare (first
    document of each, with ``shared`` and ``common`` anchors)."""
    marked = store.store(mark_anchors(keyed_text(docs), values, width, gram, twice), "anchors")
    texts = store.store(whole_copies(marked), "texts")
    shared = store.store(shared_anchors(marked, texts, common, store), "shared")
    rows = store.store(marked.select(*ROW), "rows")
    store.discard("anchors")
    return rows, texts, keyed_text(docs).join(shared.hint("shuffle_hash"), ROW)


def covered(n: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``n`` places lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return np.cumsum(edges[:-1]) > 0
