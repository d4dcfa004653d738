"""Remove passages of words that a corpus holds more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import hashing
from quarry.llm.common import Workspace, read_table, sliced
from quarry.llm.passages import ROW, TEXT, covered, keyed_text, list_column, prepare, signed

# Words in a window: a passage this long that occurs twice is removed.
WIDTH = 35

# Words in an anchor.
GRAM = 8


def _windows(width: int, gram: int):
    """Hash and anchor of every window whose anchor is shared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            starts, keys, marks = [], [], []
            for text, shared in zip(batch.column("text"), batch.column("shared")):
                words = hashing.words(text.as_py())
                anchor = signed(hashing.anchors(words, width, gram)[0])
                at = np.flatnonzero(np.isin(anchor, shared.values.to_numpy(zero_copy_only=False)))
                starts.append(at)
                keys.append(signed(hashing.windows(words, width))[at])
                marks.append(anchor[at])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ROW), list_column(starts, pa.int32()), list_column(keys, pa.int64()), list_column(marks, pa.int64())],
                [*ROW, "starts", "keys", "marks"],
            )

    return run


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            sizes, removed, kept = [], [], []
            for text, copied, starts in zip(*map(batch.column, ("text", "copied", "starts"))):
                words = text.as_py().split()
                gone = np.zeros(len(words), bool)
                if copied.as_py():
                    gone[:] = len(words) >= width
                elif starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(zero_copy_only=False), width)
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([word for word, out in zip(words, gone.tolist()) if not out]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Remove every word in a window of ``width`` words that also starts
    elsewhere, in another document or in the same one.

    Returns ``doc_id, n_words, n_removed, kept``, one row per input row;
    ``kept`` is what is left, as UTF-8 words joined by one space.  Words end at
    ASCII white space.  All occurrences go, the first one included.  Null,
    empty and short texts lose nothing; repeated rows count as copies.
    """
    store = Workspace(docs.sparkSession, "repeated_passages")
    rows, texts, compared = prepare(docs, store, hashing.words, width, gram, twice=True, common=2**31)
    kind = "doc_id long, text_a long, text_b long, starts array<int>, keys array<long>, marks array<long>"
    found = store.store(compared.mapInArrow(_windows(width, gram), kind), "windows")
    windows = found.select(*ROW, F.explode(F.arrays_zip("starts", "keys", "marks")).alias("w")).select(*ROW, "w.*")
    # A text that occurs several times as a whole is removed in all its rows,
    # and each of its windows counts as repeated.
    several = texts.where("rows > 1").select(*TEXT, F.lit(2).alias("times"))
    weighted = found.join(several.hint("shuffle_hash"), TEXT, "left").select(
        F.coalesce("times", F.lit(1)).alias("times"), F.explode(F.arrays_zip("keys", "marks")).alias("w")
    )
    repeated = weighted.groupBy("w.keys", "w.marks").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    repeated = store.store(repeated, "repeated")
    starts = windows.join(repeated.hint("shuffle_hash"), ["keys", "marks"]).groupBy(*ROW).agg(F.collect_set("starts").alias("starts"))
    copies = rows.join(several, TEXT).select(*ROW, F.lit(True).alias("copied")).distinct()
    verdicts = store.store(copies.join(starts, ROW, "full"), "verdicts")
    judged = keyed_text(docs).join(verdicts.hint("shuffle_hash"), ROW, "left")
    columns = judged.select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "starts")
    return columns.mapInArrow(_cut(width), "doc_id long, n_words long, n_removed long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is left of it."""
    out = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
