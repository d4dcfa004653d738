"""Remove byte strings that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm import hashing
from quarry.llm.common import Workspace, read_table, sliced
from quarry.llm.passages import ROW, TEXT, byte_values, covered, keyed_text, list_column, prepare, signed
from quarry.llm.suffix_array import earlier_elsewhere

# Bytes in a window: a string this long that an earlier document holds is removed.
WIDTH = 50

# Bytes in an anchor.
GRAM = 20

# Bytes of segments that one suffix array takes, beyond those of its last anchor.
SHARD = 2 << 20

# A segment has fewer than two windows' bytes.  An anchor with more distinct segments
# than this could fill more than a shard, so its windows are compared one by one in Spark.
COMMON = SHARD // (2 * WIDTH)

SEGMENT = ["anchor", "segment"]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of every run of consecutive sorted numbers."""
    if not len(starts):
        return starts, starts
    breaks = np.flatnonzero(np.diff(starts) != 1) + 1
    return starts[np.append(0, breaks)], starts[np.append(breaks, len(starts)) - 1]


def _segments(width: int, gram: int):
    """Cut out the stretch of each run of windows with one shared anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 1 << 20):
            rows, anchor, segment, often, start, content = [], [], [], [], [], []
            for row, (text, shared, common) in enumerate(zip(*map(batch.column, ("text", "shared", "common")))):
                raw = text.as_py()
                values = byte_values(raw)
                low = signed(hashing.anchors(values, width, gram)[0])
                known = np.isin(low, shared.values.to_numpy(zero_copy_only=False))
                change = np.flatnonzero(np.diff(low)) + 1
                begins, ends = np.append(0, change), np.append(change, len(low)) + width - 1
                begins, ends = begins[known[begins]], ends[known[begins]]
                rows.append(np.full(len(begins), row))
                anchor.append(low[begins])
                segment.append(signed(hashing.stretches(values, begins, ends)))
                often.append(np.isin(low[begins], common.values.to_numpy(zero_copy_only=False)))
                start.append(begins)
                content += [raw[b:e] for b, e in zip(begins.tolist(), ends.tolist())]
            taken = pa.array(np.concatenate(rows))
            columns = [batch.column(c).take(taken) for c in ROW]
            columns += [pa.array(np.concatenate(x)) for x in (anchor, segment, often)]
            columns += [pa.array(np.concatenate(start), pa.int32()), pa.array(content, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*ROW, *SEGMENT, "often", "start", "content"])

    return run


def _sorted_shards(width: int):
    """Suffix arrays over whole anchors' segments, about ``SHARD`` bytes each.

    The rows of a partition come sorted by anchor, and equal windows have equal
    anchors, so no window has its like in another suffix array.
    """

    def solve(held: list[pa.Table]) -> list[pa.RecordBatch]:
        rows = pa.concat_tables(held)
        _, which, times = np.unique(rows["anchor"].to_numpy(), return_inverse=True, return_counts=True)
        rows = rows.filter(pa.array(times[which] > 1))
        if not rows.num_rows:
            return []
        found = [_runs(x) for x in earlier_elsewhere(rows["content"].to_pylist(), rows["first_id"].to_numpy(), width)]
        froms, tos = (list_column([runs[i] for runs in found], pa.int32()) for i in (0, 1))
        out = pa.table([rows["anchor"], rows["segment"], froms, tos], [*SEGMENT, "froms", "tos"])
        return out.filter(pa.array([len(begins) > 0 for begins, _ in found])).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in sliced(batches, "content", SHARD):
            rows = pa.Table.from_batches([batch])
            anchor = batch.column("anchor").to_numpy()
            if size >= SHARD:
                # Close the shard where the last held anchor ends.
                last = held[-1]["anchor"][-1].as_py()
                cut = int(np.argmax(anchor != last)) if (anchor != last).any() else len(anchor)
                held.append(rows.slice(0, cut))
                if cut == len(anchor):
                    continue
                yield from solve(held)
                held, size, rows = [], 0, rows.slice(cut)
            held.append(rows)
            size += rows.nbytes
        if held:
            yield from solve(held)

    return run


def _common_windows(width: int):
    """Every window of a common anchor's segments, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "content", 1 << 18):
            keys = [signed(hashing.windows(byte_values(x.as_py()), width)) for x in batch.column("content")]
            taken = pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys]))
            offsets = np.concatenate([np.arange(len(k), dtype=np.int32) for k in keys])
            columns = [batch.column(c).take(taken) for c in (*SEGMENT, "first_id")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(offsets), pa.array(np.concatenate(keys))], [*SEGMENT, "first_id", "at", "key"])

    return run


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Widen removed bytes of UTF-8 text to whole characters."""
    character = np.cumsum((data & 0xC0) != 0x80)
    return np.isin(character, character[gone])


def _cut(width: int, whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            removed, spans, kept = [], [], []
            for text, copied, froms, tos in zip(*map(batch.column, ("text", "copied", "froms", "tos"))):
                data = np.frombuffer(text.as_py(), np.uint8)
                gone = np.zeros(len(data), bool)
                if copied.as_py():
                    gone[:] = len(data) >= width
                elif froms.is_valid:
                    begins, ends = (x.values.to_numpy(zero_copy_only=False) for x in (froms, tos))
                    edges = np.zeros(len(data) + 1, np.int32)
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, ends + width, -1)
                    gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)))
                if whole_characters and gone.any():
                    gone = _whole_characters(data, gone)
                kept.append(data[~gone].tobytes())
            columns = [batch.column("doc_id"), pa.array([len(t.as_py()) for t in batch.column("text")], pa.int64())]
            columns += [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            carried = ["row"] if "row" in batch.schema.names else []
            yield pa.RecordBatch.from_arrays([*columns, *map(batch.column, carried)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *carried])

    return run


def remove_earlier_strings(
    docs: DataFrame, width: int = WIDTH, gram: int = GRAM, common: int = COMMON, carry: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Remove every byte in a ``width``-byte string that also starts in a
    document with a smaller id.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per input
    row; ``kept`` holds the bytes that are left, and with ``carry`` a struct
    ``row`` holds those columns of the input.  With ``whole_characters`` a
    character that a removed string cuts in two is left out of ``kept``.  The first document that holds
    a string keeps it.  Null, empty and short texts lose nothing; rows with
    equal ids never take from each other.
    """
    store = Workspace(docs.sparkSession, "repeated_bytes")
    rows, texts, compared = prepare(docs, store, byte_values, width, gram, twice=False, common=common)
    kind = "doc_id long, text_a long, text_b long, anchor long, segment long, often boolean, start int, content binary"
    places = store.store(compared.mapInArrow(_segments(width, gram), kind), "segments")
    for name in ("counts", "shared"):
        store.discard(name)

    # One row per distinct segment, with the first document that holds it.
    distinct = store.store(places.groupBy(*SEGMENT, "often", "content").agg(F.min("doc_id").alias("first_id")), "distinct")
    # An anchor at many places may still have few distinct segments.
    often = distinct.where("often")
    crowded = often.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > common).select("anchor")
    sortable = distinct.where("NOT often").unionByName(often.join(crowded, "anchor", "left_anti"))
    by_anchor = sortable.select(*SEGMENT, "content", "first_id").repartition("anchor").sortWithinPartitions("anchor")
    runs = by_anchor.mapInArrow(_sorted_shards(width), "anchor long, segment long, froms array<int>, tos array<int>")
    windows = often.join(crowded, "anchor", "left_semi").select(distinct.columns).mapInArrow(_common_windows(width), "anchor long, segment long, first_id long, at int, key long")
    earliest = store.store(windows.groupBy("anchor", "key").agg(F.min("first_id").alias("owner")), "earliest")
    singles = windows.join(earliest, ["anchor", "key"]).where("owner < first_id").groupBy(*SEGMENT).agg(F.collect_list("at").alias("froms"))
    found = store.store(runs.unionByName(singles.withColumn("tos", F.col("froms"))), "found")

    # Later documents lose a known segment whole, the first one what was found.
    owned = distinct.select(*SEGMENT, "first_id", (F.octet_length("content") - width).alias("last")).join(found, SEGMENT, "left")
    owned = store.store(owned, "owned")
    for name in ("distinct", "earliest", "found"):
        store.discard(name)
    held = places.select(*ROW, *SEGMENT, "start").join(owned.hint("shuffle_hash"), SEGMENT)
    later = F.col("doc_id") > F.col("first_id")
    lost = held.where(later | F.col("froms").isNotNull()).select(
        *ROW,
        F.when(later, F.array("start")).otherwise(F.transform("froms", lambda x: x + F.col("start"))).alias("froms"),
        F.when(later, F.array(F.col("start") + F.col("last"))).otherwise(F.transform("tos", lambda x: x + F.col("start"))).alias("tos"),
    )
    lists = lost.groupBy(*ROW).agg(F.collect_list(F.struct("froms", "tos")).alias("x"))
    spans = lists.select(*ROW, F.flatten("x.froms").alias("froms"), F.flatten("x.tos").alias("tos"))
    copies = rows.join(texts, TEXT).where("doc_id > first_id").select(*ROW, F.lit(True).alias("copied")).distinct()
    verdicts = store.store(copies.join(spans, ROW, "full"), "verdicts")
    store.keep("verdicts")
    judged = keyed_text(docs, carry).join(verdicts.hint("shuffle_hash"), ROW, "left")
    carried = ["row"] if carry else []
    columns = judged.select("doc_id", "text", F.coalesce("copied", F.lit(False)).alias("copied"), "froms", "tos", *carried)
    kind = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return columns.mapInArrow(_cut(width, whole_characters), StructType([*kind, *(columns.schema[c] for c in carried)]))


def documents_without_earlier_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts of every document and a digest of what is left of it."""
    out = remove_earlier_strings(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
