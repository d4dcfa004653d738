"""Byte-level BPE encoding and decoding of a document table."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, sliced
from quarry.llm.merges import ByteMerger

# Pattern that cuts a text into the pieces that are merged separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Pieces whose encoding a Python worker remembers.
REMEMBERED_PIECES = 200_000

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one rank table and split pattern."""

    def __init__(self, content: bytes, pattern: str = SPLIT_PATTERN) -> None:
        ranks = parse_ranks(content)
        self.split = regex.compile(pattern).findall
        self.merger = ByteMerger(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.known: dict[str, bytes] = {}

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        for piece, ids in zip(new, self.merger.encode([p.encode() for p in new])):
            self.known[piece] = ids.tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, p)), np.int32) for p in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _tokenizer(content: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(content, pattern)


def _coder(content: bytes, pattern: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(content, pattern)
        for batch in sliced(batches, "text", 1 << 20):
            ids = bpe.encode_batch(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array([bpe.decode(x) for x in ids], pa.binary()),
                ],
                ["doc_id", "token_ids", "decoded"],
            )

    return run


def encode_decode(docs: DataFrame, rank_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every document and the bytes they decode to.

    Returns ``doc_id, token_ids array<int>, decoded binary``, one row per
    input row.  A null or empty text has no tokens and decodes to no bytes;
    repeated rows are encoded each.  The rank file (about a megabyte) is read
    once on the driver and travels with the task closure, so executors need
    no copy of it.
    """
    with open(rank_path, "rb") as f:
        content = f.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_coder(content, pattern), "doc_id long, token_ids array<int>, decoded binary")


def digest(coded: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes."""
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; ``tokenizer_dir`` defaults to the
    environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digest(encode_decode(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANK_FILE)))
