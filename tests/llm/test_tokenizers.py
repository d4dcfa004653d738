"""Tokenizer operators against the public libraries that define them."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import byte_bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts with odd characters, spacing and lengths.
ODD_TEXTS = [
    "", " ", "\n\n  \n", "a", "It's they're WE'VE 'tis ''s 'S \"'s", "x" * 700, "ab" * 400 + "  " * 300,
    "Straße ÀÉÎ ΣΑΣ Σ İstanbul ǅ", "日本語のテキスト 한국어 ไทย", "é ạ̈ ́x", "１２3 ½ ² 12.5%",
    "tab\tnbsp thin line end\x85\x1c\x1f\x0b", "😀👩‍👩‍👧 ❤️!!!???", "a<|endoftext|>b <|startoftext|><|endoftext|>", "\x00\x01 null",
]


def random_texts(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    parts = ["th", "er", "ing", "the", "ción", "eau", "ß", "'s", "'", " ", "  ", "\n", "!!", "***", "7", "Q", "é", "lich", "tion", "的", ".", "aaa", "qu", "x"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, *ODD_TEXTS, *random_texts(3000), "a", "a"]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")


def test_byte_bpe_encodes_as_the_public_library_and_decodes_back(docs):
    with open(os.path.join(FOLDER, byte_bpe.RANK_FILE), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_decode(docs, os.path.join(FOLDER, byte_bpe.RANK_FILE))
    rows = docs.select("doc_id", "text").join(coded, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or ""), row.text
        assert bytes(row.decoded) == (row.text or "").encode()


def test_digests_come_from_ids_and_decoded_bytes(docs):
    import hashlib

    coded = byte_bpe.encode_decode(docs, os.path.join(FOLDER, byte_bpe.RANK_FILE)).where("doc_id < 9")
    for ids, out in zip(coded.orderBy("doc_id").collect(), byte_bpe.digest(coded).orderBy("doc_id").collect()):
        assert out.n_tokens == len(ids.token_ids)
        assert out.ids_sha256 == hashlib.sha256(",".join(map(str, ids.token_ids)).encode()).hexdigest()
        assert out.decoded_sha256 == hashlib.sha256(ids.decoded).hexdigest()


def test_long_pieces_merge_like_short_ones():
    merger = byte_bpe.ByteBpe(open(os.path.join(FOLDER, byte_bpe.RANK_FILE), "rb").read()).merger
    for text in random_texts(200, seed=9):
        piece = text.encode()[:100]
        assert np.array_equal(merger._merge_long(piece), merger._merge_rows([piece], 100)[0])


def test_token_counts_equal_those_of_the_public_library(docs):
    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    library = Tokenizer.from_file(path)
    rows = docs.select("doc_id", "text").join(token_counts.count_tokens(docs, path), "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids), repr(row.text)
        assert row.n_bytes == len((row.text or "").encode())


def test_token_counts_of_the_sample_documents(spark, sf001):
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.MODEL_FILE))
    out = token_counts.document_token_counts(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    rows = docs.join(out, "doc_id").collect()
    assert len(rows) == docs.count()
    for row in rows:
        n = len(library.encode(row.text or "", add_special_tokens=False).ids)
        assert (row.n_tokens, row.over_limit) == (n, n > 2048)


def test_a_long_text_is_counted_in_chunks(monkeypatch):
    path = os.path.join(FOLDER, token_counts.MODEL_FILE)
    counter = token_counts.WordBpeCounter(open(path, "rb").read())
    text = " ".join(random_texts(50))
    whole = counter.count(text)
    monkeypatch.setattr(token_counts, "CHUNK", 37)
    assert counter.count(text) == whole


def test_an_empty_table_gives_an_empty_result(spark, docs):
    none = docs.where(F.lit(False))
    assert byte_bpe.encode_decode(none, os.path.join(FOLDER, byte_bpe.RANK_FILE)).count() == 0
    assert token_counts.count_tokens(none, os.path.join(FOLDER, token_counts.MODEL_FILE)).count() == 0
