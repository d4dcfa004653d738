"""Token counts of a document table by a finite-state tokenizer."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import read_table, sliced
from quarry.llm.transducer import TokenTransducer

MODEL_FILE = "word_bpe_49k.json"

# Documents with more tokens than this are flagged.
TOKEN_LIMIT = 2048

# Words whose count a Python worker remembers.
REMEMBERED_WORDS = 400_000

# Characters of text that are cut into words at once.
CHUNK = 1 << 16


def _byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in the vocabulary file: printable Latin-1
    characters for themselves, the other bytes, in order, from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordBpeCounter:
    """Counts tokens as a word-end BPE model file defines them.

    Words are split off after NFC, lower-casing and dropping white space.  A
    word becomes a string of symbols, one per byte, with the last one marked
    as the word's end.  White space sends the tokenizer to its start state
    from every state, so the state map of a chunk that ends there is constant,
    and composing the maps of successive chunks is adding up their counts.
    """

    def __init__(self, content: bytes) -> None:
        model = json.loads(content)
        self.end = model["model"]["end_of_word_suffix"]
        self.letters = _byte_letters()
        merges = [tuple(map(self._symbols, pair)) for pair in model["model"]["merges"]]
        self.transducer = TokenTransducer(merges)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in model["added_tokens"]) or "(?!)")
        self.words = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.known: dict[str, int] = {}

    def _symbols(self, token: str) -> str:
        """A vocabulary entry as symbols: the byte, plus 256 at a word's end."""
        ends = token.endswith(self.end) and token != self.end
        body = token[: -len(self.end)] if ends else token
        codes = [self.letters[c] for c in body]
        if ends:
            codes[-1] += 256
        return "".join(map(chr, codes))

    def _count_word(self, word: str) -> int:
        symbols = word.encode().decode("latin-1")
        return self.transducer.count(symbols[:-1] + chr(ord(symbols[-1]) + 256))

    def _chunks(self, text: str) -> Iterator[str]:
        """Stretches of about ``CHUNK`` characters that end before white space."""
        start = 0
        while len(text) - start > CHUNK:
            space = regex.compile(r"\s").search(text, start + CHUNK)
            end = space.start() if space else len(text)
            yield text[start:end]
            start = end
        yield text[start:]

    def count(self, text: str) -> int:
        total = 0
        for i, part in enumerate(self.special.split(text)):
            total += i > 0
            for chunk in self._chunks(part):
                total += self._count_chunk(chunk)
        return total

    def _count_chunk(self, text: str) -> int:
        # Lower-casing goes letter by letter: a final sigma is no special case.
        words = self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._count_word(word)
        return sum(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _counter(content: bytes) -> WordBpeCounter:
    return WordBpeCounter(content)


def _count_batches(content: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(content)
        for batch in sliced(batches, "text"):
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            sizes = [text.as_buffer().size for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    return run


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document.

    The counts are those of the model without begin, end or other added
    tokens; the model's special strings inside a text count one each.  Null
    and empty texts have no bytes and no tokens; repeated rows are counted
    each.  The model file (under two megabytes) travels with the closure.
    """
    with open(model_path, "rb") as f:
        content = f.read()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_count_batches(content), "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds ``TOKEN_LIMIT``;
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, MODEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
