"""Corpus preparation: from raw documents to encoded training text.

``STAGES`` are applied in order.  Every stage takes the documents that the
stage before it kept; its result is written and read again.  Rows that repeat a
document id stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, mixture, quality, repeated_bytes, similar_documents
from quarry.llm.common import Workspace, read_table

# Near copies share at least this percentage of their five-word sequences.
NEAR_COPY_WORDS = 5
NEAR_COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    verdicts = quality.score_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.join(verdicts.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = similar_documents.similar_documents(docs, NEAR_COPY_WORDS, NEAR_COPY_PERCENT)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that an earlier document holds, and drop documents of which
    nothing but white space is left.  A character cut in two goes whole."""
    carry = tuple(c for c in docs.columns if c != "text")
    cut = repeated_bytes.remove_earlier_strings(docs, carry=carry, whole_characters=True)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    left = cut.select("row.*", text.alias("text"), "n_removed").where("n_removed = 0 OR text RLIKE '[^ \\\\t\\\\n\\\\r]'")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use each document as often as the source mixture asks for."""
    mixed = mixture.mix_documents(docs, mixture.tokens_of(F.col("text")))
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    coded = byte_bpe.encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return coded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("source mixture", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    store = Workspace(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        docs = store.store(stage(spark, docs, sf_dir), f"stage_{step}")
    return docs
