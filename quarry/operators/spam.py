"""Word-model spam filter: per-class word counts, weights and scoring.

A training message is a message with a label; it is ham exactly when the
label is ``'ham'`` (byte for byte) and spam otherwise.  Words are the
single-space tokens of the text (``''`` included, case kept).  A word's weight
in a class is ``count / (count + 1)``, 0 when the word never occurs there.

A message's class score is the product of its known words' weights.  Products
are kept as log sums with a separate zero flag per class, so long messages
neither underflow nor lose their order: the message is spam exactly when the
spam product is strictly greater than the ham product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_on_space, tokenize_whitespace
from quarry.operators.common import lookup_join

# Margin under which two log products count as equal (ties are ham).
TIE_MARGIN = 1e-9

MODEL_COLUMNS = ["word", "ham_count", "spam_count", "ham_weight", "spam_weight"]


def labelled(messages: DataFrame) -> DataFrame:
    """Training messages with ``is_ham``; other columns kept."""
    return messages.where(F.col("label").isNotNull()).withColumn("is_ham", F.col("label") == F.lit("ham"))


def class_message_counts(training: DataFrame) -> DataFrame:
    """One row: ``ham_messages, spam_messages, total_messages``."""
    return training.agg(
        F.count_if("is_ham").alias("ham_messages"),
        F.count_if(~F.col("is_ham")).alias("spam_messages"),
        F.count(F.lit(1)).alias("total_messages"),
    )


def word_class_counts(training: DataFrame) -> DataFrame:
    """``word, ham_count, spam_count``: token occurrences per class."""
    tokens = training.select(F.explode(split_on_space("text")).alias("word"), "is_ham")
    return tokens.groupBy("word").agg(
        F.count_if("is_ham").alias("ham_count"), F.count_if(~F.col("is_ham")).alias("spam_count")
    )


def weights_from_counts(counts: DataFrame) -> DataFrame:
    """Add ``ham_weight`` and ``spam_weight`` (``n / (n + 1)``) to word counts."""
    return counts.select(
        "word",
        "ham_count",
        "spam_count",
        (F.col("ham_count") / (F.col("ham_count") + 1)).alias("ham_weight"),
        (F.col("spam_count") / (F.col("spam_count") + 1)).alias("spam_weight"),
    )


def train(training: DataFrame) -> DataFrame:
    """The word model: one row per word with counts and weights."""
    return weights_from_counts(word_class_counts(training))


def add_counts(model: DataFrame, counts: DataFrame) -> DataFrame:
    """A model whose word counts are ``model``'s plus ``counts``."""
    both = model.select("word", "ham_count", "spam_count").unionByName(
        counts.select("word", "ham_count", "spam_count")
    )
    summed = both.groupBy("word").agg(F.sum("ham_count").alias("ham_count"), F.sum("spam_count").alias("spam_count"))
    return weights_from_counts(summed)


def drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``word`` and, for ham and spam, the weight in two models and its
    change.  Every word of either model has a row; a word that a model lacks
    weighs 0 there."""
    sides = [
        model.select("word", F.col("ham_weight").alias(f"ham_{name}"), F.col("spam_weight").alias(f"spam_{name}"))
        for name, model in (("old", old), ("new", new))
    ]
    both = sides[0].join(sides[1], "word", "full").na.fill(0.0)
    return both.select(
        "word",
        *(
            column
            for kind in ("ham", "spam")
            for column in (f"{kind}_old", f"{kind}_new", (F.col(f"{kind}_new") - F.col(f"{kind}_old")).alias(f"{kind}_change"))
        ),
    )


def _with_weights(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """Left-join tokens to the model's weights; a small model is broadcast,
    a large one joined with frequent words split across tasks."""
    return lookup_join(tokens, model.select("word", "ham_weight", "spam_weight"), ["word"], "left")


def token_lookup(messages: DataFrame, model: DataFrame) -> DataFrame:
    """``msg_id, pos, word, ham_weight, spam_weight`` per token occurrence;
    unknown words keep NULL weights and a message without tokens keeps one
    row with NULL position and word."""
    tokens = messages.select("msg_id", F.posexplode_outer(split_on_space("text")).alias("pos", "word"))
    joined = _with_weights(tokens, model)
    return joined.select("msg_id", F.col("pos").cast("int"), "word", "ham_weight", "spam_weight")


def classify(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Verdict per message: ``msg_id, known_tokens, ham_zero, spam_zero,
    log_ham, log_spam, is_spam``.

    Tokens are looked up with a left join so that every message, even one
    without known words, reaches the per-message aggregate.
    """
    tokens = messages.select("msg_id", F.explode_outer(split_on_space("text")).alias("word"))
    joined = _with_weights(tokens, model)
    hw, sw = F.col("ham_weight"), F.col("spam_weight")
    per_msg = joined.groupBy("msg_id").agg(
        F.count(hw).alias("known_tokens"),
        F.coalesce(F.bool_or(hw == 0), F.lit(False)).alias("ham_zero"),
        F.coalesce(F.bool_or(sw == 0), F.lit(False)).alias("spam_zero"),
        F.coalesce(F.sum(F.when(hw > 0, F.ln(hw))), F.lit(0.0)).alias("log_ham"),
        F.coalesce(F.sum(F.when(sw > 0, F.ln(sw))), F.lit(0.0)).alias("log_spam"),
    )
    is_spam = ~F.col("spam_zero") & (F.col("ham_zero") | (F.col("log_spam") > F.col("log_ham") + TIE_MARGIN))
    return per_msg.withColumn("is_spam", is_spam)


def confusion(verdicts: DataFrame, truth: DataFrame) -> DataFrame:
    """``actual, predicted, messages`` from verdicts and labelled messages."""
    joined = verdicts.join(truth.select("msg_id", "is_ham"), "msg_id")
    return joined.groupBy(
        F.when(F.col("is_ham"), "ham").otherwise("spam").alias("actual"),
        F.when(F.col("is_spam"), "spam").otherwise("ham").alias("predicted"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def campaigns(messages: DataFrame) -> DataFrame:
    """``text, messages, senders, ham, spam, unlabelled, first_at, last_at``:
    texts that several messages share, whatever white space is between words.

    Messages are summed per text and sender first, partially in each task, so a
    wave of one text moves as one row per sender and task.  Any label other than
    ``ham`` counts as spam; messages without a word are left out.
    """
    words = F.array_join(tokenize_whitespace("text"), " ")
    sent = messages.select(words.alias("text"), "sender", "label", "received_at").where("text <> ''")
    by_sender = sent.groupBy("text", "sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("label") == "ham").alias("ham"),
        F.count_if(F.col("label") != "ham").alias("spam"),
        F.count_if(F.col("label").isNull()).alias("unlabelled"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    total = lambda name: F.sum(name).alias(name)
    found = by_sender.groupBy("text").agg(
        total("messages"), F.count("sender").alias("senders"), total("ham"), total("spam"), total("unlabelled"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )
    return found.where("messages > 1")
