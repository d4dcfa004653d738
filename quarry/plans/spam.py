"""Spam-filter jobs over the ``messages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import spam as S
from quarry.plans._io import output_dir
from quarry.sources.sinks import materialize
from quarry.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages").select("msg_id", "label", "text")


def save_model(model: DataFrame, path: str) -> None:
    """Store the model at ``path``, replacing any earlier model whole."""
    model.select(*S.MODEL_COLUMNS).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored model."""
    return spark.read.parquet(path).select(*S.MODEL_COLUMNS)


def class_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ham, spam and total training messages."""
    return S.class_message_counts(S.labelled(_messages(spark, tables_dir)))


def word_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences per class over the labelled messages."""
    return S.word_class_counts(S.labelled(_messages(spark, tables_dir)))


def spam_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts sent as several messages, with senders, labels and time span."""
    return S.campaigns(read_table(spark, tables_dir, "messages"))


def spam_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the word model and store it as the current model."""
    out = output_dir(spark, "spam_train", out_dir)
    save_model(S.train(S.labelled(_messages(spark, tables_dir))), f"{out}/model")
    return load_model(spark, f"{out}/model")


def spam_model_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, store the model, then load it back in a separate read."""
    out = output_dir(spark, "spam_model_store", out_dir)
    save_model(S.train(S.labelled(_messages(spark, tables_dir))), f"{out}/model")
    return load_model(spark, f"{out}/model")


def token_model_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every token of every message with its model weights (the model is
    stored first, so training runs once)."""
    out = output_dir(spark, "token_model_lookup", out_dir)
    messages = _messages(spark, tables_dir)
    save_model(S.train(S.labelled(messages)), f"{out}/model")
    return S.token_lookup(messages, load_model(spark, f"{out}/model"))


def spam_classify(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every message with the stored model; write the verdicts."""
    out = output_dir(spark, "spam_classify", out_dir)
    messages = _messages(spark, tables_dir)
    save_model(S.train(S.labelled(messages)), f"{out}/model")
    verdicts = S.classify(messages, load_model(spark, f"{out}/model"))
    return materialize(verdicts, f"{out}/verdicts")


def spam_evaluate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Confusion table on held-out messages (``msg_id % 10 = 0``), with the
    model trained on the other labelled messages."""
    out = output_dir(spark, "spam_evaluate", out_dir)
    training = S.labelled(_messages(spark, tables_dir))
    held_out = F.col("msg_id") % 10 == 0
    save_model(S.train(training.where(~held_out)), f"{out}/model")
    test = training.where(held_out)
    return S.confusion(S.classify(test, load_model(spark, f"{out}/model")), test)


def spam_model_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review a retraining: how every word's weights change when all distinct
    feedback joins the training messages.

    The model in use and the retrained one are stored side by side and read
    back for the comparison; the one in use stays as it is.  Retraining adds the
    feedback's word counts to the stored ones, so messages are read once.
    """
    out = output_dir(spark, "spam_model_drift", out_dir)
    save_model(S.train(S.labelled(_messages(spark, tables_dir))), f"{out}/current")
    current = load_model(spark, f"{out}/current")
    feedback = read_table(spark, tables_dir, "feedback").select("fb_id", "label", "text").distinct()
    save_model(S.add_counts(current, S.word_class_counts(S.labelled(feedback))), f"{out}/retrained")
    return S.drift(current, load_model(spark, f"{out}/retrained"))


_SPLIT = "CASE WHEN length(text) > 0 AND rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END"

MESSAGE_MODEL_SQL = f"""
WITH lab AS (SELECT msg_id, text, label = 'ham' AS is_ham FROM messages WHERE label IS NOT NULL),
counts AS (
  SELECT word, count(*) FILTER (WHERE is_ham) AS ham_count, count(*) FILTER (WHERE NOT is_ham) AS spam_count
  FROM (SELECT unnest({_SPLIT}) AS word, is_ham FROM lab) GROUP BY word),
model AS (
  SELECT word, ham_count, spam_count, ham_count / (ham_count + 1) AS ham_weight,
         spam_count / (spam_count + 1) AS spam_weight FROM counts)
"""

CLASS_MESSAGE_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE label = 'ham') AS ham_messages,
       count(*) FILTER (WHERE label <> 'ham') AS spam_messages, count(*) AS total_messages
FROM messages WHERE label IS NOT NULL
"""

WORD_CLASS_COUNTS_SQL = MESSAGE_MODEL_SQL + "SELECT word, ham_count, spam_count FROM counts"

SPAM_TRAIN_SQL = MESSAGE_MODEL_SQL + "SELECT * FROM model"

SPAM_MODEL_STORE_SQL = SPAM_TRAIN_SQL

TOKEN_MODEL_LOOKUP_SQL = MESSAGE_MODEL_SQL + f""",
t AS (SELECT msg_id, {_SPLIT} AS tk FROM messages),
e AS (
  SELECT msg_id, CAST(i - 1 AS INTEGER) AS pos, tk[i] AS word FROM t, range(1, len(tk) + 1) r(i)
  UNION ALL SELECT msg_id, NULL, NULL FROM t WHERE len(tk) = 0)
SELECT e.msg_id, e.pos, e.word, m.ham_weight, m.spam_weight FROM e LEFT JOIN model m ON e.word = m.word
"""


def classify_sql(model_cte: str, scored: str) -> str:
    return model_cte + f""",
mt AS (SELECT msg_id, unnest({_SPLIT}) AS word FROM {scored}),
agg AS (
  SELECT mt.msg_id, count(*) AS known, bool_or(ham_weight = 0) AS hz, bool_or(spam_weight = 0) AS sz,
         sum(CASE WHEN ham_weight > 0 THEN ln(ham_weight) END) AS lh,
         sum(CASE WHEN spam_weight > 0 THEN ln(spam_weight) END) AS ls
  FROM mt JOIN model USING (word) GROUP BY mt.msg_id),
v AS (
  SELECT s.msg_id, coalesce(known, 0) AS known_tokens, coalesce(hz, false) AS ham_zero,
         coalesce(sz, false) AS spam_zero, coalesce(lh, 0.0) AS log_ham, coalesce(ls, 0.0) AS log_spam
  FROM {scored} s LEFT JOIN agg USING (msg_id))
"""


SPAM_CLASSIFY_SQL = classify_sql(MESSAGE_MODEL_SQL, "messages") + """
SELECT *, (NOT spam_zero) AND (ham_zero OR log_spam > log_ham + 1e-9) AS is_spam FROM v
"""

SPAM_EVALUATE_SQL = classify_sql(
    MESSAGE_MODEL_SQL.replace("WHERE label IS NOT NULL", "WHERE label IS NOT NULL AND msg_id % 10 <> 0"),
    "(SELECT * FROM messages WHERE label IS NOT NULL AND msg_id % 10 = 0)",
) + """
SELECT CASE WHEN m.label = 'ham' THEN 'ham' ELSE 'spam' END AS actual,
       CASE WHEN (NOT spam_zero) AND (ham_zero OR log_spam > log_ham + 1e-9) THEN 'spam' ELSE 'ham' END AS predicted,
       count(*) AS messages
FROM v JOIN messages m USING (msg_id) GROUP BY 1, 2
"""

SPAM_MODEL_DRIFT_SQL = MESSAGE_MODEL_SQL + f""",
more AS (
  SELECT text, label = 'ham' AS is_ham FROM messages WHERE label IS NOT NULL
  UNION ALL SELECT text, label = 'ham' FROM (SELECT DISTINCT fb_id, label, text FROM feedback) WHERE label IS NOT NULL),
again AS (
  SELECT word, count(*) FILTER (WHERE is_ham) AS h, count(*) FILTER (WHERE NOT is_ham) AS s
  FROM (SELECT unnest({_SPLIT}) AS word, is_ham FROM more) GROUP BY word),
w AS (
  SELECT word, coalesce(ham_weight, 0) AS ham_old, coalesce(h / (h + 1), 0) AS ham_new,
         coalesce(spam_weight, 0) AS spam_old, coalesce(s / (s + 1), 0) AS spam_new
  FROM model FULL JOIN again USING (word))
SELECT word, ham_old, ham_new, ham_new - ham_old AS ham_change, spam_old, spam_new, spam_new - spam_old AS spam_change FROM w
"""

SPAM_CAMPAIGNS_SQL = r"""
SELECT words AS text, count(*) AS messages, count(DISTINCT sender) AS senders, count(*) FILTER (WHERE label = 'ham') AS ham,
       count(*) FILTER (WHERE label <> 'ham') AS spam, count(*) FILTER (WHERE label IS NULL) AS unlabelled,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM (SELECT *, array_to_string(regexp_extract_all(text, '[^ \t\n\r\f]+'), ' ') AS words FROM messages)
WHERE words <> '' GROUP BY words HAVING count(*) > 1
"""
