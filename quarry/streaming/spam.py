"""Spam-filter streams: retraining on labelled feedback, and classifying
messages as they arrive against a fixed stored model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import spam as S
from quarry.plans.spam import load_model, save_model
from quarry.sources.sinks import list_dirs, path_exists
from quarry.streaming.common import batch_writer, run_available, table_stream, use_rocksdb_state


def model_versions(spark: SparkSession, models: str) -> list[int]:
    """Batch ids of the stored model snapshots, ascending (-1 is the base)."""
    ids = []
    for name in list_dirs(spark, models):
        if name.startswith("batch_id=") and path_exists(spark, f"{models}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def current_model_path(spark: SparkSession, models: str) -> str:
    """Location of the newest complete model snapshot."""
    return f"{models}/batch_id={model_versions(spark, models)[-1]}"


def run_feedback_retrain(
    spark: SparkSession,
    training: DataFrame,
    feedback_root: str,
    checkpoint: str,
    work: str,
    files_per_batch: int = 1,
) -> str:
    """Fold labelled feedback arriving under ``feedback_root`` into the model.

    Each distinct ``fb_id`` counts once, however late it or a copy arrives: the
    ids seen stay in keyed state (in RocksDB, on disk).  The base model
    (trained on ``training``) is snapshot ``-1``; batch ``n`` stores its word
    counts under ``feedback_counts/batch_id=n`` and the model snapshot
    ``models/batch_id=n`` = the newest snapshot before ``n`` plus those
    counts.  A replayed batch rewrites its own snapshot from the same
    predecessor, so nothing is counted twice, and each batch reads one model
    rather than every earlier batch.  Returns the newest model's location.
    """
    use_rocksdb_state(spark)
    models = f"{work}/models"
    write_counts = batch_writer(f"{work}/feedback_counts")
    if not model_versions(spark, models):
        save_model(S.train(S.labelled(training)), f"{models}/batch_id=-1")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = S.word_class_counts(S.labelled(batch.select("label", "text")))
        write_counts(counts, batch_id)
        before = [v for v in model_versions(spark, models) if v < batch_id]
        previous = load_model(spark, f"{models}/batch_id={before[-1]}")
        stored = spark.read.parquet(f"{work}/feedback_counts/batch_id={batch_id}")
        save_model(S.add_counts(previous, stored), f"{models}/batch_id={batch_id}")

    feedback = table_stream(spark, feedback_root, files_per_batch).dropDuplicates(["fb_id"])
    run_available(feedback.writeStream.foreachBatch(per_batch), checkpoint, spark)
    return current_model_path(spark, models)


def run_classify_stream(
    spark: SparkSession, messages_root: str, model_path: str, checkpoint: str, output: str, files_per_batch: int = 1
) -> None:
    """Classify unlabelled messages arriving under ``messages_root`` with the
    model stored at ``model_path``; verdicts go to ``batch_id=<n>`` folders."""
    model = load_model(spark, model_path)
    write = batch_writer(output)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write(S.classify(batch, model), batch_id)

    unlabelled = table_stream(spark, messages_root, files_per_batch).where(F.col("label").isNull()).select("msg_id", "text")
    run_available(unlabelled.writeStream.foreachBatch(per_batch), checkpoint, spark)


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).drop("batch_id")
