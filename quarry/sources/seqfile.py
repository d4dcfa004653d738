"""Hadoop SequenceFiles of text keys and 64-bit values, through Spark's own
writer and reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _tag(jvm, name: str):
    return jvm.scala.reflect.ClassTag.apply(jvm.java.lang.Class.forName(name))


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key string, value bigint)`` rows as SequenceFiles under
    ``path``, one file per partition; an existing folder is an error.

    The rows become typed JVM pairs, so no Python runs in the tasks and any
    file system that Hadoop knows will do.
    """
    jvm = df.sparkSession._jvm
    encoders, writables = jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableFactory
    rows = df.select(F.col(key).cast("string").alias("_1"), F.col(value).cast("long").alias("_2"))
    pairs = getattr(rows._jdf, "as")(encoders.tuple(encoders.STRING(), encoders.LONG())).rdd()
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        pairs, _tag(jvm, "java.lang.String"), _tag(jvm, "java.lang.Long"), writables.stringWritableFactory(), writables.longWritableFactory()
    ).saveAsSequenceFile(path, jvm.scala.Option.empty())


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``(Text, LongWritable)`` SequenceFiles under ``path`` as a table.
    Like writing, this runs in the JVM alone."""
    jvm, context = spark._jvm, spark.sparkContext._jsc.sc()
    encoders, converters = jvm.org.apache.spark.sql.Encoders, jvm.org.apache.spark.WritableConverter
    pairs = context.sequenceFile(
        path,
        context.defaultMinPartitions(),
        _tag(jvm, "java.lang.String"),
        _tag(jvm, "java.lang.Long"),
        converters.stringWritableConverterFn(),
        converters.longWritableConverterFn(),
    )
    table = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.STRING(), encoders.LONG()))
    return DataFrame(table.toDF(), spark).toDF(key, value)
