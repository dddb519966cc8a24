"""Read and write Hadoop SequenceFiles of text keys and values, which Spark supports only through the RDD API.

PySpark's ``sequenceFile`` and ``saveAsSequenceFile`` pickle every row to a Python worker and back.
These functions call the Scala methods of the same names, so the rows stay in the JVM.
"""

from pyspark.sql import DataFrame, SparkSession

_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key, value)`` rows from a folder or glob."""
    class_tag, encoder = _get_string_implicits(spark)
    converter = (
        spark._jvm.org.apache.spark.WritableConverter.stringWritableConverterFn()
    )
    min_partitions = spark.sparkContext.defaultMinPartitions
    pair_rdd = spark._jsc.sc().sequenceFile(
        path, min_partitions, class_tag, class_tag, converter, converter
    )
    return DataFrame(
        spark._jsparkSession.createDataset(pair_rdd, encoder).toDF(), spark
    ).toDF("key", "value")


def write_pairs(pairs_df: DataFrame, folder: str) -> None:
    """Write ``(key, value)`` rows as block-compressed files to a folder that must not exist yet."""
    jvm, (class_tag, encoder) = pairs_df.sparkSession._jvm, _get_string_implicits(
        pairs_df.sparkSession
    )
    factory = jvm.org.apache.spark.WritableFactory.stringWritableFactory()
    pair_rdd = getattr(pairs_df.select("key", "value")._jdf, "as")(encoder).rdd()
    writer = jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        pair_rdd, class_tag, class_tag, factory, factory
    )
    writer.saveAsSequenceFile(
        folder, jvm.scala.Option.apply(jvm.java.lang.Class.forName(_CODEC))
    )


def _get_string_implicits(spark: SparkSession) -> tuple:
    """Return the arguments Scala would pass implicitly: the string ClassTag and the Encoder for string pairs."""
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    string_encoder = encoders.STRING()
    return string_encoder.clsTag(), encoders.tuple(string_encoder, string_encoder)
