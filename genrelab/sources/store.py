"""Keyed Parquet stores under the shared working folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREDICTION_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("copy_no", T.IntegerType()),
    T.StructField("truth", T.StringType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_predictions(pred: DataFrame, path: str) -> None:
    """Write predictions partitioned by model; a model's earlier rows are replaced.

    Dynamic partition overwrite rewrites only the partitions (models) present
    in this batch, so storing one model leaves the others in place.
    """
    (pred.select(*[f.name for f in PREDICTION_SCHEMA.fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("model").parquet(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The stored predictions; a missing store reads as zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    df = spark.read.schema(PREDICTION_SCHEMA).parquet(path)
    return df.select(*[f.name for f in PREDICTION_SCHEMA.fields])
