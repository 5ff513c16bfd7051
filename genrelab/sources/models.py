"""Saved models: parameter tables in Parquet, keyed by a fingerprint.

A fingerprint covers the training input (an order-insensitive content hash
computed by one aggregation) and the parameters, so a saved model is reused
only for the same data and settings; anything else trains afresh.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .store import path_exists


def content_hash(df: DataFrame) -> str:
    """Order-insensitive hash of a table's rows (count and sums of row hashes)."""
    h = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s"),
               F.sum(F.pmod(h, F.lit(1_000_003))).alias("m")).first()
    return f"{r['n']}:{r['s']}:{r['m']}"


def fingerprint(input_hash: str, params: dict) -> str:
    text = json.dumps({"input": input_hash, "params": params}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def model_path(base: str, name: str, fp: str) -> str:
    return f"{base.rstrip('/')}/{name}/{fp}"


def load_tables(spark: SparkSession, path: str, names) -> dict:
    """The saved tables if every one exists (a complete save), else None."""
    marker = f"{path}/_COMPLETE"
    if not path_exists(spark, marker):
        return None
    return {n: spark.read.parquet(f"{path}/{n}") for n in names}


def save_tables(spark: SparkSession, path: str, tables: dict) -> None:
    """Write each table, then a marker that the save is complete."""
    for n, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{n}")
    spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(f"{path}/_COMPLETE")
