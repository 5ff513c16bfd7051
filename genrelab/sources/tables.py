"""Readers for the input tables with fixed schemas, columns taken by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import preset
from .store import path_exists

FILM_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in preset.TEXT_SOURCE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in preset.SOURCE_COLUMNS if c not in preset.TEXT_SOURCE_COLUMNS]
)

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("nb_pred", T.StringType()),
    T.StructField("bert_pred", T.StringType()),
    T.StructField("real_genre", T.StringType()),
    T.StructField("correct", T.StringType()),
    T.StructField("correct_genre", T.StringType()),
])

MODEL_OUTPUT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("copy_no", T.IntegerType()),
    T.StructField("truth", T.StringType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def select_schema(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the schema's columns by name and cast them; a missing column fails."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what}: required columns missing: {', '.join(missing)}")
    out = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType):
            # NaN is a missing value, not a number that compares above zero.
            c = F.nanvl(c, F.lit(None).cast("double"))
        out.append(c.alias(f.name))
    return df.select(*out)


def read_films(spark: SparkSession, path: str) -> DataFrame:
    """Raw films in the fixed sixteen-column schema; NaN read as NULL.

    Nothing is dropped and text keeps its exact characters. Other columns of
    the file are ignored, so the scan reads only the sixteen it needs.
    """
    return select_schema(spark.read.parquet(path), FILM_SCHEMA, "films")


# Fields read as missing in a headed CSV export.
CSV_MISSING = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")


def read_films_csv(spark: SparkSession, path: str, missing=CSV_MISSING) -> DataFrame:
    """Raw films from a headed CSV file or folder, in the fixed sixteen-column schema.

    Every field is read as text first, so columns are bound by header name,
    never by position; doubled quotes inside quoted fields are unescaped.
    A field that is exactly one of the missing-value tokens is NULL in any
    column, quoted or not; other text keeps its exact characters. Text that is
    no number is NULL in a numeric column.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .option("enforceSchema", False).csv(path))
    missing_names = [f.name for f in FILM_SCHEMA.fields if f.name not in raw.columns]
    if missing_names:
        raise ValueError(f"films: required columns missing: {', '.join(missing_names)}")
    fields = {f.name: F.when(~F.col(f"`{f.name}`").isin(*missing), F.col(f"`{f.name}`")) for f in FILM_SCHEMA.fields}
    numbers = {f.name for f in FILM_SCHEMA.fields if not isinstance(f.dataType, T.StringType)}
    typed = raw.select(*[(F.trim(c).try_cast(FILM_SCHEMA[n].dataType) if n in numbers else c).alias(n) for n, c in fields.items()])
    return select_schema(typed, FILM_SCHEMA, "films")


def open_films(spark: SparkSession, base: str, name: str = "films") -> DataFrame:
    """The films of a tables folder with all their columns: <name>.parquet, or headed CSV in <name>.csv."""
    delivered = f"{base.rstrip('/')}/{name}.csv"
    if not path_exists(spark, table_path(base, name)) and path_exists(spark, delivered):
        return read_films_csv(spark, delivered)
    return spark.read.parquet(table_path(base, name))


def read_feedback_table(spark: SparkSession, path: str) -> DataFrame:
    return select_schema(spark.read.parquet(path), FEEDBACK_SCHEMA, "feedback")


def read_model_outputs(spark: SparkSession, path: str) -> DataFrame:
    return select_schema(spark.read.parquet(path), MODEL_OUTPUT_SCHEMA, "model_outputs")


def read_attention(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(
        F.col("row_id").cast("long"), F.col("layer").cast("int"), F.col("head").cast("int"),
        F.col("query_pos").cast("int"), F.col("key_pos").cast("int"),
        F.col("token_id").cast("int"), F.col("weight").cast("double"),
    )


def read_wordpieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("token_id").cast("int"), F.col("token").cast("string"))


def read_feature_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("feature").cast("string"), F.col("label").cast("string"))
