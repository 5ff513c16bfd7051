"""The numeric genre model kept current with user corrections, without refitting on earlier rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import feedback as fb
from ..operators import increments, power
from ..session import scoped_dir
from ..sources import feedback_log, moments
from ..sources.tables import table_path
from ..streaming.feedback import utc_day
from . import inputs


def start_model(films: DataFrame, path: str) -> None:
    """Begins a running model under path: its transform, which later batches keep, and the moments of all films."""
    powers = power.power_fit(films)
    powers.write.mode("overwrite").parquet(f"{path}/power")
    z = power.power_apply(films, powers)
    first = increments.class_moments(z).withColumns({"month": F.lit(None).cast("date"), "original": F.lit(True)})
    films.sparkSession.createDataFrame([], first.schema).write.mode("overwrite").parquet(f"{path}/moments")  # forgets an earlier model's batches
    moments.save_moments(first, f"{path}/moments")


def add_corrections(films: DataFrame, verdicts: DataFrame, path: str) -> None:
    """Adds the corrections among verdicts as one batch for each month, or replaces that month's batch.

    Each correction counts as copies of its film with the corrected genre.
    Only the films that verdicts name are transformed, each once.
    """
    month = F.trunc(utc_day(F.col("logged_at")), "month")
    counted, _ = fb.counted_corrections(fb.wrong_feedback(verdicts).withColumn("month", month), by=["month"])
    matched = fb.matched_counts(films, counted, ("row_id", "main_genre", *preset.FEATURES))
    z = power.power_apply(matched, films.sparkSession.read.parquet(f"{path}/power"))
    found = increments.class_moments(z, ["month"], weight=F.col("n") * preset.CORRECTION_COPIES)
    moments.save_moments(found.withColumn("original", F.lit(False)), f"{path}/moments")


def models_by_batch(spark: SparkSession, path: str) -> DataFrame:
    """The model after each batch in use: the films first, then months in order, undated corrections last."""
    stored = moments.read_moments(spark, f"{path}/moments").toPandas()
    order = stored[["original", "month", "batch_key"]].drop_duplicates()
    order = order.sort_values(["original", "batch_key"], ascending=[False, True]).reset_index(drop=True)  # 'undated' sorts behind any date
    numbered = stored.merge(order.reset_index(names="batch")[["batch", "batch_key"]], on="batch_key")
    models = increments.running_models(numbered) if len(stored) else numbered.assign(prior=0.0, mean=0.0, var=0.0)
    months = [models["batch"].map(order["month"]).tolist()]
    columns = ["batch", "class", "feature", "n", "prior", "mean", "var"]
    rows = list(zip(*months, *[models[c].tolist() for c in columns]))
    table = spark.createDataFrame(rows, "month date, batch int, class string, feature string, n long, prior double, mean double, var double")
    return table.select("batch", "month", "class", "feature", "n", "prior", "mean", "var")


def update_numeric_model(spark: SparkSession, tables_dir: str, model_dir: str = None) -> DataFrame:
    """The numeric model of all films, and after each month's corrections from the verdict log.

    The moments of each batch are saved under model_dir, where
    moments.set_active withdraws a month and add_corrections adds the next.
    The models are saved beside them.
    """
    path = model_dir or scoped_dir(spark, "running_model", tables_dir)
    films = inputs.prepared(spark, tables_dir)
    start_model(films, path)
    add_corrections(films, feedback_log.read_feedback(spark, table_path(tables_dir, "feedback")), path)
    models_by_batch(spark, path).write.mode("overwrite").parquet(f"{path}/models")
    return spark.read.parquet(f"{path}/models")
