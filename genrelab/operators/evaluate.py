"""Evaluation of stored class-probability predictions, grouped by model.

Prediction rows are deduplicated by key once; everything after is an
aggregation to at most models x classes x classes cells, so only partial
counts cross the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions.probs import argmax_index, class_at, first_n

KEY = ("model", "row_id", "copy_no")


def scored(outputs: DataFrame, classes=preset.CLASSES, keep_null: bool = False) -> DataFrame:
    """Stored outputs -> one row per key with prediction and confidence.

    Exact copies collapse to one row. Only the first len(classes) values of
    probs belong to classes; extra values are ignored. Rows whose truth or
    probs is NULL are left out unless keep_null.
    """
    df = outputs.dropDuplicates(list(KEY))
    if not keep_null:
        df = df.where(F.col("truth").isNotNull() & F.col("probs").isNotNull())
    p = first_n(F.col("probs"), len(classes))
    return df.select(*KEY, "truth", "probs",
                     class_at(classes, argmax_index(p)).alias("prediction"),
                     F.array_max(p).alias("confidence"))


def accuracy(pred: DataFrame) -> DataFrame:
    """(model, n, accuracy)."""
    return pred.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"))


def _models_by_classes(models: DataFrame, classes, *names) -> DataFrame:
    """Every model, crossed with the class list once per name (a narrow explode)."""
    out = models.select("model").distinct()
    for n in names:
        out = out.withColumn(n, F.explode(F.array(*[F.lit(c) for c in classes])))
    return out


def confusion_matrix(pred: DataFrame, classes=preset.CLASSES, models: DataFrame = None) -> DataFrame:
    """(model, truth, prediction, n): dense cells, zero cells included.

    models is a table naming the models to report, by default those in pred.
    """
    counts = pred.groupBy("model", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = _models_by_classes(pred if models is None else models, classes, "truth", "prediction")
    return (grid.join(counts, ["model", "truth", "prediction"], "left")
                .select("model", "truth", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def confusion_rates(cm: DataFrame) -> DataFrame:
    """Each cell over its true-class total; NULL when that total is 0."""
    tot = F.sum("n").over(Window.partitionBy("model", "truth"))
    return cm.withColumn("rate", F.try_divide(F.col("n").cast("double"), F.when(tot > 0, tot)))


def class_report(pred: DataFrame, classes=preset.CLASSES, models: DataFrame = None) -> DataFrame:
    """(model, class, precision, recall, f1, support), 0 for an empty denominator."""
    cm = confusion_matrix(pred, classes, models)
    by_truth = cm.groupBy("model", F.col("truth").alias("class")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("truth") == F.col("prediction"), F.col("n"))).alias("tp"))
    by_pred = cm.groupBy("model", F.col("prediction").alias("class")).agg(F.sum("n").alias("predicted"))
    r = by_truth.join(by_pred, ["model", "class"])
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.when(F.col("predicted") > 0, F.col("predicted"))), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.when(F.col("support") > 0, F.col("support"))), F.lit(0.0))
    r = r.withColumn("precision", precision).withColumn("recall", recall)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return r.select("model", "class", "precision", "recall", f1.alias("f1"), F.col("support").cast("long"))


def with_best(report: DataFrame, first: str) -> DataFrame:
    """Adds the model with the highest f1 of each class; the model named first wins ties."""
    order = F.struct("f1", F.col("model") == first)
    return report.withColumn("best", F.max_by("model", order).over(Window.partitionBy("class")))


def macro_summary(report: DataFrame, acc: DataFrame) -> DataFrame:
    """Unweighted means of the per-class metrics, with accuracy."""
    m = report.groupBy("model").agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                                    F.avg("f1").alias("f1"))
    return m.join(acc.select("model", "accuracy"), "model").select("model", "accuracy", "precision", "recall", "f1")


def compare_models(report: DataFrame, a: str = "gnb", b: str = "bert", classes=preset.CLASSES) -> DataFrame:
    """F1 of two models side by side per class; model a wins ties."""
    wide = report.where(F.col("model").isin(a, b)).groupBy("class").pivot("model", [a, b]).agg(F.first("f1"))
    spark = report.sparkSession
    cls = spark.createDataFrame([(c,) for c in classes], "class string")
    out = cls.join(wide, "class", "left")
    fa, fb = F.coalesce(F.col(a), F.lit(0.0)), F.coalesce(F.col(b), F.lit(0.0))
    return out.select("class", fa.alias(f"f1_{a}"), fb.alias(f"f1_{b}"),
                      F.when(fa >= fb, F.lit(a)).otherwise(F.lit(b)).alias("best"))


def prediction_verdict(outputs: DataFrame, a: str = "gnb", b: str = "bert", classes=preset.CLASSES) -> DataFrame:
    """Both models' answers per (row_id, copy_no) scored by both.

    One grouping on the row key both collapses exact copies and pairs the two
    models, so there is a single shuffle and no join.
    """
    df = outputs.where(F.col("truth").isNotNull() & F.col("probs").isNotNull() & F.col("model").isin(a, b))
    p = first_n(F.col("probs"), len(classes))
    df = df.select("model", "row_id", "copy_no", "truth",
                   class_at(classes, argmax_index(p)).alias("prediction"), F.array_max(p).alias("confidence"))

    def pick(model, col):
        return F.max(F.when(F.col("model") == model, F.col(col)))

    g = df.groupBy("row_id", "copy_no").agg(
        pick(a, "truth").alias("truth"),
        pick(a, "prediction").alias("ap"), pick(a, "confidence").alias("ac"),
        pick(b, "prediction").alias("bp"), pick(b, "confidence").alias("bc"),
        F.count_if(F.col("model") == a).alias("na"), F.count_if(F.col("model") == b).alias("nb"))
    g = g.where((F.col("na") > 0) & (F.col("nb") > 0))
    return g.select(
        "row_id", "copy_no", "truth",
        F.col("ap").alias(f"{a}_prediction"), F.col("ac").alias(f"{a}_confidence"),
        (F.col("ap") == F.col("truth")).alias(f"{a}_correct"),
        F.col("bp").alias(f"{b}_prediction"), F.col("bc").alias(f"{b}_confidence"),
        (F.col("bp") == F.col("truth")).alias(f"{b}_correct"))


def rank_classes(pred: DataFrame, classes=preset.CLASSES) -> DataFrame:
    """(model, row_id, copy_no, rank, class, pct): classes by falling probability.

    A per-row sort of (probability, class index) pairs: no shuffle.
    """
    p = first_n(F.col("probs"), len(classes))
    pairs = F.transform(p, lambda v, i: F.struct((-v).alias("neg"), i.alias("idx"), v.alias("v")))
    ranked = pred.select(*KEY, F.posexplode(F.array_sort(pairs)).alias("pos", "s"))
    return ranked.select(*KEY, (F.col("pos") + 1).cast("int").alias("rank"),
                         class_at(classes, F.col("s.idx")).alias("class"), (F.col("s.v") * 100).alias("pct"))


def top_class(pred: DataFrame) -> DataFrame:
    return pred.select(*KEY, "prediction", "confidence")


def confidence_calibration(pred: DataFrame, bands: int = 10) -> DataFrame:
    """(model, band, n, mean_confidence, accuracy) for each band of confidence that has predictions.

    Band b holds b / bands <= confidence < (b + 1) / bands; the last also holds 1.
    """
    reached = F.array(*[F.lit(b / bands) for b in range(1, bands)])
    band = F.size(F.filter(reached, lambda least: F.col("confidence") >= least))
    return pred.groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("confidence").alias("mean_confidence"),
        F.avg((F.col("prediction") == F.col("truth")).cast("double")).alias("accuracy"))


def ensemble_evaluation(pred: DataFrame, a: str = "gnb", b: str = "bert", classes=preset.CLASSES) -> DataFrame:
    """Per true class: how often both, one or neither of two models is right, and how often their mean is.

    The mean's prediction is the class with the largest average probability;
    averages within 1e-9 of it tie, and the earlier class wins.
    """
    def of(model, col):
        return F.max(F.when(F.col("model") == model, F.col(col)))

    pairs = pred.where(F.col("model").isin(a, b)).groupBy("row_id", "copy_no").agg(
        of(a, "truth").alias("class"), (of(a, "prediction") == of(a, "truth")).alias("a"), (of(b, "prediction") == of(a, "truth")).alias("b"),
        F.zip_with(first_n(of(a, "probs"), len(classes)), first_n(of(b, "probs"), len(classes)), lambda x, y: (x + y) / 2).alias("mean")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    best = F.array_position(F.transform("mean", lambda p: p > F.array_max("mean") - 1e-9), F.lit(True)) - 1
    judged = pairs.withColumn("mean_right", class_at(classes, best.cast("int")) == F.col("class"))
    counts = judged.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("a") & F.col("b")).alias("both_right"),
        F.count_if(F.col("a") & ~F.col("b")).alias(f"only_{a}_right"), F.count_if(~F.col("a") & F.col("b")).alias(f"only_{b}_right"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong"), F.count_if("mean_right").alias("ensemble_right"))
    every = pred.sparkSession.createDataFrame([(c,) for c in classes], "class string")
    return every.join(counts, "class", "left").fillna(0)
