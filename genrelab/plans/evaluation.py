"""Evaluation reports over the stored held-out predictions of both models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import evaluate as ev
from ..session import scoped_dir
from ..sources import store
from ..sources.tables import MODEL_OUTPUT_SCHEMA, table_path
from . import inputs


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.scored(inputs.model_outputs(spark, tables_dir))


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.accuracy(_scored(spark, tables_dir)).select("model", "n", "accuracy")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scored(spark, tables_dir))


def confusion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.confusion_rates(ev.confusion_matrix(_scored(spark, tables_dir)))


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.class_report(_scored(spark, tables_dir))


def macro_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = _scored(spark, tables_dir)
    return ev.macro_summary(ev.class_report(pred), ev.accuracy(pred))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.compare_models(ev.class_report(_scored(spark, tables_dir)))


def prediction_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.prediction_verdict(inputs.model_outputs(spark, tables_dir))


def rank_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = ev.scored(inputs.model_outputs(spark, tables_dir), keep_null=True).where(F.col("probs").isNotNull())
    return ev.rank_classes(pred)


def top_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    pred = ev.scored(inputs.model_outputs(spark, tables_dir), keep_null=True).where(F.col("probs").isNotNull())
    return ev.top_class(pred)


def confusion_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of each stored model by the film's release decade.

    Shows whether errors drift with film age. Each stored prediction joins
    its film by key (a film has a handful of prediction rows, so the join has
    no hot key); every (model, decade) present gets all sixteen cells. The
    decade is NULL for films that are missing or have no year.
    """
    pred = ev.scored(inputs.model_outputs(spark, tables_dir))
    years = inputs.films(spark, tables_dir).select(
        "row_id", (F.floor(F.col("title_year") / 10) * 10).cast("int").alias("decade"))
    joined = pred.join(years, "row_id", "left")
    counts = joined.groupBy("model", "decade", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))
    grid = joined.select("model", "decade").distinct()
    for c in ("truth", "prediction"):
        grid = grid.withColumn(c, F.explode(F.array(*[F.lit(x) for x in preset.CLASSES])))
    g, c = grid.alias("g"), counts.alias("c")
    same = F.col("g.decade").eqNullSafe(F.col("c.decade"))
    for name in ("model", "truth", "prediction"):
        same &= F.col(f"g.{name}") == F.col(f"c.{name}")
    return g.join(c, same, "left").select("g.model", "g.decade", "g.truth", "g.prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def confidence_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored model is right in each tenth of the confidence that it shows."""
    return ev.confidence_calibration(_scored(spark, tables_dir))


def ensemble_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per true genre, which of the stored models are right, and how often their averaged probabilities are."""
    return ev.ensemble_evaluation(_scored(spark, tables_dir))


def evaluate_stored_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report and accuracy for every stored model.

    A missing store gives an empty report with the same columns.
    """
    path = table_path(tables_dir, "model_outputs")
    if store.path_exists(spark, path):
        outputs = inputs.model_outputs(spark, tables_dir)
    else:
        outputs = spark.createDataFrame([], MODEL_OUTPUT_SCHEMA)
    pred = ev.scored(outputs)
    rep = ev.class_report(pred, models=outputs)
    return rep.join(ev.accuracy(pred).select("model", "accuracy"), "model", "left").select(
        "model", "class", "precision", "recall", "f1", "support", "accuracy")


def predictions_store(spark: SparkSession, tables_dir: str, store_dir: str = None) -> DataFrame:
    """Store each model's held-out predictions, partitioned by model, and read them back."""
    path = store_dir or scoped_dir(spark, "predictions", tables_dir)
    pred = ev.scored(inputs.model_outputs(spark, tables_dir), keep_null=True)
    pred = pred.select("model", "row_id", "copy_no", "truth",
                       F.when(F.col("probs").isNotNull(), F.col("prediction")).alias("prediction"),
                       "confidence")
    store.write_predictions(pred, path)
    return store.read_predictions(spark, path)


_DEDUP = """
mo AS (SELECT DISTINCT ON (model, row_id, copy_no) * FROM model_outputs),
sc AS (
  SELECT model, row_id, copy_no, truth, probs,
    ['Action/Adventure', 'Comedy', 'Drama', 'Horror'][list_position(probs[1:4], list_max(probs[1:4]))] AS prediction,
    list_max(probs[1:4]) AS confidence
  FROM mo
),
ok AS (SELECT * FROM sc WHERE truth IS NOT NULL AND probs IS NOT NULL)"""

ACCURACY_SQL = f"WITH {_DEDUP} SELECT model, count(*) AS n, avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM ok GROUP BY model"

_CM = f"""WITH {_DEDUP},
cls AS (SELECT unnest(['Action/Adventure', 'Comedy', 'Drama', 'Horror']) AS c),
grid AS (SELECT m.model, t.c AS truth, p.c AS prediction FROM (SELECT DISTINCT model FROM ok) m, cls t, cls p),
cm AS (SELECT g.model, g.truth, g.prediction, count(o.row_id) AS n FROM grid g
  LEFT JOIN ok o ON o.model = g.model AND o.truth = g.truth AND o.prediction = g.prediction GROUP BY ALL)"""

CONFUSION_MATRIX_SQL = _CM + " SELECT model, truth, prediction, n FROM cm"

CONFUSION_RATES_SQL = _CM + (" SELECT model, truth, prediction, n, "
                             "n / nullif(sum(n) OVER (PARTITION BY model, truth), 0) AS rate FROM cm")

_REPORT = _CM + """,
r AS (
  SELECT t.model, t.truth AS class, t.support, t.tp, p.predicted FROM
  (SELECT model, truth, sum(n) AS support, sum(CASE WHEN truth = prediction THEN n END) AS tp FROM cm GROUP BY ALL) t
  JOIN (SELECT model, prediction, sum(n) AS predicted FROM cm GROUP BY ALL) p ON p.model = t.model AND p.prediction = t.truth
),
pr AS (SELECT model, class, support, coalesce(tp / nullif(predicted, 0), 0.0) AS precision,
  coalesce(tp / nullif(support, 0), 0.0) AS recall FROM r),
rep AS (SELECT model, class, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1,
  CAST(support AS BIGINT) AS support FROM pr),
acc AS (SELECT model, avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM ok GROUP BY model)"""

CLASS_REPORT_SQL = _REPORT + " SELECT model, class, precision, recall, f1, support FROM rep"

MACRO_SUMMARY_SQL = _REPORT + (" SELECT r.model, a.accuracy, avg(precision) AS precision, avg(recall) AS recall, "
                               "avg(f1) AS f1 FROM rep r JOIN acc a ON a.model = r.model GROUP BY r.model, a.accuracy")

EVALUATE_STORED_MODELS_SQL = _REPORT + (" SELECT r.model, class, precision, recall, f1, support, a.accuracy "
                                        "FROM rep r JOIN acc a ON a.model = r.model")

COMPARE_MODELS_SQL = _REPORT + """, cls2 AS (SELECT unnest(['Action/Adventure', 'Comedy', 'Drama', 'Horror']) AS class)
SELECT c.class, coalesce(g.f1, 0.0) AS f1_gnb, coalesce(b.f1, 0.0) AS f1_bert,
  CASE WHEN coalesce(g.f1, 0.0) >= coalesce(b.f1, 0.0) THEN 'gnb' ELSE 'bert' END AS best
FROM cls2 c LEFT JOIN rep g ON g.class = c.class AND g.model = 'gnb' LEFT JOIN rep b ON b.class = c.class AND b.model = 'bert'"""

PREDICTION_VERDICT_SQL = f"""WITH {_DEDUP}
SELECT g.row_id, g.copy_no, g.truth, g.prediction AS gnb_prediction, g.confidence AS gnb_confidence,
  g.prediction = g.truth AS gnb_correct, b.prediction AS bert_prediction, b.confidence AS bert_confidence,
  b.prediction = g.truth AS bert_correct
FROM ok g JOIN ok b ON b.row_id = g.row_id AND b.copy_no = g.copy_no AND b.model = 'bert' WHERE g.model = 'gnb'"""

RANK_CLASSES_SQL = f"""WITH {_DEDUP}, e AS (
  SELECT model, row_id, copy_no, unnest(probs[1:4]) AS v, unnest(range(0, 4)) AS idx FROM sc WHERE probs IS NOT NULL)
SELECT model, row_id, copy_no, CAST(row_number() OVER (PARTITION BY model, row_id, copy_no ORDER BY v DESC, idx) AS INTEGER) AS rank,
  ['Action/Adventure', 'Comedy', 'Drama', 'Horror'][idx + 1] AS class, v * 100 AS pct FROM e"""

CONFUSION_BY_DECADE_SQL = f"""WITH {_DEDUP},
j AS (SELECT o.model, o.truth, o.prediction, CAST(floor(CASE WHEN isnan(f.title_year) THEN NULL ELSE f.title_year END / 10) * 10 AS INTEGER) AS decade
      FROM ok o LEFT JOIN films f ON f.row_id = o.row_id),
cls AS (SELECT unnest(['Action/Adventure', 'Comedy', 'Drama', 'Horror']) AS c),
g AS (SELECT m.model, m.decade, t.c AS truth, p.c AS prediction FROM (SELECT DISTINCT model, decade FROM j) m, cls t, cls p)
SELECT g.model, g.decade, g.truth, g.prediction, count(j.model) AS n FROM g
LEFT JOIN j ON j.model = g.model AND j.decade IS NOT DISTINCT FROM g.decade AND j.truth = g.truth AND j.prediction = g.prediction
GROUP BY ALL"""

CONFIDENCE_CALIBRATION_SQL = f"""WITH {_DEDUP}
SELECT model, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS band, count(*) AS n, avg(confidence) AS mean_confidence,
  avg(CASE WHEN prediction = truth THEN 1.0 ELSE 0.0 END) AS accuracy FROM ok GROUP BY ALL"""

TOP_CLASS_SQL = f"WITH {_DEDUP} SELECT model, row_id, copy_no, prediction, confidence FROM sc WHERE probs IS NOT NULL"

PREDICTIONS_STORE_SQL = (f"WITH {_DEDUP} SELECT model, row_id, copy_no, truth, "
                         "CASE WHEN probs IS NOT NULL THEN prediction END AS prediction, confidence FROM sc")
