"""The text classifier: vocabulary, encoding, a distributed linear model,
probabilities and token attributions.

Words are lower-cased runs of letters and digits, so the model reads text
case-insensitively. The classifier reads every word: words are hashed into a
fixed number of columns, so its size does not grow with the language. The
vocabulary of a given size serves the encoding into token ids only.
"""

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from ..functions import text as txt

SPECIALS = [(preset.PAD_TOKEN, 0), (preset.UNK_TOKEN, 1), (preset.CLS_TOKEN, 2), (preset.SEP_TOKEN, 3)]

COLUMNS = 1 << 16  # words are hashed into this many model columns


def with_words(df: DataFrame, text: str = "text", out: str = "words") -> DataFrame:
    return df.withColumn(out, F.coalesce(txt.words(F.col(text)), F.array().cast("array<string>")))


def build_vocabulary(df: DataFrame, size: int = preset.VOCAB_SIZE, words: str = "words") -> DataFrame:
    """(token, id, n): four reserved ids, then the size-4 most frequent words.

    Counting is an aggregation with partial counts per task; the top list is
    a bounded top-k (ordered by falling n, then code point).
    """
    spark = df.sparkSession
    counts = df.select(F.explode(words).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.col("token")).limit(max(size - len(SPECIALS), 0))
    # At most `size` rows: a global numbering window is bounded by the parameter.
    top = top.withColumn("id", (F.row_number().over(Window.orderBy(F.desc("n"), F.col("token"))) + len(SPECIALS) - 1).cast("int"))
    sp = spark.createDataFrame([(t, i, 0) for t, i in SPECIALS], "token string, id int, n long")
    return sp.unionByName(top.select("token", "id", "n"))


def vocab_dict(vocab: DataFrame) -> dict:
    """token -> id (bounded by the vocabulary size)."""
    return {r["token"]: r["id"] for r in vocab.collect()}


def encode(df: DataFrame, vocab: dict, max_len: int | None = preset.MAX_TOKENS, words: str = "words") -> DataFrame:
    """Adds input_ids and attention_mask: [CLS] ids of the first max_len-2 words [SEP], padded with 0.

    max_len=None keeps every word and adds no padding.
    """
    unknown = dict(SPECIALS)[preset.UNK_TOKEN]
    known = {token: i for token, i in vocab.items() if token not in dict(SPECIALS)}
    # A map is searched key by key, so words are spread over many small maps by checksum.
    maps = [{"": unknown} for _ in range(len(known) // 4 + 1)]
    for token, i in known.items():
        maps[zlib.crc32(token.encode()) % len(maps)][token] = i
    table = F.array(*[F.create_map(*[F.lit(x) for entry in m.items() for x in entry]) for m in maps])

    def id_of(word: Column) -> Column:
        return F.coalesce(F.try_element_at(F.get(table, (F.crc32(word) % len(maps)).cast("int")), word), F.lit(unknown))

    used = F.col(words) if max_len is None else F.slice(F.col(words), 1, max_len - 2)
    ids = F.transform(used, id_of)
    seq = F.concat(F.array(F.lit(2)), ids, F.array(F.lit(3)))
    pad = F.greatest(F.lit(max_len or 0) - F.size(seq), F.lit(0))
    return df.withColumn("_seq", seq).withColumns({
        "input_ids": F.concat(F.col("_seq"), F.array_repeat(F.lit(0), pad)),
        "attention_mask": F.concat(F.array_repeat(F.lit(1), F.size("_seq")), F.array_repeat(F.lit(0), pad)),
    }).drop("_seq")


def model_columns(words: str = "words") -> Column:
    """The model column of each word, in text order."""
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(COLUMNS)).cast("int"))


def _model_input(df: DataFrame, *keep) -> DataFrame:
    return df.select(*keep, model_columns().cast("array<string>").alias("columns"))


def fit(train: DataFrame, max_iter: int = 100, reg: float = 0.001, weight: str | None = None) -> PipelineModel:
    """Counts per column, IDF weights, multinomial logistic regression.

    With weight, a row stands for as many equal rows as that column says.
    Columns that no training word falls into would have no weight, and are left out.
    """
    times = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    rows = _model_input(train, F.col("label").cast("double").alias("label"), times.alias("times"))
    # How many rows hold each column; the empty name stands for all rows. At most COLUMNS + 1 names.
    held = F.explode(F.array_append(F.array_distinct("columns"), F.lit(""))).alias("column")
    holders = {r["column"]: r["n"] for r in rows.select(held, "times").groupBy("column").agg(F.sum("times").alias("n")).collect()}
    total = holders.pop("", 0.0)
    used = sorted(holders) or ["0"]
    counts = CountVectorizerModel.from_vocabulary(used, inputCol="columns", outputCol="tf")
    rarity = [math.log((total + 1) / (holders.get(c, 0.0) + 1)) for c in used]
    idf = ElementwiseProduct(scalingVec=Vectors.dense(rarity), inputCol="tf", outputCol="tfidf")
    lr = LogisticRegression(featuresCol="tfidf", labelCol="label", weightCol="times", family="multinomial",
                            maxIter=max_iter, regParam=reg, elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[counts, idf, lr]).fit(rows)


def loss_history(model: PipelineModel) -> list:
    return list(model.stages[-1].summary.objectiveHistory)


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds probs (array<double> in label-code order) to rows with words."""
    out = model.transform(_model_input(df, *df.columns))
    return out.select(*df.columns, vector_to_array("probability").alias("probs"))


def linear_weights(model: PipelineModel):
    """(columns x classes weights with IDF folded in, intercepts)."""
    counts, idf, lr = model.stages
    weights = np.zeros((COLUMNS, lr.numClasses))
    weights[np.array(counts.vocabulary, dtype=np.int64)] = lr.coefficientMatrix.toArray().T * idf.getScalingVec().toArray()[:, None]
    return weights, lr.interceptVector.toArray()


def word_scores(model: PipelineModel) -> Column:
    """How strongly each word pushes its text to the predicted class, in text order.

    The word's weight for that class minus the mean of its other weights,
    floored at 0; a word never seen in training scores 0.
    """
    weights, intercepts = linear_weights(model)

    def one(columns) -> np.ndarray:
        w = weights[np.asarray(columns, dtype=np.int64)]
        best = int((w.sum(axis=0) + intercepts).argmax())
        others = (w.sum(axis=1) - w[:, best]) / max(w.shape[1] - 1, 1)
        return np.maximum(w[:, best] - others, 0.0)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(one)

    return F.pandas_udf(score, "array<double>")(model_columns())


def encoded_text_predictor(model: PipelineModel):
    """A numpy model over padded texts, each word encoded as its model column plus 1 and padding as 0."""
    weights, intercepts = linear_weights(model)
    weights = np.vstack([np.zeros(weights.shape[1]), weights])

    def make():
        def predict(ids):
            logits = weights[ids].sum(axis=1) + intercepts
            e = np.exp(logits - logits.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)
        return predict
    return make
