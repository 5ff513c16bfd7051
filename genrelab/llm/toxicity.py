"""Toxicity scores from gradient-boosted trees over dense text features, calibrated by isotonic regression."""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored

MAX_LABELLED = 20_000
_STEM_CHARS = (3, 4, 5, 6, 30)
_LEAST_TOXIC_DOCS, _LEAST_ODDS = 3, 20
REJECTED_FROM = 0.7

#: Words that insult a person, in English, German, French and Spanish.
INSULTS = frozenset("""
airhead bastard bonehead bozo buffoon clown coward creep cretin crybaby degenerate dimwit dipshit disgusting douche
dumb dumbass dunce fool freak garbage halfwit hypocrite idiot idiotic idiots imbecile jerk lame liar loser losers lowlife
lunatic maggot moron moronic morons nitwit nobody parasite pathetic pig prick psycho rat repulsive retard ridiculous scum
scumbag simpleton sleazy slob snake stupid thug trash twit ugly vermin vile weirdo wimp worthless wretch
abschaum arschloch blöd blödmann depp dumm dummkopf ekelhaft idioten lügner penner trottel versager vollidiot wertlos widerlich
abruti bouffon connard crétin débile dégueulasse imbécile minable nul ordure pourriture pitoyable raclure salaud
asqueroso basura cobarde cretino escoria estúpido gilipollas idiota imbécil inútil patético payaso perdedor tonto
""".split())
#: Vulgar words.
VULGAR = frozenset("""
arse ass asshole bitch bloody bollocks bullshit crap cunt damn fuck fucked fucker fucking motherfucker piss shit shitty slut
whore wanker fick ficken fotze hure scheiße scheisse wichser bordel chier merde putain pute coño joder mierda puta puto
""".split())
#: Words of threats and of wishing harm.
THREATS = frozenset("""
beat burn choke crush destroy die hang hate hurt kill murder punch shoot slap smash stab strangle suffer
hasse sterben töten umbringen crever détruire mourir tuer matar morir odio
""".split())
#: Words that address the reader.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch toi tu te ton ta vous votre tú ti usted vosotros".split())

_NEAR = 5
_PLAIN = str.maketrans("@$!013457", "asioieast")
_NOT_WORDS = str.maketrans({c: " " for c in "\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~!¡¿…“”„«»'’"})
_DISGUISED = re.compile(r"(?<!\S)[^\W\d_]+(?:[*@$!0-9]+[^\W\d_]+)+")
_CAPITAL_WORDS = re.compile(r"\b[A-ZÄÖÜÀÂÇÉÈÊÎÔÛÑÁÍÓÚ]{3,}\b")
_STRESSED = re.compile(r"[!?]+")
_MARKS = re.compile(r"[^\w\s]+")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")


def stems_of(words: set[str]) -> set[str]:
    """The beginnings of words, which inflected forms share, and the words themselves."""
    return {w[:n] for w in words for n in _STEM_CHARS if len(w) >= n or n == _STEM_CHARS[-1]}


def learned_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts in labelled (text, toxic), with the logarithm of how many toxic texts have them.

    Insults differ by language and corpus, so the fixed word lists can't hold
    them all. A stem counts if it is far likelier in toxic texts than in
    others. Their number follows that of the labelled texts, which is limited.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen = {0.0: Counter(), 1.0: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update(stems_of(set((text or "").lower().translate(_NOT_WORDS).split())))
            yield pd.DataFrame([(s, n, seen[0.0][s]) for s, n in seen[1.0].items()] + [(s, 0, n) for s, n in seen[0.0].items() if s not in seen[1.0]],
                               columns=["stem", "toxic", "clean"])

    toxic_docs, docs = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    odds = F.col("toxic") * (docs - (toxic_docs or 0) + 1) / ((F.col("clean") + 0.5) * ((toxic_docs or 0) + 1))
    counts = labelled.select("text", "toxic").mapInPandas(count, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    best = counts.where((F.col("toxic") >= _LEAST_TOXIC_DOCS) & (odds >= _LEAST_ODDS))
    return {r["stem"]: math.log(r["toxic"]) for r in best.collect()}


def features_of(text: str, lexicon: dict[str, float]) -> list[float]:
    """Dense features of one text: lexicon densities, address near insults, capitals, punctuation, disguised words."""
    words = text.lower().translate(_NOT_WORDS).split()
    n = max(1, len(words))
    present = set(words)
    hostile = present & INSULTS | present & VULGAR | present & THREATS
    hits = [i for i, w in enumerate(words) if w in hostile] if hostile else []
    insults = sum(words[i] in INSULTS for i in hits)
    vulgar = sum(words[i] in VULGAR for i in hits)
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - _NEAR):i + _NEAR + 1]) for i in hits)
    learned = sorted((max((lexicon.get(w[:k], 0.0) for k in _STEM_CHARS)) for w in present), reverse=True) if lexicon else []
    learned = [x for x in learned if x]
    disguised = _DISGUISED.findall(text)
    plain = sum(re.sub(r"[*\d]", "", w.lower()) in INSULTS | VULGAR or w.lower().translate(_PLAIN) in INSULTS | VULGAR for w in disguised)
    return [
        len(learned) / max(1, len(present)), sum(learned), sum(learned[:1]), sum(learned[:3]),
        insults / n, vulgar / n, (len(hits) - insults - vulgar) / n, math.log1p(insults), math.log1p(vulgar + plain),
        float(len(present & INSULTS)), addressed / n, addressed / max(1, len(hits)),
        len(_CAPITAL_WORDS.findall(text)) / n, len(_STRESSED.findall(text)) / n, len(_MARKS.findall(text)) / n,
        len(disguised) / n, plain / n, len(_STRETCHED.findall(text)) / n, math.log1p(len(words))]


def feature_vector(text: str, lexicon: dict[str, float]) -> Column:
    """The features of the named text column as a vector for the trees."""
    def dense(texts: pd.Series) -> pd.Series:
        return pd.Series([features_of(t or "", lexicon) for t in texts])

    return array_to_vector(F.pandas_udf(dense, "array<double>")(text))


class ToxicityModel:
    """Boosted trees, their lexicon and calibration; a constant where the labels didn't hold both classes."""

    def __init__(self, lexicon=None, trees=None, calibration=None, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon or {}, trees, calibration, constant

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc, score) for each row of docs: doc is the row itself, score from 0 to 1. NULL texts count as empty."""
        doc = F.struct("*").alias("doc")
        if self.trees is None:
            return docs.select(doc, F.lit(self.constant).alias("score"))
        rows = docs.select(doc, feature_vector("text", self.lexicon).alias("features"))
        raw = self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
        # The calibration has steps; a small part of the trees' own value keeps their order within a step.
        return self.calibration.transform(raw).select("doc", (0.99 * F.col("calibrated") + 0.01 * F.col("raw")).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 0) -> ToxicityModel:
    """Learns from labels (doc_id, toxic 0 or 1) of docs.

    At most max_labelled labels are used, chosen by a hash of doc_id, so the
    training set has a fixed bound however large the tables are. Equal texts
    go to the same one of three parts: the lexicon is learned from two
    fifths, the trees from another two, and the calibration from the last,
    so none of them sees what the step before it has learned from. Labels
    that are NULL or name no document are passed over; of several labels for
    a document the highest counts. Where a part lacks one of the classes,
    the model is the constant share of toxic labels (0 without any).
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    sample = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_labelled).select(F.col("doc_id").alias("labelled_id"), "toxic")
    part = F.get(F.array(*[F.lit(p) for p in ("lexicon", "lexicon", "trees", "trees", "calibration")]), F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(5)))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic", part.alias("part")))
    counts = {(r["part"], r["toxic"]): r["count"] for r in rows.groupBy("part", "toxic").count().collect()}
    if len(counts) < 6:
        return ToxicityModel(constant=sum(n for (_, toxic), n in counts.items() if toxic) / max(1, sum(counts.values())))
    lexicon = learned_lexicon(rows.where("part = 'lexicon'"))
    vectors = stored(rows.where("part != 'lexicon'").select("part", "toxic", feature_vector("text", lexicon).alias("features")))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=20, maxDepth=4, stepSize=0.2, seed=seed).fit(vectors.where("part = 'trees'"))
    held = trees.transform(vectors.where("part = 'calibration'")).select(vector_to_array("probability")[1].alias("raw"), "toxic")
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(held)
    return ToxicityModel(lexicon, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc, score) of docs by a model that has seen no held-out label."""
    return fit_toxicity(docs, labels.where(~held_out(F.col("doc_id")))).score(docs)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was kept from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, tables_dir, "labels"))
    return scored.select("doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"))
