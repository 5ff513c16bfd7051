"""Per-genre profiles and feature correlations.

Every report is an aggregation with map-side partial aggregation, so a genre
holding a third of all rows costs no more than any other: only per-task
partial sums cross the shuffle. Results are small (classes x features).
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import preset
from .common import feature_position, round_half_up, small_table, unpivot
from .moments import combine, merge_partials
from .quantiles import exact_quantiles

LABEL = "main_genre"


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(class, n, rank): rank 1 for the largest class, ties to the earlier name."""
    counts = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: a global window over this table is bounded by the class count.
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.col("class"))).cast("int"))


def split_summary(split_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """(class, total, train, test, pct_train) for classes present in both splits."""
    agg = split_rows.groupBy(F.col(label).alias("class")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "test").alias("test"),
    )
    return (agg.where((F.col("train") > 0) & (F.col("test") > 0))
               .withColumn("pct_train", round_half_up(F.col("train") * 100.0 / F.col("total"), 1)))


def class_means(df: DataFrame, features=preset.FEATURES, label: str = LABEL) -> DataFrame:
    """(feature, class, mean) of each feature per class."""
    wide = df.groupBy(F.col(label).alias("class")).agg(*[F.avg(f).alias(f) for f in features])
    return unpivot(wide, ["class"], features, "feature", "mean").select("feature", "class", "mean")


def class_profile_wide(means: DataFrame, features=preset.FEATURES, classes=preset.CLASSES) -> DataFrame:
    """Feature x class table of means, one column per class, in feature order."""
    names = {c: c.lower().replace("/", "_").replace(" ", "_") for c in classes}
    wide = means.groupBy("feature").pivot("class", list(classes)).agg(F.first("mean"))
    feats = means.sparkSession.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")
    out = feats.join(wide, "feature", "left")
    return out.select("feature", "position", *[F.col(f"`{c}`").cast("double").alias(names[c]) for c in classes])


def class_stddevs(df: DataFrame, features=preset.FEATURES, label: str = LABEL) -> DataFrame:
    """(feature, class, std): sample standard deviation, NULL below two rows."""
    wide = df.groupBy(F.col(label).alias("class")).agg(*[F.stddev_samp(f).alias(f) for f in features])
    return unpivot(wide, ["class"], features, "feature", "std").select("feature", "class", "std")


def class_mean_std(df: DataFrame, col: str = "imdb_score", label: str = LABEL) -> DataFrame:
    return df.groupBy(F.col(label).alias("class")).agg(F.avg(col).alias("mean"), F.stddev_samp(col).alias("std"))


def class_box_stats(df: DataFrame, cols=preset.BOX_COLUMNS, label: str = LABEL) -> DataFrame:
    """Box statistics per (feature, class) with exact interpolated quartiles.

    low / high are the most extreme values within 1.5 IQR of the quartiles;
    n_outliers counts values outside [low, high]; sd is the population
    standard deviation.
    """
    long = unpivot(df.select(F.col(label).alias("class"), *cols), ["class"], cols, "feature", "x").where(
        F.col("x").isNotNull())
    quart = exact_quantiles(long, ["feature", "class"], "x", [0.25, 0.5, 0.75])
    fences = quart.select("feature", "class", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
                          F.col("q2").alias("q3"))
    fences = fences.withColumn("_lf", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hf", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    fences = small_table(fences)
    inside = (F.col("x") >= F.col("_lf")) & (F.col("x") <= F.col("_hf"))
    # Values outside [low, high] are exactly those outside the fences.
    agg = long.join(F.broadcast(fences), ["feature", "class"]).groupBy("feature", "class").agg(
        F.min(F.when(inside, F.col("x"))).alias("low"),
        F.max(F.when(inside, F.col("x"))).alias("high"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("sd"),
        F.count_if(~inside).alias("n_outliers"),
    )
    return fences.join(agg, ["feature", "class"]).select(
        "feature", "class", "n", "q1", "median", "q3", "low", "high", "mean", "sd", "n_outliers")


def class_quantiles_approx(df: DataFrame, features=preset.FEATURES, label: str = LABEL,
                           probs=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error well under 1% of n) per (feature, class).

    percentile_approx keeps a bounded sketch per group, merged across tasks.
    """
    long = unpivot(df.select(F.col(label).alias("class"), *features), ["class"], features, "feature", "x")
    agg = long.groupBy("feature", "class").agg(
        F.count("x").alias("n"),
        F.percentile_approx("x", list(probs), accuracy).alias("_q"))
    names = ["q05", "q25", "q50", "q75", "q95"]
    return agg.select("feature", "class", "n", *[F.get("_q", i).alias(names[i]) for i in range(len(probs))])


STATISTICS = {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}


def class_statistics(df: DataFrame, features=preset.FEATURES, label: str = LABEL) -> DataFrame:
    """(feature, class, n, mean, q05 ... q95): exact statistics of the non-NULL values."""
    long = unpivot(df.select(F.col(label).alias("class"), *features), ["class"], features, "feature", "x")
    exact = exact_quantiles(long, ["feature", "class"], "x", STATISTICS.values())
    quantiles = exact.select("feature", "class", *[F.col(f"q{i}").alias(name) for i, name in enumerate(STATISTICS)])
    return long.groupBy("feature", "class").agg(F.count("x").alias("n"), F.avg("x").alias("mean")).join(
        quantiles, ["feature", "class"], "left")


def drift(before: DataFrame, later: DataFrame, features=preset.FEATURES, classes=preset.CLASSES) -> DataFrame:
    """(feature, class, statistic, n_train, n_later, train, later, shift) from two tables of class_statistics.

    Every feature, class and statistic has a row. A difference within rounding is 0.
    """
    names = ("mean", *STATISTICS)

    def side(stats, n, value):
        return stats.select("feature", "class", F.col("n").alias(n), F.array(*names).alias(value))

    grid = before.sparkSession.createDataFrame([(f, c) for f in features for c in classes], "feature string, class string")
    both = grid.join(side(before, "n_train", "_train"), ["feature", "class"], "left").join(
        side(later, "n_later", "_later"), ["feature", "class"], "left")
    rows = both.select("feature", "class", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_train", "n_later")],
                       F.inline(F.array(*[F.struct(F.lit(name).alias("statistic"), F.get("_train", i).alias("train"),
                                                   F.get("_later", i).alias("later")) for i, name in enumerate(names)])))
    moved = F.col("later") - F.col("train")
    rounding = 1e-9 * F.greatest(F.abs("later"), F.abs("train"))
    return rows.select("feature", "class", "statistic", "n_train", "n_later", "train", "later",
                       F.when(F.abs(moved) < rounding, 0.0).otherwise(moved).alias("shift"))


def class_histogram(df: DataFrame, col: str = "title_year", bins: int = 30, label: str = LABEL) -> DataFrame:
    """(class, bin, lo, hi, n) over equal-width bins shared by all classes.

    The bounds come from one small global aggregate; every class present gets
    every bin, zero counts included.
    """
    x = F.col(col)
    bounds = df.agg(F.min(x).alias("m"), F.max(x).alias("M")).first()
    m, M = bounds["m"], bounds["M"]
    classes = df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("_rows"))
    if m is None:
        return classes.select("class", F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"),
                              F.lit(None).cast("double").alias("hi"), F.lit(0).cast("long").alias("n")).where(F.lit(False))
    nb = 1 if m == M else bins
    width = (M - m) / nb if nb > 1 else 0.0
    if nb == 1:
        b = F.lit(1)
    else:
        b = F.least(F.floor((x - F.lit(m)) / F.lit(M - m) * nb) + 1, F.lit(nb))
    counts = df.where(x.isNotNull()).groupBy(F.col(label).alias("class"), b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = classes.select("class", F.explode(F.sequence(F.lit(1), F.lit(nb))).alias("bin"))
    lo = F.lit(float(m)) + (F.col("bin") - 1) * F.lit(float(width))
    hi = F.when(F.col("bin") == nb, F.lit(float(M))).otherwise(F.lit(float(m)) + F.col("bin") * F.lit(float(width)))
    return (grid.join(counts, ["class", "bin"], "left")
                .select("class", F.col("bin").cast("int"), lo.cast("double").alias("lo"), hi.cast("double").alias("hi"),
                        F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def distinct_titles(df: DataFrame, col: str = "movie_title") -> DataFrame:
    """Sorted distinct titles with their rank.

    The rank is a global order, so it is built as a distributed sort plus
    per-partition offsets, never as an unpartitioned window.
    """
    titles = df.select(F.col(col).alias("title")).where(F.col("title").isNotNull()).distinct()
    return global_rank(titles, "title")


def global_rank(df: DataFrame, order_col: str) -> DataFrame:
    """Adds rank (1-based, over distinct values of order_col) with a range sort.

    Range partitioning sorts across tasks; partition row counts (one row per
    partition) give each partition's offset, and rows are numbered inside
    their own partition.
    """
    ranged = df.repartitionByRange(order_col).sortWithinPartitions(order_col)
    # The id holds the partition index in its upper bits and the row's place
    # in the sorted partition below; checkpointing pins both.
    ranged = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    ranged = ranged.withColumn("_p", F.shiftright("_id", 33)).withColumn(
        "_i", (F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1))
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition: the running sum over this table is bounded by the partition count.
    offs = sizes.withColumn("_off", F.coalesce(F.sum("_c").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return ranged.join(F.broadcast(offs.select("_p", "_off")), "_p").select(*df.columns, (F.col("_off") + F.col("_i")).cast("int").alias("rank"))


def _moments(df: DataFrame, features, label: str) -> DataFrame:
    """Per class and for all rows: count and mean of each feature's non-NULL values, and population std."""
    aggs = []
    for f in features:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(f).alias(f"{f}__m"), F.stddev_pop(f).alias(f"{f}__s")]
    return df.rollup(F.col(label).alias("class")).agg(*aggs, F.grouping_id().alias("_g"))


def class_feature_corr(df: DataFrame, features=preset.FEATURES, label: str = LABEL) -> DataFrame:
    """(class, feature, r, rank): Pearson r of each feature with each class indicator.

    One pass of per-class moments gives every r: with p the class share of a
    feature's non-NULL rows, r = (mean_c - mean) / std * sqrt(p / (1 - p)).
    NULL when the feature or the indicator is constant.
    """
    mom = small_table(_moments(df.where(F.col(label).isNotNull()), features, label))
    # The all-rows moments are one row of this small table: carry them as literals.
    overall = mom.where(F.col("_g") == 1).first()
    joined = mom.where(F.col("_g") == 0).select(
        "*", *[F.lit(overall[c] if overall is not None else None).cast("double").alias(f"all_{c}")
               for c in mom.columns if "__" in c])
    rs = []
    for f in features:
        p = F.try_divide(F.col(f"{f}__n"), F.col(f"all_{f}__n"))
        r = F.when((p > 0) & (p < 1) & (F.col(f"all_{f}__s") > 0),
                   (F.col(f"{f}__m") - F.col(f"all_{f}__m")) / F.col(f"all_{f}__s") * F.sqrt(p / (F.lit(1.0) - p)))
        rs.append(r.alias(f))
    wide = joined.select("class", *rs)
    long = unpivot(wide, ["class"], features, "feature", "r").withColumn("_pos", feature_position(features))
    w = Window.partitionBy("class").orderBy(F.abs("r").desc_nulls_last(), "_pos")
    return long.withColumn("rank", F.row_number().over(w).cast("int")).select("class", "feature", "r", "rank")


def top_class_features(corr: DataFrame, k: int = preset.TOP_CLASS_FEATURES) -> DataFrame:
    """The k features with the largest |r| per class, with direction up/down."""
    return corr.where(F.col("rank") <= k).select(
        "class", "rank", "feature", "r",
        F.when(round_half_up(F.col("r"), 3) > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))


def _pair_moments(x: np.ndarray):
    """Counts, means and centred products of every pair of columns, over rows where both have a value."""
    known = ~np.isnan(x)
    count = np.maximum(known.sum(axis=0), 1)
    middle = np.where(known, x, 0.0).sum(axis=0) / count
    z, k = np.where(known, x - middle, 0.0), known.astype(float)
    n, sums = k.T @ k, z.T @ k
    some = np.maximum(n, 1.0)
    mean = np.where(n > 0, middle[:, None] + sums / some, 0.0)
    square = (z * z).T @ k - sums ** 2 / some
    return n, [mean, mean.T], [z.T @ z - sums * sums.T / some, square, square.T]


def corr_matrix(df: DataFrame, features=preset.FEATURES) -> DataFrame:
    """(a, b, r) for every ordered pair, pairwise-complete, NULL on zero variance.

    Each Arrow batch gives the moments of all pairs by matrix products; a task
    emits one row per pair. A spread within the rounding of the mean is none.
    """
    features = list(features)
    first, second = np.triu_indices(len(features))
    products = {"ab": ("mean_a", "mean_b"), "aa": ("mean_a", "mean_a"), "bb": ("mean_b", "mean_b")}

    def moments(batches):
        total = None
        for batch in batches:
            part = _pair_moments(batch.to_numpy(dtype=float))
            total = part if total is None else combine(total, part, [(0, 1), (0, 0), (1, 1)])
        if total is not None:
            n, means, sums = total
            table = zip(["n", "mean_a", "mean_b", *products], [n, *means, *sums])
            found = pd.DataFrame({"i": first, "j": second, **{name: m[first, second] for name, m in table}})
            yield found[found["n"] > 0]

    partials = df.select(*[F.col(f).cast("double").alias(f) for f in features]).mapInPandas(
        moments, "i int, j int, n double, mean_a double, mean_b double, ab double, aa double, bb double")
    merged = merge_partials(partials, ["i", "j"], products)
    sd_a, sd_b = F.sqrt(F.col("aa") / F.col("n")), F.sqrt(F.col("bb") / F.col("n"))
    varies = (sd_a > F.abs("mean_a") * 1e-14) & (sd_b > F.abs("mean_b") * 1e-14)
    r = F.when(varies, F.when(F.col("i") == F.col("j"), 1.0).otherwise(F.col("ab") / F.col("n") / (sd_a * sd_b)))
    found = merged.select("i", "j", r.alias("r"))
    # Every ordered pair, present or not (a pair with no complete row has r NULL).
    pairs = df.sparkSession.createDataFrame(
        [(a, b, min(i, j), max(i, j)) for i, a in enumerate(features) for j, b in enumerate(features)],
        "a string, b string, i int, j int")
    return pairs.join(F.broadcast(found), ["i", "j"], "left").select("a", "b", "r")


def high_corr_pairs(corr: DataFrame, features=preset.FEATURES, threshold: float = preset.HIGH_CORR,
                    strong: float = preset.STRONG_CORR) -> DataFrame:
    """Pairs with a before b in feature order and |r| > threshold, ranked."""
    order = F.array(*[F.lit(f) for f in features])
    pa, pb = F.array_position(order, F.col("a")), F.array_position(order, F.col("b"))
    df = corr.withColumn("_pa", pa).withColumn("_pb", pb).where((F.col("_pa") < F.col("_pb")) & (F.abs("r") > threshold))
    df = df.withColumn("impact", F.when(F.abs("r") > strong, F.lit("strong")).otherwise(F.lit("moderate")))
    # At most features^2 / 2 rows: a global ranking window is bounded.
    w = Window.orderBy(round_half_up(F.abs("r"), 3).desc(), "_pa", "_pb")
    return df.withColumn("rank", F.row_number().over(w).cast("int")).select("a", "b", "r", "impact", "rank")


def display_names(labels: DataFrame, features=preset.FEATURES) -> DataFrame:
    """(position, feature, name): the label of each feature id, else the id."""
    spark = labels.sparkSession
    feats = spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")
    # Only labels of the known features can join, so the broadcast side is bounded by the feature list.
    lab = F.broadcast(labels.join(F.broadcast(feats.select("feature")), "feature", "left_semi"))
    return feats.join(lab, "feature", "left").select(
        "position", "feature", F.coalesce(F.col("label"), F.col("feature")).alias("name"))


def with_names(df: DataFrame, names: DataFrame, col: str, out: str) -> DataFrame:
    """Attach the display name of feature column col as out (bounded broadcast)."""
    n = F.broadcast(names.select(F.col("feature").alias(col), F.col("name").alias(out)))
    return df.join(n, col, "left")
