"""Per-genre profile, sampling and correlation reports over the prepared films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import preset
from ..operators import profile as prof
from ..operators import sampling as samp
from ..session import work_dir
from . import inputs
from .sql_common import PREPARED_CTES, FEATURE_ORDER_SQL

_FEATS = ", ".join(preset.FEATURES)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_counts(inputs.prepared(spark, tables_dir))


CLASS_COUNTS_SQL = (PREPARED_CTES + " SELECT main_genre AS class, count(*) AS n, "
                    "CAST(row_number() OVER (ORDER BY count(*) DESC, main_genre) AS INTEGER) AS rank "
                    "FROM prepared GROUP BY main_genre")


def class_stddevs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_stddevs(inputs.prepared(spark, tables_dir))


CLASS_STDDEVS_SQL = (PREPARED_CTES + f", w AS (SELECT main_genre AS class, "
                     + ", ".join(f"stddev_samp({f}) AS {f}" for f in preset.FEATURES)
                     + f" FROM prepared GROUP BY main_genre) "
                     f"SELECT feature, class, std FROM w UNPIVOT INCLUDE NULLS (std FOR feature IN ({_FEATS}))")


def class_mean_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_mean_std(inputs.prepared(spark, tables_dir))


CLASS_MEAN_STD_SQL = (PREPARED_CTES + " SELECT main_genre AS class, avg(imdb_score) AS mean, "
                      "stddev_samp(imdb_score) AS std FROM prepared GROUP BY main_genre")


def class_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_box_stats(inputs.prepared(spark, tables_dir))


_BOX = ", ".join(preset.BOX_COLUMNS)
CLASS_BOX_STATS_SQL = (PREPARED_CTES + f""", long AS (
  SELECT feature, class, x FROM (SELECT main_genre AS class, {_BOX} FROM prepared)
    UNPIVOT (x FOR feature IN ({_BOX})) WHERE x IS NOT NULL
), q AS (
  SELECT feature, class, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
    quantile_cont(x, 0.75) AS q3, avg(x) AS mean, stddev_pop(x) AS sd
  FROM long GROUP BY feature, class
), f AS (
  SELECT q.*, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q
)
SELECT f.feature, f.class, f.n, q1, median, q3,
  min(CASE WHEN x >= lf AND x <= hf THEN x END) AS low,
  max(CASE WHEN x >= lf AND x <= hf THEN x END) AS high, f.mean, f.sd,
  count(*) FILTER (WHERE x < lf OR x > hf) AS n_outliers
FROM f JOIN long l ON l.feature = f.feature AND l.class = f.class
GROUP BY ALL""")


def class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.prepared(spark, tables_dir, keep_raw=True)
    return prof.class_histogram(p, "title_year", 30)


CLASS_HISTOGRAM_SQL = (PREPARED_CTES + """, b AS (SELECT min(title_year) AS m, max(title_year) AS mx FROM prepared),
nb AS (SELECT m, mx, CASE WHEN m = mx THEN 1 ELSE 30 END AS k FROM b),
counts AS (
  SELECT main_genre AS class, CAST(CASE WHEN k = 1 THEN 1 ELSE least(floor((title_year - m) / (mx - m) * k) + 1, k) END AS INTEGER) AS bin,
    count(*) AS n
  FROM prepared, nb GROUP BY ALL
),
grid AS (SELECT DISTINCT main_genre AS class, CAST(unnest(range(1, k + 1)) AS INTEGER) AS bin, m, mx, k FROM prepared, nb)
SELECT g.class, g.bin, CAST(m + (g.bin - 1) * ((mx - m) / k) AS DOUBLE) AS lo,
  CAST(CASE WHEN g.bin = k THEN mx ELSE m + g.bin * ((mx - m) / k) END AS DOUBLE) AS hi, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c.class = g.class AND c.bin = g.bin""")


def class_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_quantiles_approx(inputs.prepared(spark, tables_dir))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.distinct_titles(inputs.prepared(spark, tables_dir))


DISTINCT_TITLES_SQL = (PREPARED_CTES + " SELECT title, CAST(row_number() OVER (ORDER BY title COLLATE \"binary\") AS INTEGER) AS rank "
                       "FROM (SELECT DISTINCT movie_title AS title FROM prepared)")


def class_feature_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_feature_corr(inputs.prepared(spark, tables_dir))


_CORR_IND = ", ".join(
    f"CASE WHEN var_pop({f}) > 0 AND var_pop(CASE WHEN {f} IS NOT NULL THEN ind END) > 0 "
    f"THEN corr({f}, ind) END AS {f}" for f in preset.FEATURES)
CLASS_FEATURE_CORR_SQL = (PREPARED_CTES + f""", classes AS (SELECT DISTINCT main_genre AS class FROM prepared),
x AS (SELECT c.class, p.*, CASE WHEN p.main_genre = c.class THEN 1.0 ELSE 0.0 END AS ind
      FROM classes c CROSS JOIN prepared p),
w AS (SELECT class, {_CORR_IND} FROM x GROUP BY class),
l AS (SELECT class, feature, CAST(r AS DOUBLE) AS r FROM w UNPIVOT INCLUDE NULLS (r FOR feature IN ({_FEATS})))
SELECT class, feature, r, CAST(row_number() OVER (PARTITION BY class
  ORDER BY abs(r) DESC NULLS LAST, array_position([{FEATURE_ORDER_SQL}], feature)) AS INTEGER) AS rank FROM l""")

TOP_CLASS_FEATURES_SQL = (f"WITH cf AS ({CLASS_FEATURE_CORR_SQL}) SELECT class, rank, feature, r, "
                          "CASE WHEN floor(r * 1000 + 0.5) / 1000 > 0 THEN 'up' ELSE 'down' END AS direction "
                          "FROM cf WHERE rank <= 3")

GENRE_SIGNATURE_SQL = (f"WITH t AS ({TOP_CLASS_FEATURES_SQL}) SELECT class, rank, t.feature, "
                       "coalesce(l.label, t.feature) AS name, r, direction FROM t LEFT JOIN feature_labels l ON l.feature = t.feature")


def top_class_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_class_features(prof.class_feature_corr(inputs.prepared(spark, tables_dir)))


def genre_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which three features best distinguish each genre, with display names.

    Raw films -> prepared rows (no class cap) -> per-class correlation with
    every feature -> top three per class -> display names. Twelve rows for
    four genres.
    """
    top = prof.top_class_features(prof.class_feature_corr(inputs.prepared(spark, tables_dir)))
    names = prof.display_names(inputs.feature_labels(spark, tables_dir))
    return prof.with_names(top, names, "feature", "name").select("class", "rank", "feature", "name", "r", "direction")


def display_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.display_names(inputs.feature_labels(spark, tables_dir))


DISPLAY_NAMES_SQL = ("SELECT CAST(f.i AS INTEGER) AS position, f.feature, coalesce(l.label, f.feature) AS name "
                     f"FROM (SELECT unnest([{FEATURE_ORDER_SQL}]) AS feature, unnest(range(1, 21)) AS i) f "
                     "LEFT JOIN feature_labels l ON l.feature = f.feature")


def corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.corr_matrix(inputs.prepared(spark, tables_dir))


_PAIRS = [(a, b) for i, a in enumerate(preset.FEATURES) for b in preset.FEATURES[i:]]
_CORR_COLS = ", ".join(
    f"CASE WHEN var_pop(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 AND var_pop(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS \"{a}|{b}\"" for a, b in _PAIRS)
_PAIR_NAMES = ", ".join(f'"{a}|{b}"' for a, b in _PAIRS)
CORR_MATRIX_SQL = (PREPARED_CTES + f""", w AS (SELECT {_CORR_COLS} FROM prepared),
u AS (SELECT split_part(k, '|', 1) AS a, split_part(k, '|', 2) AS b, CAST(r AS DOUBLE) AS r
      FROM w UNPIVOT INCLUDE NULLS (r FOR k IN ({_PAIR_NAMES})))
SELECT a, b, r FROM u UNION ALL SELECT b AS a, a AS b, r FROM u WHERE a <> b""")

HIGH_CORR_PAIRS_SQL = (f"""WITH cm AS ({CORR_MATRIX_SQL}),
o AS (SELECT a, b, r, array_position([{FEATURE_ORDER_SQL}], a) AS pa, array_position([{FEATURE_ORDER_SQL}], b) AS pb FROM cm)
SELECT a, b, r, CASE WHEN abs(r) > 0.9 THEN 'strong' ELSE 'moderate' END AS impact,
  CAST(row_number() OVER (ORDER BY floor(abs(r) * 1000 + 0.5) / 1000 DESC, pa, pb) AS INTEGER) AS rank
FROM o WHERE pa < pb AND abs(r) > 0.7""")

REDUNDANT_FEATURE_REPORT_SQL = (f"WITH h AS ({HIGH_CORR_PAIRS_SQL}) SELECT a, b, coalesce(la.label, a) AS name_a, "
                                "coalesce(lb.label, b) AS name_b, r, impact, rank FROM h "
                                "LEFT JOIN feature_labels la ON la.feature = a LEFT JOIN feature_labels lb ON lb.feature = b")


def high_corr_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.high_corr_pairs(prof.corr_matrix(inputs.prepared(spark, tables_dir)))


def redundant_feature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly correlated feature pairs with display names, ranked."""
    pairs = prof.high_corr_pairs(prof.corr_matrix(inputs.prepared(spark, tables_dir)))
    names = prof.display_names(inputs.feature_labels(spark, tables_dir))
    out = prof.with_names(prof.with_names(pairs, names, "a", "name_a"), names, "b", "name_b")
    return out.select("a", "b", "name_a", "name_b", "r", "impact", "rank")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature's mean and quantiles moved, per genre, from the training films to the new films.

    Training films are those that no stored model was tested on.
    """
    tested = inputs.model_outputs(spark, tables_dir).select("row_id").distinct()
    train = inputs.prepared(spark, tables_dir).join(tested, "row_id", "left_anti")
    later = inputs.prepared(spark, tables_dir, name="new_films")
    return prof.drift(prof.class_statistics(train), prof.class_statistics(later))


# --- sampling -----------------------------------------------------------------

def _balanced(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """The balanced sample with its keys, genre and columns, stored so that later steps do not read the films again."""
    work_dir(spark)
    films = inputs.prepared(spark, tables_dir, keep_raw=True).select("row_id", "copy_no", "main_genre", *columns)
    return samp.balanced_sample(films).checkpoint()


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _balanced(spark, tables_dir)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.stratified_split(_balanced(spark, tables_dir)).select("row_id", "copy_no", "main_genre", "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = samp.stratified_split(_balanced(spark, tables_dir)).where(F.col("split") == "train")
    return samp.stratified_folds(train).select("row_id", "copy_no", "main_genre", "fold")


def fixed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return samp.fixed_sample(_balanced(spark, tables_dir, "budget", "gross"))


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.split_summary(samp.stratified_split(_balanced(spark, tables_dir)))


SPLIT_SUMMARY_SQL = (PREPARED_CTES + """,
c AS (SELECT main_genre AS class, least(count(*), 600) AS nc FROM prepared GROUP BY 1),
t AS (SELECT *, sum(nc) OVER () AS n FROM c),
q AS (SELECT *, n - CAST(ceil(round(0.3 * n, 9)) AS BIGINT) AS ntrain FROM t),
b AS (SELECT *, (nc * ntrain) // n AS base, nc * ntrain - ((nc * ntrain) // n) * n AS rem FROM q),
l AS (SELECT *, ntrain - sum(base) OVER () AS left_, row_number() OVER (ORDER BY rem DESC, class) AS o FROM b),
s AS (SELECT class, CAST(nc AS BIGINT) AS total, CAST(base + CASE WHEN o <= left_ THEN 1 ELSE 0 END AS BIGINT) AS train FROM l)
SELECT class, total, train, total - train AS test, floor(train * 100.0 / total * 10 + 0.5) / 10 AS pct_train
FROM s WHERE train > 0 AND total - train > 0""")


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = samp.stratified_split(_balanced(spark, tables_dir, *preset.FEATURES)).where(F.col("split") == "train")
    return prof.class_means(train)


def class_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_profile_wide(class_means(spark, tables_dir))


def _stack(df: DataFrame, section: str, cls, item, metrics) -> DataFrame:
    recs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(section).alias("section"), cls.cast("string").alias("class"),
                     item.cast("string").alias("item"), F.inline(recs))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All per-genre profile and correlation reports as one long table.

    Sections: class counts, split summary, box statistics, release-year
    histogram, feature correlation with each genre, and strongly correlated
    feature pairs with display names. Columns: section, class, item, metric,
    value.
    """
    p = inputs.prepared(spark, tables_dir, keep_raw=True).select("main_genre", "title_year", *preset.FEATURES)
    names = prof.display_names(inputs.feature_labels(spark, tables_dir))
    split = samp.stratified_split(_balanced(spark, tables_dir))
    pairs = prof.with_names(prof.with_names(prof.high_corr_pairs(prof.corr_matrix(p)), names, "a", "name_a"),
                            names, "b", "name_b")
    parts = [
        _stack(prof.class_counts(p), "class_counts", F.col("class"), F.lit(None), ["n", "rank"]),
        _stack(prof.split_summary(split), "split_summary", F.col("class"), F.lit(None),
               ["total", "train", "test", "pct_train"]),
        _stack(prof.class_box_stats(p), "box_stats", F.col("class"), F.col("feature"),
               ["n", "q1", "median", "q3", "low", "high", "mean", "sd", "n_outliers"]),
        _stack(prof.class_histogram(p, "title_year", 30), "year_histogram", F.col("class"), F.col("bin"),
               ["lo", "hi", "n"]),
        _stack(prof.class_feature_corr(p), "genre_correlation", F.col("class"), F.col("feature"), ["r", "rank"]),
        _stack(pairs, "redundant_pairs", F.lit(None),
               F.concat_ws(" | ", F.col("name_a"), F.col("name_b")), ["r", "rank"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
