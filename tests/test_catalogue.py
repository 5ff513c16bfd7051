from pyspark.sql import functions as F

from genrelab.plans import feedback
from genrelab.sources.catalogue import find_titles, write_catalogue


def rows_scanned(df):
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_few_titles_read_a_small_share_of_the_catalogue(spark, scratch):
    films = spark.range(200_000).select(F.col("id").alias("row_id"), F.sha1(F.col("id").cast("string").cast("binary")).alias("movie_title"))
    write_catalogue(films, f"{scratch}/films")
    titles = [r.movie_title for r in films.where("row_id % 20000 = 7").collect()]
    found = find_titles(spark, f"{scratch}/films", [f" {t} " for t in titles])
    assert sorted(r.row_id for r in found.collect()) == list(range(7, 200_000, 20_000))
    assert rows_scanned(found) <= 20_000
    many = find_titles(spark, f"{scratch}/films", titles + ["unknown", None] + ["0" * n for n in range(30)])
    assert many.count() == 10
    unknown = find_titles(spark, f"{scratch}/films", ["5 is no title here"])
    assert unknown.collect() == [] and rows_scanned(unknown) == 0
    assert find_titles(spark, f"{scratch}/films", []).count() == 0


def test_catalogue_answers_like_the_join(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    expected = {tuple(r) for r in feedback.lookup_by_title(spark, base).collect()}
    feedback.title_catalogue(spark, base, f"{scratch}/films")
    asked = [r.movie_title for r in feedback.feedback_scan(spark, base).select("movie_title").distinct().collect()]
    found = find_titles(spark, f"{scratch}/films", asked[:200]).select("movie_title", "row_id", "main_genre").collect()
    titles = {" ".join(t.replace(" ", " ").split(" ")).strip() for t in asked[:200] if t is not None}
    assert {tuple(r) for r in found} == {r for r in expected if r[0] in titles}
