import pytest

from genrelab.sources import feedback_log, store, tables


def test_films_csv_round_trip(spark, data_dir, scratch):
    films = tables.read_films(spark, f"{data_dir}/sf0.001/films.parquet")
    (films.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/films_csv"))
    back = tables.read_films_csv(spark, f"{scratch}/films_csv")
    assert back.schema == films.schema
    assert back.exceptAll(films).count() == 0 and films.exceptAll(back).count() == 0


def test_missing_column_fails(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/films.parquet").drop("gross")
    with pytest.raises(ValueError):
        tables.select_schema(raw, tables.FILM_SCHEMA, "films")


def test_nan_reads_as_null(spark):
    df = spark.createDataFrame([(1, float("nan"))], "row_id long, budget double")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("budget", T.DoubleType())])
    assert tables.select_schema(df, schema, "t").first()["budget"] is None


def test_csv_log_round_trip(spark, data_dir, scratch):
    batch = feedback_log.read_feedback(spark, f"{data_dir}/sf0.001/feedback.parquet").limit(40)
    stored = feedback_log.append_batch(spark, batch, f"{scratch}/log", "monday", fmt="csv")
    again = feedback_log.append_batch(spark, batch, f"{scratch}/log", "monday", fmt="csv")
    assert stored.count() == again.count() == 40
    assert feedback_log.read_feedback(spark, f"{scratch}/log", "csv").count() == 40


def test_equal_batches_from_two_deliveries_are_both_kept(spark, data_dir, scratch):
    batch = feedback_log.read_feedback(spark, f"{data_dir}/sf0.001/feedback.parquet").limit(10)
    for name in ("a", "b", "a"):
        if name == "b" or not store.path_exists(spark, f"{scratch}/{name}"):
            batch.coalesce(1).write.parquet(f"{scratch}/{name}")
        feedback_log.append_batch(spark, batch, f"{scratch}/log", feedback_log.source_id(spark, f"{scratch}/{name}"))
    assert feedback_log.read_feedback(spark, f"{scratch}/log").count() == 20


def test_prediction_store_replaces_one_model(spark, scratch):
    path = f"{scratch}/store"
    assert store.read_predictions(spark, path).count() == 0
    # Made-up predictions for the test.
    both = spark.createDataFrame([("gnb", 1, 0, "Drama", "Drama", 0.9), ("bert", 1, 0, "Drama", "Comedy", 0.6)],
                                 store.PREDICTION_SCHEMA)
    store.write_predictions(both, path)
    again = spark.createDataFrame([("gnb", 2, 0, "Horror", "Horror", 0.7)], store.PREDICTION_SCHEMA)
    store.write_predictions(again, path)
    rows = sorted((r["model"], r["row_id"]) for r in store.read_predictions(spark, path).collect())
    assert rows == [("bert", 1), ("gnb", 2)]


def test_films_csv_missing_tokens_and_quotes(spark, scratch):
    # A made-up two-film export: quoted text with commas and doubled quotes, NA and junk numbers.
    header = ("row_id,movie_title,genres,plot_keywords,content_rating,budget,gross,title_year,duration,"
              "num_voted_users,num_critic_for_reviews,num_user_for_reviews,imdb_score,cast_total_facebook_likes,"
              "director_facebook_likes,movie_facebook_likes,extra")
    lines = [header,
             '1,"Big, ""Day""",Drama|Comedy,a|b,R,NA,100,2001,90,5,1,2,7.5,0,0,0,x',
             '2, Lantern ,Horror,c,PG,abc,NaN,1999,80,5,1,2,6.0,0,0,0,y']
    path = f"{scratch}/films.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = {r["row_id"]: r for r in tables.read_films_csv(spark, path).collect()}
    assert rows[1]["movie_title"] == 'Big, "Day"' and rows[1]["budget"] is None and rows[1]["gross"] == 100.0
    assert rows[2]["movie_title"] == " Lantern " and rows[2]["budget"] is None and rows[2]["gross"] is None
    assert "extra" not in tables.read_films_csv(spark, path).columns
