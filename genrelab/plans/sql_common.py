"""SQL fragments shared by the DuckDB statements that restate the jobs.

Each job module keeps its statement beside the job; these are the common
building blocks (views over the input tables registered under their names).
"""

# Unicode white space (the White_Space property) for RE2.
WS = r"[\s\x0B\x{85}\p{Z}]"

FILMS_CLEAN = rf"""
films_clean AS (
  SELECT row_id, movie_title, genres, plot_keywords, content_rating,
    CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
    CASE WHEN isnan(gross) THEN NULL ELSE gross END AS gross,
    CASE WHEN isnan(title_year) THEN NULL ELSE title_year END AS title_year,
    CASE WHEN isnan(duration) THEN NULL ELSE duration END AS duration,
    CASE WHEN isnan(num_voted_users) THEN NULL ELSE num_voted_users END AS num_voted_users,
    CASE WHEN isnan(num_critic_for_reviews) THEN NULL ELSE num_critic_for_reviews END AS num_critic_for_reviews,
    CASE WHEN isnan(num_user_for_reviews) THEN NULL ELSE num_user_for_reviews END AS num_user_for_reviews,
    CASE WHEN isnan(imdb_score) THEN NULL ELSE imdb_score END AS imdb_score,
    CASE WHEN isnan(cast_total_facebook_likes) THEN NULL ELSE cast_total_facebook_likes END AS cast_total_facebook_likes,
    CASE WHEN isnan(director_facebook_likes) THEN NULL ELSE director_facebook_likes END AS director_facebook_likes,
    CASE WHEN isnan(movie_facebook_likes) THEN NULL ELSE movie_facebook_likes END AS movie_facebook_likes
  FROM films
)"""

COMPLETE = """
complete AS (
  SELECT * FROM films_clean
  WHERE movie_title IS NOT NULL AND genres IS NOT NULL AND plot_keywords IS NOT NULL
    AND content_rating IS NOT NULL AND budget IS NOT NULL AND gross IS NOT NULL
    AND title_year IS NOT NULL AND duration IS NOT NULL AND num_voted_users IS NOT NULL
    AND num_critic_for_reviews IS NOT NULL AND num_user_for_reviews IS NOT NULL
    AND imdb_score IS NOT NULL AND cast_total_facebook_likes IS NOT NULL
    AND director_facebook_likes IS NOT NULL AND movie_facebook_likes IS NOT NULL
)"""

LABELLED = """
labelled AS (
  SELECT *, list_filter(list_transform(string_split(genres, '|'), lambda t:
      CASE t WHEN 'Action' THEN 'Action/Adventure' WHEN 'Adventure' THEN 'Action/Adventure'
             WHEN 'Action/Adventure' THEN 'Action/Adventure' WHEN 'Comedy' THEN 'Comedy'
             WHEN 'Drama' THEN 'Drama' WHEN 'Horror' THEN 'Horror' END), lambda x: x IS NOT NULL)[1] AS main_genre
  FROM films_clean
)"""


def ln1p(x: str) -> str:
    return f"(CASE WHEN {x} > -1 THEN ln(1 + {x}) END)"


def div(a: str, b: str) -> str:
    return f"({a}) / nullif({b}, 0)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def norm_title(x: str) -> str:
    return strip(f"replace({x}, chr(160), ' ')")


FEATURE_EXPRS = {
    "log_budget": ln1p("budget"),
    "log_gross": ln1p("gross"),
    "roi": f"(CASE WHEN {div('gross - budget', 'budget + 1')} < -1 THEN -1.0 "
           f"WHEN {div('gross - budget', 'budget + 1')} > 50 THEN 50.0 ELSE {div('gross - budget', 'budget + 1')} END)",
    "cost_per_minute": div("budget", "duration + 1"),
    "movie_age": "(2026 - title_year)",
    "duration": "duration",
    "duration_sq": "(duration * duration)",
    "severity_index": "(CASE content_rating WHEN 'G' THEN 0.0 WHEN 'PG' THEN 1.0 WHEN 'PG-13' THEN 2.0 "
                      "WHEN 'R' THEN 8.0 WHEN 'NC-17' THEN 10.0 ELSE 2.0 END)",
    "num_voted_users": "num_voted_users",
    "num_critic_for_reviews": "num_critic_for_reviews",
    "num_user_for_reviews": "num_user_for_reviews",
    "votes_per_dollar": div("num_voted_users", "budget / 1000 + 1"),
    "public_vs_critic": div("num_voted_users", "num_critic_for_reviews + 1"),
    "user_review_ratio": div("num_user_for_reviews", "num_voted_users + 1"),
    "critic_density": div("num_critic_for_reviews", "duration + 1"),
    "imdb_score": "imdb_score",
    "score_x_votes": f"(imdb_score * {ln1p('num_voted_users')})",
    "star_power": ln1p("cast_total_facebook_likes"),
    "director_notoriety": ln1p("director_facebook_likes"),
    "marketing_intensity": ln1p("movie_facebook_likes"),
}

FEATURE_SELECT = ",\n    ".join(f"CAST({e} AS DOUBLE) AS {n}" for n, e in FEATURE_EXPRS.items())

PREPARED = f"""
prepared AS (
  SELECT row_id, 0 AS copy_no, {norm_title('movie_title')} AS movie_title, main_genre,
    CASE main_genre WHEN 'Action/Adventure' THEN 0 WHEN 'Comedy' THEN 1 WHEN 'Drama' THEN 2 WHEN 'Horror' THEN 3 END AS label,
    {strip('movie_title')} || ' ' || replace(plot_keywords, '|', ' ') AS text,
    {FEATURE_SELECT},
    movie_title AS raw_title, genres, plot_keywords, content_rating, budget, gross, title_year
  FROM (
    SELECT c.*, list_filter(list_transform(string_split(genres, '|'), lambda t:
      CASE t WHEN 'Action' THEN 'Action/Adventure' WHEN 'Adventure' THEN 'Action/Adventure'
             WHEN 'Action/Adventure' THEN 'Action/Adventure' WHEN 'Comedy' THEN 'Comedy'
             WHEN 'Drama' THEN 'Drama' WHEN 'Horror' THEN 'Horror' END), lambda x: x IS NOT NULL)[1] AS main_genre
    FROM complete c WHERE budget > 0 AND gross > 0
  ) WHERE main_genre IS NOT NULL
)"""

PREPARED_CTES = f"WITH {FILMS_CLEAN},{COMPLETE},{PREPARED}"

FEATURE_ORDER_SQL = ", ".join(f"'{f}'" for f in FEATURE_EXPRS)
