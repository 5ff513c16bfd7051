"""The twenty numeric model features as column expressions.

NULL inputs, zero denominators and logarithms of non-positive numbers give
NULL, never an error or infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import preset


def _ln1p(c: Column) -> Column:
    # log1p is NULL for x <= -1, which is what we want.
    return F.log1p(c)


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def _clip(c: Column, lo: float, hi: float) -> Column:
    # A when-chain keeps NULL as NULL (least/greatest would turn it into a bound).
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def severity_index(rating: Column, mapping=None, default=preset.SEVERITY_DEFAULT) -> Column:
    mapping = preset.SEVERITY if mapping is None else mapping
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, rating), F.lit(float(default)))


def feature_columns(as_of_year: int = preset.AS_OF_YEAR) -> dict:
    """Feature name -> Column over the raw film columns, in feature order."""
    budget, gross = F.col("budget"), F.col("gross")
    duration, votes = F.col("duration"), F.col("num_voted_users")
    critics, users = F.col("num_critic_for_reviews"), F.col("num_user_for_reviews")
    score = F.col("imdb_score")
    cols = {
        "log_budget": _ln1p(budget),
        "log_gross": _ln1p(gross),
        "roi": _clip(_div(gross - budget, budget + 1), -1.0, 50.0),
        "cost_per_minute": _div(budget, duration + 1),
        "movie_age": F.lit(float(as_of_year)) - F.col("title_year"),
        "duration": duration,
        "duration_sq": duration * duration,
        "severity_index": severity_index(F.col("content_rating")),
        "num_voted_users": votes,
        "num_critic_for_reviews": critics,
        "num_user_for_reviews": users,
        "votes_per_dollar": _div(votes, budget / 1000 + 1),
        "public_vs_critic": _div(votes, critics + 1),
        "user_review_ratio": _div(users, votes + 1),
        "critic_density": _div(critics, duration + 1),
        "imdb_score": score,
        "score_x_votes": score * _ln1p(votes),
        "star_power": _ln1p(F.col("cast_total_facebook_likes")),
        "director_notoriety": _ln1p(F.col("director_facebook_likes")),
        "marketing_intensity": _ln1p(F.col("movie_facebook_likes")),
    }
    assert tuple(cols) == preset.FEATURES
    return {k: v.cast("double") for k, v in cols.items()}
