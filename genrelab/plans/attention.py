"""Word-level explanations from the text model's exported attention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as txt
from ..operators import attention as att
from . import inputs
from .sql_common import norm_title


def _pooled(spark, tables_dir):
    a = inputs.attention(spark, tables_dir)
    return att.pool_attention(a, att.last_layers(a))


def _decoded(spark, tables_dir):
    return att.decode_tokens(inputs.attention(spark, tables_dir), inputs.wordpieces(spark, tables_dir))


def _scored(spark, tables_dir):
    a = inputs.attention(spark, tables_dir)
    return att.scored_tokens(a, inputs.wordpieces(spark, tables_dir), att.last_layers(a))


def decode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir)


def pool_attention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pooled(spark, tables_dir)


def merge_subwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.merge_subwords(_scored(spark, tables_dir))


def normalize_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.normalize_word_scores(merge_subwords(spark, tables_dir))


def top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.top_tokens(_scored(spark, tables_dir))


def explain_text_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per explained film: its title and its five most attended whole words."""
    top = att.top_words(normalize_word_scores(spark, tables_dir))
    films = inputs.films(spark, tables_dir).select("row_id", txt.normalize_title(F.col("movie_title")).alias("title"))
    return top.join(films, "row_id", "left").select("row_id", "rank", "title", "word", "weight")


_BASE = """
a AS (SELECT DISTINCT row_id, layer, head, query_pos, key_pos, token_id, weight FROM attention_maps),
top4 AS (SELECT DISTINCT layer FROM a ORDER BY layer DESC LIMIT 4),
pooled AS (SELECT row_id, CAST(key_pos AS INTEGER) AS pos, avg(CAST(weight AS DOUBLE)) AS score FROM a
  WHERE query_pos = 0 AND layer IN (SELECT layer FROM top4) GROUP BY ALL),
decoded AS (SELECT d.row_id, CAST(d.pos AS INTEGER) AS pos, w.token FROM
  (SELECT row_id, key_pos AS pos, min(token_id) AS token_id FROM attention_maps GROUP BY ALL) d
  LEFT JOIN wordpieces w ON w.token_id = d.token_id),
t AS (SELECT p.row_id, p.pos, p.score, d.token FROM pooled p JOIN decoded d ON d.row_id = p.row_id AND d.pos = p.pos
  WHERE d.token IS NULL OR d.token NOT IN ('[CLS]', '[SEP]', '[PAD]')),
t2 AS (SELECT *, coalesce(starts_with(token, '##'), false) AS cont,
  sum(CASE WHEN coalesce(starts_with(token, '##'), false) THEN 0 ELSE 1 END) OVER (PARTITION BY row_id ORDER BY pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wn FROM t),
words AS (SELECT row_id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY wn) AS INTEGER) AS word_pos,
  string_agg(CASE WHEN cont THEN substr(token, 3) ELSE token END, '' ORDER BY pos) AS word, avg(score) AS score
  FROM t2 GROUP BY row_id, wn),
weighted AS (SELECT *, score / CASE WHEN max(score) OVER (PARTITION BY row_id) = 0 THEN 1e-9
  ELSE max(score) OVER (PARTITION BY row_id) END AS weight FROM words)"""

DECODE_TOKENS_SQL = f"WITH {_BASE} SELECT row_id, pos, token FROM decoded"
POOL_ATTENTION_SQL = f"WITH {_BASE} SELECT row_id, pos, score FROM pooled"
MERGE_SUBWORDS_SQL = f"WITH {_BASE} SELECT row_id, word_pos, word, score FROM words"
NORMALIZE_WORD_SCORES_SQL = f"WITH {_BASE} SELECT row_id, word_pos, word, score, weight FROM weighted"
TOP_TOKENS_SQL = f"""WITH {_BASE},
tt AS (SELECT p.row_id, p.pos, d.token, p.score FROM pooled p JOIN decoded d ON d.row_id = p.row_id AND d.pos = p.pos
  WHERE NOT coalesce(d.token IN ('[CLS]', '[SEP]', '[PAD]') OR starts_with(d.token, '##'), false)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY row_id ORDER BY score DESC, pos) AS INTEGER) AS rank FROM tt)
SELECT row_id, rank, pos, token, score,
  CASE WHEN first(score) OVER (PARTITION BY row_id ORDER BY rank) = 0 THEN 0.0
  ELSE score / first(score) OVER (PARTITION BY row_id ORDER BY rank) END AS relative
FROM r WHERE rank <= 5"""
EXPLAIN_TEXT_WORDS_SQL = f"""WITH {_BASE},
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, word_pos) AS INTEGER) AS rank FROM weighted)
SELECT r.row_id, r.rank, {norm_title('f.movie_title')} AS title, r.word, r.weight
FROM r LEFT JOIN films f ON f.row_id = r.row_id WHERE r.rank <= 5"""
