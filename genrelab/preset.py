"""Constants of the film-genre workflow.

Operators take column names and constants as parameters; these are the
defaults used by the film preset.
"""

# The fifteen source columns a film needs to be usable, in source order.
SOURCE_COLUMNS = (
    "movie_title", "genres", "plot_keywords", "content_rating",
    "budget", "gross", "title_year", "duration",
    "num_voted_users", "num_critic_for_reviews", "num_user_for_reviews",
    "imdb_score", "cast_total_facebook_likes", "director_facebook_likes",
    "movie_facebook_likes",
)

TEXT_SOURCE_COLUMNS = ("movie_title", "genres", "plot_keywords", "content_rating")

# The four target genres, sorted by name; a genre's label code is its index.
CLASSES = ("Action/Adventure", "Comedy", "Drama", "Horror")

# Genre tokens and the target they map to; the first token of a film's own
# genre list that appears here decides its label.
GENRE_TARGETS = {
    "Action": "Action/Adventure",
    "Adventure": "Action/Adventure",
    "Action/Adventure": "Action/Adventure",
    "Comedy": "Comedy",
    "Drama": "Drama",
    "Horror": "Horror",
}

# Content rating -> severity index; any other rating (or none) is 2.
SEVERITY = {"G": 0.0, "PG": 1.0, "PG-13": 2.0, "R": 8.0, "NC-17": 10.0}
SEVERITY_DEFAULT = 2.0

# Year movie_age counts from (a constant, not the clock).
AS_OF_YEAR = 2026

# The twenty numeric model features, in their fixed order. This order also
# orders feature pairs and breaks ranking ties.
FEATURES = (
    "log_budget", "log_gross", "roi", "cost_per_minute", "movie_age",
    "duration", "duration_sq", "severity_index", "num_voted_users",
    "num_critic_for_reviews", "num_user_for_reviews", "votes_per_dollar",
    "public_vs_critic", "user_review_ratio", "critic_density", "imdb_score",
    "score_x_votes", "star_power", "director_notoriety", "marketing_intensity",
)

# Sampling and model defaults.
SEED = 42
CLASS_CAP = 600
TEST_SHARE = 0.3
FOLDS = 5
FIXED_SAMPLE_ROWS = 800
CORRECTION_COPIES = 5
VAR_SMOOTHING = 1e-9
GRID_SIZE = 200
HIGH_CORR = 0.7
STRONG_CORR = 0.9
TOP_CLASS_FEATURES = 3
TOP_ATTRIBUTIONS = 8
TOP_WORDS = 5
MAX_TOKENS = 64
VOCAB_SIZE = 5000

# Box statistics are reported for these columns.
BOX_COLUMNS = ("imdb_score", "log_budget", "log_gross", "roi", "duration", "severity_index")

# Special tokens of the exported attention vocabulary.
PAD_TOKEN, UNK_TOKEN, CLS_TOKEN, SEP_TOKEN = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
