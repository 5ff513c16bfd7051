"""genrelab: Spark jobs for film-genre classification analytics.

The library cleans and labels a raw film catalogue, derives numeric and text
features, draws exact repeatable stratified samples, profiles genres and
feature correlations, trains and tunes a power-transformed Gaussian Naive Bayes
model and a text classifier, explains and evaluates predictions, and folds
user corrections from a feedback log back into the training data.

Every operator is a function from DataFrames to a DataFrame; only model-sized
parameter tables (classes x features) ever reach the Spark driver.
"""

__version__ = "0.1.0"
