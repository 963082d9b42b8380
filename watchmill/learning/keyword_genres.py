"""A text classifier that approximates the language model's genre labels at a fraction of the cost."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, concat, explode, get, lit, when

from watchmill.domain import GENRES
from watchmill.functions.text import character_grams, keyword_form
from watchmill.learning.training import holdout_split
from watchmill.operators.search import distinct_keywords
from watchmill.workspace import materialize

# Feature hashing fixes the model size at 13 weights per feature, regardless of vocabulary size.
DEFAULT_NUM_FEATURES = 2**16
_NGRAM_SIZES = (4, 6)


def _with_features(keywords: DataFrame, num_features: int) -> DataFrame:
    """Add hashed character n-grams of the normalized keyword, most of which are unaffected by a typo."""
    padded_df = keywords.withColumn(
        "marked", concat(lit("^"), keyword_form(col("keyword")), lit("$"))
    )
    ngrams = concat(*(character_grams(col("marked"), size) for size in _NGRAM_SIZES))
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="grams", outputCol="features"
    )
    return hashing_tf.transform(padded_df.withColumn("grams", ngrams))


def train_genre_model(
    labelled_df: DataFrame, model_path: str, num_features: int = DEFAULT_NUM_FEATURES
) -> NaiveBayesModel:
    """Fit a naive Bayes model on ``keyword`` and ``genre`` rows in one pass and save it."""
    all_genres = lit(list(GENRES))
    # One empty example per genre smooths the priors and keeps each genre's label index fixed.
    empty_examples = labelled_df.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("keyword"), explode(all_genres).alias("genre")
    )
    examples = (
        labelled_df.select("keyword", "genre")
        .unionByName(empty_examples)
        .withColumn("label", array_position(all_genres, col("genre")) - 1.0)
    )
    naive_bayes = NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol="")
    model = naive_bayes.fit(_with_features(examples, num_features))
    model.write().overwrite().save(model_path)
    return model


def load_genre_model(model_path: str) -> NaiveBayesModel:
    return NaiveBayesModel.load(model_path)


def predict_genres(keywords: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add a ``predicted_genre`` column. ``keyword`` must be non-null."""
    predictions = model.transform(_with_features(keywords, model.numFeatures))
    genre = get(lit(list(GENRES)), col("prediction").cast("int"))
    return predictions.select(*keywords.columns, genre.alias("predicted_genre"))


def label_all_keywords(
    searches: DataFrame, genres: DataFrame, model_path: str
) -> DataFrame:
    """Train on three quarters of the labelled keywords and predict a genre for every keyword."""
    split = when(col("genre").isNull(), "unlabelled").otherwise(
        holdout_split(col("keyword"))
    )
    all_keywords = distinct_keywords(searches).join(genres, "keyword", "full")
    keywords = materialize(
        all_keywords.select("keyword", split.alias("split"), "genre")
    )
    model = train_genre_model(keywords.filter(col("split") == "train"), model_path)
    return predict_genres(keywords, model)
