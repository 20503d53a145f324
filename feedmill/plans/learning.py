"""Machine learning jobs on the feed. Predictive models train only on rows before a cutoff."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    lit,
    transform,
    zeroifnull,
)

from feedmill.functions.text import hashtags, extract_last_hashtag, words
from feedmill.functions.times import (
    HOUR,
    ntz_to_timestamp,
    epoch_hour,
    hour_start,
    to_utc,
    is_before,
)
from feedmill.models.audiences import find_audiences
from feedmill.models.classifier import Classifier
from feedmill.models.forecast import forecast_next_day
from feedmill.models.profiles import build_profiles
from feedmill.models.recommender import recommend
from feedmill.models.topics import TopicModel, filter_by_document_frequency
from feedmill.operators.joins import lookup
from feedmill.plans.common import DEFAULT_SEED, explode_hashtags
from feedmill.sources.tables import read_table, read_tables
from feedmill.storage import materialize, save, scratch_folder

CUTOFF = datetime(2024, 3, 3, tzinfo=UTC)


def _split_train_test(tweets: DataFrame, cutoff: datetime) -> list[DataFrame]:
    """Split tweets into deduplicated train (received before the cutoff) and test sets."""
    is_train = is_before("received_at", cutoff)
    return [
        tweets.filter(condition).dropDuplicates(["seq"])
        for condition in (is_train, ~is_train)
    ]


def _train_and_predict(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    features: Column,
    model: str,
) -> DataFrame:
    Classifier.train(train_df, col(label_col), features).save(model)
    return Classifier.load(train_df.sparkSession, model).predict(
        test_df, ["seq", label_col], features
    )


def predict_subjects(
    tweets: DataFrame, subjects: DataFrame, model: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a classifier on words, actor and location, and predict the subject of new tweets.

    A tweet's ``label`` is its last hashtag, if that is a known subject. Hashtags are excluded
    from the features.
    """
    subject_labels = subjects.select(
        "subject", col("subject").alias("label")
    ).distinct()
    train_df, test_df = (
        lookup(
            split_df.withColumn("subject", extract_last_hashtag("text")),
            subject_labels,
            "subject",
        )
        for split_df in _split_train_test(tweets, cutoff)
    )
    metadata_features = array(
        concat(lit("by "), "actor"), concat(lit("in "), "location")
    )
    features = array_union(words(coalesce("text", lit(""))), metadata_features)
    return _train_and_predict(train_df, test_df, "label", features, model)


def hashtag_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and predicted subjects of the last day's tweets."""
    model_path = scratch_folder(spark, "hashtag_prediction")
    return predict_subjects(
        *read_tables(spark, sf_dir, "tweets", "subjects"), model_path
    )


def predict_locations(
    tweets: DataFrame, model: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a classifier on tweet text alone, and predict the location of new tweets."""
    hashtag_features = transform(hashtags("text"), lambda tag: concat(lit("#"), tag))
    features = array_union(words("text"), hashtag_features)
    return _train_and_predict(
        *_split_train_test(tweets, cutoff), "location", features, model
    )


def location_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actual and predicted locations of the last day's tweets."""
    model_path = scratch_folder(spark, "location_prediction")
    return predict_locations(read_table(spark, sf_dir, "tweets"), model_path)


def _build_actor_profiles(tweets: DataFrame, subjects: DataFrame) -> DataFrame:
    return build_profiles(
        explode_hashtags(tweets, "actor").toDF("actor", "subject"), subjects
    )


def cluster_actors(
    tweets: DataFrame,
    subjects: DataFrame,
    output: str,
    clusters: int = 20,
    min_uses: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster actors by their subjects, and save each cluster's centroid and size."""
    assignments, centroids = find_audiences(
        _build_actor_profiles(tweets, subjects), clusters, min_uses, seed
    )
    save(centroids, output)
    return assignments


def actor_interest_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each active actor to one of 20 audience clusters."""
    output = scratch_folder(spark, "actor_interest_clusters")
    return cluster_actors(*read_tables(spark, sf_dir, "tweets", "subjects"), output)


def recommend_subjects(
    tweets: DataFrame,
    subjects: DataFrame,
    output: str,
    n: int = 5,
    cutoff: datetime = CUTOFF,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Save ``n`` recommendations per actor: unused subjects popular with similar actors."""
    train_df = tweets.filter(is_before("received_at", cutoff))
    return save(recommend(_build_actor_profiles(train_df, subjects), n, seed), output)


def hashtag_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five new subjects for every actor, as of the start of the last day."""
    output = scratch_folder(spark, "hashtag_recommendations")
    return recommend_subjects(*read_tables(spark, sf_dir, "tweets", "subjects"), output)


def forecast_volumes(tweets: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Forecast hourly tweet counts per location for 24 hours from the cutoff, alongside actuals."""
    first_hour, remainder = divmod(to_utc(cutoff).timestamp(), HOUR)
    if remainder:
        raise ValueError(f"the cutoff must be a whole hour in UTC, not {cutoff}")
    hour = epoch_hour(ntz_to_timestamp("received_at")).alias("hour")
    hourly_counts = tweets.dropna(subset="location").groupBy("location", hour).count()
    hourly_counts = materialize(hourly_counts, "hourly")
    forecasts = forecast_next_day(hourly_counts, "location", int(first_hour))
    return forecasts.join(hourly_counts, ["location", "hour"], "left").select(
        "location",
        hour_start(col("hour")).alias("hour_start"),
        zeroifnull("count").alias("actual"),
        "forecast",
    )


def location_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the forecast and actual volume per location for every hour of the last day."""
    return forecast_volumes(read_table(spark, sf_dir, "tweets"))


def model_topics(
    tweets: DataFrame, model: str, topics: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a topic model on non-hashtag words, and infer each tweet's topic distribution."""
    distinct_words = array_distinct(words("text")).alias("words")
    documents = tweets.select("seq", "text").distinct().select("seq", distinct_words)
    documents = materialize(documents.toDF("document", "words"), "words")
    postings = documents.select("document", explode("words").alias("word"))
    TopicModel.train(
        filter_by_document_frequency(postings, documents.count()), topics, seed
    ).save(model)
    topic_model = TopicModel.load(tweets.sparkSession, model)
    return topic_model.describe(documents.drop("words"), postings).withColumnRenamed(
        "document", "seq"
    )


def tweet_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tweet's distribution over 20 topics, plus the dominant topic and its top words."""
    return model_topics(
        read_table(spark, sf_dir, "tweets"), scratch_folder(spark, "tweet_topics")
    )
