"""Test that models beat naive baselines on held-out data without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmill.functions.text import extract_last_hashtag
from feedmill.models import audiences
from feedmill.plans import learning
from feedmill.plans.common import HASHTAG_USES_SQL
from feedmill.sources.tables import read_table, read_tables
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql

LAST_DAY = datetime(2024, 3, 3)
IS_PAST = "received_at < TIMESTAMP '2024-03-03'"
SUBJECT_USES_SQL = f"""
    FROM ({HASHTAG_USES_SQL})
    WHERE actor IS NOT NULL AND hashtag IN (SELECT subject FROM subjects)"""


@pytest.mark.parametrize(
    "query", [learning.hashtag_prediction, learning.location_prediction]
)
def test_predictions_beat_majority_class_baseline(spark, medium, query):
    rows = rows_of(query(spark, medium))
    holdout_seqs = run_sql(
        f"SELECT DISTINCT seq FROM tweets WHERE NOT {IS_PAST}", medium
    )
    assert [row[:1] for row in rows] == rows_of(holdout_seqs)
    assert all(predicted is not None for *_, predicted in rows)
    label_counts = Counter(label for _, label, _ in rows if label is not None)
    num_correct = sum(label == predicted for _, label, predicted in rows)
    assert (num_correct - max(label_counts.values())) / label_counts.total() > 0.3


def test_subject_prediction_uses_words_and_ignores_hashtags(spark, tmp_path):
    train_rows = [make_tweet(seq, text="rain #weather") for seq in range(40)]
    train_rows += [make_tweet(seq, text="goal #sport") for seq in range(40, 100)]
    texts = ["Rain #sport", "RAIN #weather", "#rain", "unheard of", None]
    holdout_rows = [
        make_tweet(seq, LAST_DAY, text=text, actor=None)
        for seq, text in enumerate(texts, 100)
    ]
    subjects = make_df(spark, "subjects", [(0, "weather"), (1, "sport"), (2, "sport")])
    tweets = make_df(spark, "tweets", train_rows + holdout_rows * 2)
    assert rows_of(
        learning.predict_subjects(tweets, subjects, f"{tmp_path}/model")
    ) == [
        (100, "sport", "weather"),
        (101, "weather", "weather"),
        (102, None, "sport"),
        (103, None, "sport"),
        (104, None, "sport"),
    ]


def test_prediction_is_null_without_training_data(spark, tmp_path):
    tweets = make_df(spark, "tweets", [make_tweet(1, LAST_DAY)])
    assert rows_of(learning.predict_locations(tweets, f"{tmp_path}/model")) == [
        (1, "Norvia", None)
    ]


def test_clusters_are_compact_and_centroid_distances_are_exact(spark, medium, tmp_path):
    tables = read_tables(spark, medium, "tweets", "subjects")
    members = (
        learning.cluster_actors(*tables, f"{tmp_path}/means")
        .toPandas()
        .set_index("actor")
    )
    counts = run_sql(f"SELECT actor, hashtag {SUBJECT_USES_SQL}", medium).to_pandas()
    counts = counts.value_counts().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 5]
    assert members.uses.to_dict() == counts.sum(axis=1).to_dict()

    vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0).loc[members.index]
    centroids = vectors.groupby(members.cluster).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(members)), centroids.index.get_indexer(members.cluster)
    ]
    assert members.distance.to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) > 0.97
    assert (
        assigned_distances.sum()
        < 0.75 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )
    saved_centroids = (
        spark.read.parquet(f"{tmp_path}/means").toPandas().set_index("subject")
    )
    for (cluster, size), rows in saved_centroids.groupby(["cluster", "size"]):
        assert size == (members.cluster == cluster).sum()
        centroid = rows["mean"].to_dict()
        assert centroid == pytest.approx(
            centroids.loc[cluster][centroids.loc[cluster] > 0].to_dict()
        )


def test_actors_with_equal_subject_proportions_share_a_cluster(spark, tmp_path):
    posts = (
        [("a", "#x #y")] * 3
        + [("b", "#x #y")] * 7
        + [("c", "#z")] * 5
        + [("quiet", "#z")]
    )
    rows = [
        make_tweet(seq, actor=actor, text=text)
        for seq, (actor, text) in enumerate(posts)
    ]
    tables = make_df(spark, "tweets", rows), make_df(
        spark, "subjects", enumerate("xyz")
    )
    a, b, c = rows_of(learning.cluster_actors(*tables, f"{tmp_path}/means"))
    assert a[2] == b[2] != c[2]
    assert [row[3] for row in (a, b, c)] == pytest.approx([0, 0, 0])


def make_clustered_actors(spark, select_shared_subjects) -> tuple:
    """Build tweets and subjects for 1,000 actors in two groups.

    Each actor uses five unique subjects plus some of the subjects shared by its group.
    """
    rows = []
    for actor in range(1000):
        shared_tags = " ".join(
            f"#camp{actor % 2}_{number}" for number in select_shared_subjects(actor)
        )
        texts = [" ".join(f"#own{5 * actor + n}" for n in range(5)), *[shared_tags] * 4]
        rows += [
            make_tweet(5 * actor + n, actor=str(actor), text=text)
            for n, text in enumerate(texts)
        ]
    subject_names = [
        f"camp{group}_{number}" for group in range(2) for number in range(20)
    ]
    subject_names += [f"own{number}" for number in range(210_000)]
    return make_df(spark, "tweets", rows), make_df(
        spark, "subjects", enumerate(subject_names)
    )


def test_clustering_handles_more_subjects_than_dimensions(spark, tmp_path, as_if_large):
    tables = make_clustered_actors(spark, lambda actor: {0, 1, 2} - {actor % 3})
    members = rows_of(learning.cluster_actors(*tables, f"{tmp_path}/means", clusters=6))
    subjects = pq.read_table(tmp_path / "means")["subject"].unique()
    assert (
        len(members) == 1000 and len(subjects) == 5006 > audiences.CLUSTERING_DIMENSIONS
    )
    assert len({(int(actor) % 6, cluster) for actor, _, cluster, _ in members}) == 6
    assert [row[3] for row in members] == pytest.approx(
        [5 / 37 * (1 - 6 / 1000)] * 1000, rel=1e-4
    )


def test_recommendations_scale_to_thousands_of_subjects(spark, tmp_path, as_if_large):
    tables = make_clustered_actors(
        spark, lambda actor: random.Random(actor).sample(range(20), 4)
    )
    rows = rows_of(learning.recommend_subjects(*tables, f"{tmp_path}/out"))
    assert len(rows) == 5000
    assert (
        np.mean([name.startswith(f"camp{int(actor) % 2}") for actor, _, name in rows])
        > 0.95
    )


def test_recommendations_beat_popularity_baseline(spark, medium):
    train_subjects = defaultdict(set)
    holdout_subjects = defaultdict(set)
    interactions = run_sql(
        f"SELECT DISTINCT actor, hashtag, {IS_PAST} {SUBJECT_USES_SQL}", medium
    )
    for actor, subject, is_train in rows_of(interactions):
        (train_subjects if is_train else holdout_subjects)[actor].add(subject)
    popularity = Counter(
        subject for subjects in train_subjects.values() for subject in subjects
    )
    ranked_subjects = sorted(
        popularity, key=lambda subject: (-popularity[subject], subject)
    )
    baseline_hits = sum(
        subject in holdout_subjects[actor]
        for actor in train_subjects
        for subject in [
            subject
            for subject in ranked_subjects
            if subject not in train_subjects[actor]
        ][:5]
    )

    rows = rows_of(learning.hashtag_recommendations(spark, medium))
    assert [row[:2] for row in rows] == [
        (a, rank) for a in sorted(train_subjects) for rank in range(1, 6)
    ]
    assert len({(actor, subject) for actor, _, subject in rows}) == len(rows)
    assert all(
        subject in popularity and subject not in train_subjects[actor]
        for actor, _, subject in rows
    )
    assert (
        sum(subject in holdout_subjects[actor] for actor, _, subject in rows)
        > 2 * baseline_hits
    )


def test_recommendations_are_limited_to_available_candidates(spark, tmp_path):
    rows = [make_tweet(1, actor="a", text="#x"), make_tweet(2, actor="b", text="#x #y")]
    rows += [
        make_tweet(3, actor="c", text="#w"),
        make_tweet(4, LAST_DAY, actor="d", text="#z"),
    ]
    tables = make_df(spark, "tweets", rows), make_df(
        spark, "subjects", enumerate("wxyz")
    )
    assert rows_of(learning.recommend_subjects(*tables, f"{tmp_path}/out")) == [
        ("a", 1, "y"),
        ("a", 2, "w"),
        ("b", 1, "w"),
        ("c", 1, "x"),
        ("c", 2, "y"),
    ]


def test_forecasts_beat_mean_baseline_without_data_leakage(spark, medium, far_from_utc):
    forecasts_df = learning.location_volume_forecast(spark, medium)
    baseline_sql = f"""
        SELECT location, hour_start, coalesce(actual, 0) AS actual, forecast FROM (
            SELECT location, count(*) / 144 AS forecast,
                   TIMESTAMP '2024-03-03' + to_hours(unnest(range(24))) AS hour_start
            FROM tweets WHERE {IS_PAST} AND location IS NOT NULL GROUP BY location
        ) LEFT JOIN (
            SELECT location, date_trunc('hour', received_at) AS hour_start, count(*) AS actual
            FROM tweets GROUP BY ALL
        ) USING (location, hour_start)"""
    model_rows = rows_of(forecasts_df)
    baseline_rows = rows_of(run_sql(baseline_sql, medium))
    assert [row[:3] for row in model_rows] == [row[:3] for row in baseline_rows]
    model_error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in rows)
        for rows in (model_rows, baseline_rows)
    )
    assert model_error < 0.75 * baseline_error

    train_df = read_table(spark, medium, "tweets").where(
        "received_at < TIMESTAMP_NTZ '2024-03-03'"
    )
    assert_same_rows(
        learning.forecast_volumes(train_df).drop("actual"), forecasts_df.drop("actual")
    )


def test_constant_volume_yields_constant_forecast(spark):
    hours = [LAST_DAY - timedelta(hours=offset) for offset in range(1, 73)]
    rows = [make_tweet(seq, event_time) for seq, event_time in enumerate(hours * 3)]
    rows.append(make_tweet(999, datetime(2001, 1, 1)))
    forecasts_df = learning.forecast_volumes(make_df(spark, "tweets", rows))
    assert [row.forecast for row in forecasts_df.collect()] == pytest.approx([3] * 24)


def test_topics_align_with_held_out_hashtags(spark, medium):
    tags_df = read_table(spark, medium, "tweets").select(
        "seq", extract_last_hashtag("text").alias("tag")
    )
    topics_pdf = (
        learning.tweet_topics(spark, medium)
        .join(tags_df.distinct(), "seq", "full")
        .toPandas()
    )
    topic_distributions = np.stack(topics_pdf["mix"])
    assert topics_pdf.seq.is_unique and topic_distributions.shape[1] == 20
    assert topic_distributions.sum(axis=1) == pytest.approx(1)

    # Map each hashtag to its most frequent topic on half of the tweets, then validate on the rest.
    labeled_pdf = topics_pdf.dropna(subset=["topic", "tag"])
    train_pdf = labeled_pdf[labeled_pdf.seq % 2 == 0]
    holdout_pdf = labeled_pdf[labeled_pdf.seq % 2 == 1]
    topic_by_tag = train_pdf.groupby("tag").topic.agg(lambda topics: topics.mode()[0])
    baseline_accuracy = holdout_pdf.topic.value_counts(normalize=True).max()
    assert (
        holdout_pdf.tag.map(topic_by_tag) == holdout_pdf.topic
    ).mean() > baseline_accuracy + 0.3


def test_out_of_vocabulary_texts_have_no_topic(spark, tmp_path):
    tweets = make_df(
        spark, "tweets", [make_tweet(1, text=None), make_tweet(2, text="once")] * 2
    )
    topics_df = learning.model_topics(tweets, f"{tmp_path}/model", topics=2)
    assert rows_of(topics_df) == [(seq, None, None, (0.5, 0.5)) for seq in (1, 2)]


def test_rare_word_texts_get_a_topic_with_large_vocabulary(
    spark, tmp_path, as_if_large
):
    texts = [
        " ".join(f"w{start + n}" for n in range(20)) for start in range(0, 40_000, 20)
    ]
    tweets = make_df(
        spark,
        "tweets",
        [make_tweet(seq, text=text) for seq, text in enumerate(texts * 3)],
    )
    topics_df = learning.model_topics(tweets, f"{tmp_path}/model", topics=2)
    assert topics_df.dropna().count() == 6000
    assert spark.read.parquet(f"{tmp_path}/model").count() == 40_000
