"""Tests that block-wise topic training matches standard EM while joining far fewer rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from feedmill.models import topics
from feedmill.models.topics import TopicModel
from feedmill.operators.joins import SkewAwareLookup
from tests.awkward import make_df
from tests.comparison import rows_of


@pytest.mark.parametrize("postings_per_block", [10**6, 40])
def test_blockwise_training_matches_standard_em(spark, monkeypatch, postings_per_block):
    rng = random.Random(3)
    docs = [rng.sample(range(60), rng.choice([1, 2, 4, 5, 30])) for _ in range(80)]
    rows = [
        (f"d{doc_id}", f"w{word:02}") for doc_id, doc in enumerate(docs) for word in doc
    ]
    postings = make_df(
        spark, "document string, word string", rng.sample(rows, len(rows))
    )
    monkeypatch.setattr(topics, "POSTINGS_PER_BLOCK", postings_per_block)
    monkeypatch.setattr(topics, "DOCUMENTS_AT_ONCE", 3)

    def fit_log_probs(iterations: int) -> np.ndarray:
        monkeypatch.setattr(topics, "PASSES", iterations)
        return np.array(
            [row[1:] for row in rows_of(TopicModel.train(postings, 3, 1).log_chances)]
        )

    expected = fit_log_probs(0)
    for _ in range(2):
        counts = np.full_like(expected, topics.SMOOTHING)
        for doc in docs:
            weights = np.exp(
                expected[doc].sum(axis=0) * min(topics.EVIDENCE_WORDS / len(doc), 1)
            )
            counts[doc] += weights / weights.sum()
        expected = np.log(counts / counts.sum(axis=0))
    assert fit_log_probs(2) == pytest.approx(expected, rel=1e-12)


def test_iteration_joins_each_word_once_per_block(spark, monkeypatch):
    join_row_counts = []
    original_join = SkewAwareLookup.join

    def record_join(*args):
        joined_df = original_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(SkewAwareLookup, "join", record_join)
    monkeypatch.setattr(topics, "PASSES", 1)
    num_blocks = spark.sparkContext.defaultParallelism
    postings = spark.range(1000 * num_blocks).select("id", explode(lit(list("abcde"))))
    TopicModel.train(postings.toDF("document", "word"), 2, 1)
    assert join_row_counts == [5 * num_blocks]
