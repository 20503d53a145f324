import math
from collections import Counter

import pytest

from feedmill.llm.cross_entropy import cross_entropy_difference
from tests.comparison import rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

END, VOCABULARY, PRIOR = 50256, 50257, 5.0


def reference_model(docs: list[list[tuple]], weight: float):
    """Fit a smoothed n-gram model on ``docs`` and return its per-document mean loss function."""
    ngram_counts = Counter(
        ngram[i:] for doc in docs for ngram in doc for i in range(len(ngram))
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / VOCABULARY
        smoothed_count = weight * ngram_counts[ngram] + PRIOR * probability(ngram[1:])
        return smoothed_count / (weight * context_counts[ngram[:-1]] + PRIOR)

    return lambda doc: sum(-math.log2(probability(ngram)) for ngram in doc) / len(doc)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_python_reference(spark, bpe_file, plain_ids, as_if_large, order):
    def to_ngrams(text):
        token_ids = [END] * (order - 1) + plain_ids(text) + [END]
        return [
            tuple(token_ids[i : i + order]) for i in range(len(token_ids) - order + 1)
        ]

    target = [(None, prose(seed)) for seed in range(50, 55)] + [(1, None)]
    target_ngrams, corpus_ngrams = (
        [to_ngrams(text) for _, text in rows] for rows in (target, EDGE_CASE_ROWS)
    )
    weight = sum(map(len, target_ngrams)) / sum(map(len, corpus_ngrams))
    target_loss = reference_model(target_ngrams, 1)
    corpus_loss = reference_model(corpus_ngrams, weight)
    expected = {
        (doc_id, len(doc)): (
            target_loss(doc),
            corpus_loss(doc),
            target_loss(doc) - corpus_loss(doc),
        )
        for (doc_id, _), doc in zip(EDGE_CASE_ROWS, corpus_ngrams, strict=True)
    }
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    settings = {"order": order, "prior": PRIOR, "block_ids": 200}
    scores = rows_of(
        cross_entropy_difference(
            docs_df, documents(spark, target), bpe_file, **settings
        )
    )
    assert Counter(row[0] for row in scores) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in scores:
        assert row[2:] == pytest.approx(expected[row[:2]])


def test_unseen_prose_scores_below_corrupted_text(spark, bpe_file):
    docs_df = documents(
        spark, [(n, junk(n) if n % 4 == 0 else prose(n)) for n in range(120)]
    )
    target_df = documents(spark, [(n, prose(n)) for n in range(1000, 1200)])
    scored_df = cross_entropy_difference(docs_df, target_df, bpe_file)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert set(sorted(scores, key=scores.get)[-30:]) == set(range(0, 120, 4))


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark, bpe_file):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    empty_df = documents(spark, [])
    assert [
        row.score
        for row in cross_entropy_difference(docs_df, empty_df, bpe_file).collect()
    ] == [0, 0]
    assert cross_entropy_difference(empty_df, docs_df, bpe_file).collect() == []
