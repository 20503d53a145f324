import numpy as np
import pytest
from pyspark.sql.functions import col

from feedmill.llm.quality_classifier import (
    FourierMap,
    drop_low_quality,
    fit_quality_model,
    fit_isotonic_curve,
    text_statistics,
    with_quality_score,
)
from tests.awkward import make_df
from tests.comparison import rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_good(doc_id: int) -> int:
    return int(doc_id % 4 != 0)


def make_mixed_quality_docs(doc_ids) -> list[tuple]:
    return [(n, (prose if is_good(n) else junk)(n, 20 + n % 150)) for n in doc_ids]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, is_good(n)) for n in range(300)] * 2 + [(None, 0), (1, None), (2, 7)]
    return fit_quality_model(
        documents(spark, make_mixed_quality_docs(range(300))),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    bandwidths = np.array([1.0, 4.0])
    points = np.random.default_rng(1).normal(0, 2, (20, 2))
    features = FourierMap.draw(bandwidths, 20_000, seed=0).features(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_distributed_fit_matches_closed_form_ridge_solution(spark, model):
    train_stats = documents(spark, make_mixed_quality_docs(range(300))).select(
        "doc_id", text_statistics(col("text"))
    )
    features = model.kernel.features(np.array([row[1] for row in rows_of(train_stats)]))
    labels = np.array([is_good(n) for n in range(300)]) - 0.75
    expected = np.linalg.solve(
        features.T @ features + 0.3 * np.eye(256), features.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_isotonic_calibration_pools_adjacent_violators():
    levels, rates = fit_isotonic_curve(
        [(2, 0.0, 0), (1, 1.0, 1), (3, 6.0, 1), (1, 3.0, 1)]
    )
    assert (levels.tolist(), rates.tolist()) == ([0, 1.75, 3], [0, 0.5, 1])


def test_classifies_unseen_documents(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_mixed_quality_docs(range(1000, 1200)))
    )
    filtered = drop_low_quality(docs, model, 0.3)
    assert filtered.dtypes == docs.dtypes
    expected_ids = {n for n in range(1000, 1200) if is_good(n)}
    assert len(expected_ids ^ {row.doc_id for row in filtered.collect()}) <= 2


def test_scores_are_calibrated_under_noisy_labels(spark, any_size):
    labels = [(n, is_good(n) and int(n % 5 != 0)) for n in range(1000)]
    noisy_model = fit_quality_model(
        documents(spark, make_mixed_quality_docs(range(1000))),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    scored = with_quality_score(
        documents(spark, make_mixed_quality_docs(range(2000, 2200))), noisy_model
    )
    means = rows_of(scored.groupBy(col("doc_id") % 4 != 0).avg("score"))
    assert [mean for _, mean in means] == pytest.approx([0, 0.8], abs=0.07)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = with_quality_score(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    score_by_text = {row.text or "": row.score for row in rows}
    assert all(
        row.score == pytest.approx(score_by_text[row.text or ""]) for row in rows
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(7, 1)], 1), ([(1, 0), (4, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_ROWS)
    scored = with_quality_score(
        docs, fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert {row.score for row in scored.collect()} == {score}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert with_quality_score(
        docs, fit_quality_model(docs, make_df(spark, LABELS_SCHEMA, []))
    ).isEmpty()
