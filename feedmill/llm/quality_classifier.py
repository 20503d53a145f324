"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht 2007) approximate a Gaussian kernel, which reduces the
fit to fixed-size normal equations. Each task computes partial sums for its partition and Spark
aggregates them, so training takes one pass regardless of the number of labelled rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    pmod,
    sqrt,
    stddev_pop,
    tanh,
    try_divide,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.arrays import lists_of
from feedmill.llm.corpus import text_or_empty
from feedmill.llm.facts import join_annotations
from feedmill.llm.measures import let, measure
from feedmill.storage import materialize_measured, scratch_scope

# Each statistic is either a log-scaled count or the square root of a ratio of two counts.
SIZE_FEATURES = ("n_words", "n_lines")
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_stop_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
NUM_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES)

NUM_FOLDS = 3
CALIBRATION_STEPS = 1000
ROWS_PER_BLOCK = 2048


def text_statistics(text: Column) -> Column:
    """Return the classifier's input statistics as an array; all zeros for an empty text."""

    def build_statistics(counts: Column) -> Column:
        sizes = (log1p(counts[name]) for name in SIZE_FEATURES)
        ratios = (
            try_divide(counts[numer], counts[denom]) for numer, denom in RATIO_FEATURES
        )
        return array(*sizes, *(sqrt(zeroifnull(ratio)) for ratio in ratios))

    return let(
        measure(
            text, [*SIZE_FEATURES, *(name for pair in RATIO_FEATURES for name in pair)]
        ),
        build_statistics,
    )


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, num_features: int, seed: int) -> "FourierMap":
        """Sample ``num_features`` features for a kernel with the given per-axis standard deviations."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), num_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * math.pi, num_features))

    def features(self, inputs: np.ndarray) -> np.ndarray:
        return math.sqrt(2 / len(self.phases)) * np.cos(
            inputs @ self.frequencies + self.phases
        )


def _points(statistics: pa.ListArray) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, NUM_STATISTICS)


def _block_slices(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + ROWS_PER_BLOCK)
        for start in range(0, num_rows, ROWS_PER_BLOCK)
    )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with an isotonic calibration curve that maps ``levels`` to ``rates``."""

    kernel: FourierMap
    weights: np.ndarray
    levels: np.ndarray
    rates: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that a non-null text has label 1."""

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for inputs in map(_points, batches):
                for block in _block_slices(len(inputs)):
                    raw_scores = self.kernel.features(inputs[block]) @ self.weights
                    yield pa.array(np.interp(raw_scores, self.levels, self.rates))

        return predict_probability(text_statistics(text))


def _normal_equations(
    examples: DataFrame, kernel: FourierMap, prior: float
) -> np.ndarray:
    """Compute each fold's matrix ``Z'Z``, augmented with the column ``Z'(label - prior)``."""
    dim = len(kernel.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((NUM_FOLDS, dim, dim + 1))
        for rows in (
            batch[block] for batch in batches for block in _block_slices(len(batch))
        ):
            features = kernel.features(_points(rows["statistics"]))
            augmented = np.column_stack([features, rows["label"].to_numpy() - prior])
            for fold in range(NUM_FOLDS):
                in_fold = rows["fold"].to_numpy() == fold
                sums[fold] += features[in_fold].T @ augmented[in_fold]
        if sums.any():
            equations = lists_of(sums.ravel(), np.full(NUM_FOLDS * dim, dim + 1))
            yield pa.record_batch(
                {"row": np.arange(NUM_FOLDS * dim), "terms": equations}
            )

    def merge_sums(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = (
            batch["terms"].flatten().to_numpy().reshape(-1, dim + 1)
            for batch in batches
        )
        total = sum(block.sum(axis=0) for block in terms)
        yield pa.record_batch({"row": [key[0].as_py()], "terms": [total]})

    schema = "row long, terms array<double>"
    summed = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(merge_sums, schema)
    )
    rows = summed.toArrow().sort_by("row")["terms"].combine_chunks()
    return rows.flatten().to_numpy().reshape(NUM_FOLDS, dim, dim + 1)


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def fit_isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators and return each pool's mean score and label, both increasing.

    ``bins`` holds (row count, score sum, label sum) tuples, sorted by score.
    """
    pools: list[np.ndarray] = []
    for score_bin in bins:
        pool = np.array(score_bin, float)
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _fit_calibration(
    examples: DataFrame, kernel: FourierMap, weights_by_fold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the isotonic calibration curve on the out-of-fold scores of all examples."""

    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        inputs = _points(statistics)
        scores = np.zeros((len(folds), NUM_FOLDS))
        for block in _block_slices(len(inputs)):
            scores[block] = kernel.features(inputs[block]) @ weights_by_fold.T
        return pa.array(scores[np.arange(len(folds)), folds.to_numpy()])

    scored = examples.select(
        "label", score_out_of_fold("statistics", "fold").alias("score")
    )
    # tanh is bounded, which limits the number of bins and so the rows collected to the driver.
    score_bin = floor(tanh("score") * CALIBRATION_STEPS).alias("step")
    bins = (
        scored.groupBy(score_bin)
        .agg(count("*"), F.sum("score"), F.sum("label"))
        .collect()
    )
    return fit_isotonic_curve([row[1:] for row in sorted(bins)])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    features: int = 256,
    kernel_width: float = 3.0,
    penalty: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Train on every document whose ``doc_id`` is labelled 0 or 1 in ``labels``.

    ``kernel_width`` is in standard deviations of each statistic. Null ids and other label values
    are ignored, duplicate labels count once, and conflicting labels both count. With no training
    examples every text scores 0.5; with a single class, every text scores that class's label.
    """
    train_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    train_labels = train_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with scratch_scope():
        # Duplicate texts share a fold, so training data cannot leak into calibration.
        examples, metrics = materialize_measured(
            join_annotations(
                texts, train_labels, "inner", "mark", doc_id=col("doc_id")
            ).select(
                text_statistics(col("text")).alias("statistics"),
                "mark.label",
                pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold"),
            ),
            "examples",
            prior=avg("label"),
            **{
                f"spread{i}": stddev_pop(col("statistics")[i])
                for i in range(NUM_STATISTICS)
            },
        )
        stddevs = np.array(
            [metrics[f"spread{i}"] or 0.0 for i in range(NUM_STATISTICS)]
        )
        bandwidths = kernel_width * np.where(stddevs > 1e-9, stddevs, 1.0)
        kernel = FourierMap.draw(bandwidths, features, seed)
        if metrics["prior"] is None:
            return QualityModel(
                kernel, np.zeros(features), np.zeros(1), np.full(1, 0.5)
            )
        fold_equations = _normal_equations(examples, kernel, metrics["prior"])
        total = fold_equations.sum(axis=0)
        weights_by_fold = np.array(
            [_solve_ridge(total - fold, penalty) for fold in fold_equations]
        )
        return QualityModel(
            kernel,
            _solve_ridge(total, penalty),
            *_fit_calibration(examples, kernel, weights_by_fold),
        )


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, preserving all rows and other columns.

    The score depends only on the full text, so duplicate texts score the same and ids may be null.
    A null text is scored as an empty string. Empty input gives empty output.
    """
    return docs.withColumn("score", model.score(text_or_empty()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(model.score(text_or_empty()) >= threshold)
