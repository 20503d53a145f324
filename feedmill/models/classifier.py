"""A sparse naive Bayes classifier, trained and applied with joins.

The model is a pair of tables, not a matrix, so neither the vocabulary nor the label set has to fit
on one machine. A feature-label pair is retained only if it co-occurs significantly more often than
expected by chance. This prunes common, uninformative words and eliminates most of the scoring
cost.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode_outer,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    struct,
    when,
)

from feedmill.operators.joins import lookup, with_group_total
from feedmill.storage import materialize_measured

# Minimum log-likelihood ratio statistic (Dunning, 1993) to retain a pair: about p < 0.001.
MIN_EVIDENCE = 12.0
SMOOTHING = 0.1

# With enough data even a weak association is significant, so a pair also needs a minimum lift
# over chance and a minimum share of the feature's examples.
MIN_LIFT = 1.5
MIN_SHARE = 0.02

# Logarithms are stored as fixed-point integers so that scores don't depend on summation order.
LOG_SCALE = 1_000_000

WEIGHTS_SCHEMA = "feature string, label string, weight bigint, prior bigint"
PRIORS_SCHEMA = "label string, prior bigint"


def _scaled_log(ratio: Column) -> Column:
    return floor(log(ratio) * LOG_SCALE)


@dataclass(frozen=True)
class Classifier:
    """Predicts a string label from an array of distinct string features."""

    weights: DataFrame
    priors: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, label: Column, features: Column) -> Self:
        """Train on the examples with a non-null ``label``."""
        # Add a null sentinel feature to every example; its counts are the per-label totals.
        with_sentinel = array_union(coalesce(features, array()), array(lit(None)))
        pairs = (
            examples.select(label.alias("label"), with_sentinel.alias("features"))
            .filter(isnotnull("label"))
            .select("label", explode_outer("features").alias("feature"))
        )
        count = col("count")
        is_label_count = isnull("feature")
        counts, metrics = materialize_measured(
            pairs.groupBy("feature", "label").count(),
            "features",
            examples=F.sum(when(is_label_count, count)),
        )
        label_shares = counts.filter(is_label_count).select(
            "label", (count / (metrics["examples"] or 1)).alias("share")
        )
        feature_counts = with_group_total(
            counts.filter(~is_label_count), "count", "total", "feature"
        )

        expected = col("total") * col("share")
        log_likelihood_ratio = 2 * (count * log(count / expected) - (count - expected))
        weight = _scaled_log((count + SMOOTHING) / (expected + SMOOTHING)).alias(
            "weight"
        )
        prior = _scaled_log(col("share")).alias("prior")
        significant_pairs = lookup(
            feature_counts, label_shares, "label", how="inner"
        ).filter(
            (log_likelihood_ratio >= MIN_EVIDENCE)
            & (count >= MIN_LIFT * expected)
            & (count >= MIN_SHARE * col("total"))
        )
        return cls(
            significant_pairs.select("feature", "label", weight, prior),
            label_shares.select("label", prior),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.weights.write.parquet(f"{path}/weights")
        self.priors.write.parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(
            spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights"),
            spark.read.schema(PRIORS_SCHEMA).parquet(f"{path}/priors"),
        )

    def predict(
        self, df: DataFrame, keys: Sequence[str], features: Column
    ) -> DataFrame:
        """Return the ``keys`` columns, which must uniquely identify rows, and a ``predicted`` label.

        Falls back to the most frequent label when no feature-based score beats its prior. Ties go
        to the label that sorts first.
        """

        def build_sort_key(score: Column, label_col: str) -> Column:
            return struct((-score).alias("cost"), col(label_col).alias("label"))

        majority_class = self.priors.agg(
            F.min(build_sort_key(col("prior"), "label"))
        ).scalar()
        weights = self.weights.toDF("_feature", "_label", "_weight", "_prior")
        exploded = df.select(*keys, explode_outer(features).alias("_feature"))
        scores = (
            lookup(exploded, weights, "_feature", costly=True)
            .groupBy(*keys, "_label")
            .agg((F.sum("_weight") + F.max("_prior")).alias("_score"))
        )
        best = F.min(when(isnotnull("_label"), build_sort_key(col("_score"), "_label")))
        return (
            scores.groupBy(*keys)
            .agg(best.alias("_best"))
            .select(*keys, least("_best", majority_class)["label"].alias("predicted"))
        )
