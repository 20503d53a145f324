"""Topic modelling for short texts using a mixture of unigrams, fitted by tempered EM.

Unlike latent Dirichlet allocation, this model assumes one topic per document (Nigam et al., 2000),
which suits texts of around ten words. The model is a table with one row per word. Documents are
packed once into size-limited blocks. Each iteration joins the model to each block's distinct words,
computes expected counts per block and sums them by word, so it scales to any vocabulary size.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from feedmill.functions.randomness import uniform
from feedmill.operators.joins import SkewAwareLookup, lookup
from feedmill.operators.ranking import top_n
from feedmill.shipping import register_pickle_by_value
from feedmill.storage import cached, materialize, materialize_measured

register_pickle_by_value(__name__)

# Minimum document frequency. Rarer words carry no useful signal.
MIN_DOCUMENTS = 3

# Words above this document fraction, plus a margin for sampling noise, are common to all topics.
MAX_DOCUMENT_SHARE = 0.05
CHANCE_DOCUMENTS = 50

# Cap on a document's effective word count, so that no single document dominates a topic.
EVIDENCE_WORDS = 4
SMOOTHING = 0.1
PASSES = 10
LEADING_WORDS = 5

# These limit per-task memory and don't affect the model.
POSTINGS_PER_BLOCK = 4_000_000
DOCUMENTS_AT_ONCE = 8192


def filter_by_document_frequency(postings: DataFrame, documents: int) -> DataFrame:
    """Drop ``(document, word)`` rows whose word is too rare or too common."""
    max_doc_freq = MAX_DOCUMENT_SHARE * documents + CHANCE_DOCUMENTS
    vocabulary = (
        postings.groupBy("word")
        .count()
        .filter(col("count").between(MIN_DOCUMENTS, max_doc_freq))
    )
    return lookup(
        postings, materialize(vocabulary.select("word"), "words"), "word", how="semi"
    )


def _topic_expressions(topics: Iterable[str], template: str) -> list[str]:
    """Build one SQL expression per topic, substituting the topic's column name for ``{0}``."""
    return [f"{template.format(topic)} AS {topic}" for topic in topics]


def _compute_topic_probabilities(
    scored_postings: DataFrame, topics: list[str]
) -> DataFrame:
    """Compute each document's topic probabilities from the log probabilities of its words."""
    # Keep each projection small, or the generated code gets too large for the JVM to compile.
    weight = f"{EVIDENCE_WORDS} / greatest(count(*), {EVIDENCE_WORDS}) AS weight"
    return (
        scored_postings.groupBy("document")
        .agg(*map(expr, [weight, *_topic_expressions(topics, "sum({0})")]))
        .selectExpr("*", f"array_max(array({', '.join(topics)})) AS best")
        .selectExpr(
            "document", *_topic_expressions(topics, "exp(({0} - best) * weight)")
        )
        .selectExpr("*", f"1 / ({' + '.join(topics)}) AS scale")
        .selectExpr("document", *_topic_expressions(topics, "{0} * scale"))
    )


def _pack_block(documents: pa.Table) -> pa.Table:
    """Dictionary-encode a block as one row of distinct ``words`` and indices (``places``)."""
    word_lists = documents["words"].combine_chunks()
    words = word_lists.flatten().dictionary_encode()
    return pa.table(
        {
            "block": documents["block"][:1],
            "words": pa.ListArray.from_arrays(
                [0, len(words.dictionary)], words.dictionary
            ),
            "places": [words.indices.to_numpy().tobytes()],
            "sizes": [word_lists.value_lengths().to_numpy().tobytes()],
        }
    )


def _partition_into_blocks(postings: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition postings by document into packed blocks, one block per partition."""
    block = pmod(F.hash("document"), lit(num_blocks)).alias("block")
    word_type = postings.schema["word"].dataType.simpleString()
    documents = postings.select("document", "word").dropna().groupBy("document")
    return (
        documents.agg(collect_list("word").alias("words"))
        .select(block, "words")
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            _pack_block,
            f"block int, words array<{word_type}>, places binary, sizes binary",
        )
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions("block")
    )


def _compute_expected_counts(block: pa.Table, log_chances: pa.Table) -> pa.Table:
    """For each word in a block, sum the topic probabilities of the documents containing it.

    The probabilities match those from `_compute_topic_probabilities`.
    """
    words = block["words"][0].values
    aligned_model = log_chances.take(
        pc.index_in(words, log_chances["word"].combine_chunks())
    )
    topics = aligned_model.drop_columns(["block", "word"])
    log_probs = [topic.to_numpy() for topic in topics.columns]
    remaining_ids, doc_lengths = (
        np.frombuffer(block[name][0].as_buffer(), np.int32)
        for name in ("places", "sizes")
    )
    counts = np.zeros((len(log_probs), len(words)))
    for start in range(0, len(doc_lengths), DOCUMENTS_AT_ONCE):
        lengths = doc_lengths[start : start + DOCUMENTS_AT_ONCE]
        offsets, doc_indices = np.cumsum(lengths) - lengths, np.repeat(
            np.arange(len(lengths)), lengths
        )
        word_ids, remaining_ids = (
            remaining_ids[: len(doc_indices)].astype(np.intp),
            remaining_ids[len(doc_indices) :],
        )
        log_likelihoods = np.stack(
            [np.add.reduceat(log_prob[word_ids], offsets) for log_prob in log_probs]
        )
        weights = EVIDENCE_WORDS / np.maximum(lengths, EVIDENCE_WORDS)
        likelihoods = np.exp((log_likelihoods - log_likelihoods.max(axis=0)) * weights)
        for topic_counts, posterior in zip(
            counts, likelihoods / likelihoods.sum(axis=0), strict=True
        ):
            np.add.at(topic_counts, word_ids, posterior[doc_indices])
    return pa.table([words, *counts], ["word", *topics.column_names])


def _compute_log_probabilities(counts: DataFrame, topics: list[str]) -> DataFrame:
    smoothed = counts.selectExpr(
        "word", *_topic_expressions(topics, f"{{0}} + {SMOOTHING}D")
    )
    materialized, totals = materialize_measured(
        smoothed, "topics", **{t: F.sum(t) for t in topics}
    )
    return materialized.selectExpr(
        "word", *(f"ln({t} / {totals[t] or 1}D) AS {t}" for t in topics)
    )


@dataclass(frozen=True)
class TopicModel:
    """Topic model storing the log probability of each ``word`` in ``topic_0``, ``topic_1``, etc."""

    log_chances: DataFrame

    @property
    def _topics(self) -> list[str]:
        return self.log_chances.columns[1:]

    @classmethod
    def train(cls, postings: DataFrame, topics: int, seed: int) -> Self:
        """Fit the model on distinct ``(document, word)`` rows."""
        if topics < 1:
            raise ValueError(f"at least one topic is needed, not {topics}")
        topic_cols = [f"topic_{topic}" for topic in range(topics)]
        word_counts, metrics = materialize_measured(
            postings.groupBy("word").count(), "uses", postings=F.sum("count")
        )
        noise = {
            name: (0.25 + 1.5 * uniform(seed, name, "word")) / topics
            for name in topic_cols
        }
        initial_counts = (
            (col("count") * weight).alias(name) for name, weight in noise.items()
        )
        model = _compute_log_probabilities(
            word_counts.select("word", *initial_counts), topic_cols
        )

        parallelism = postings.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            math.ceil((metrics["postings"] or 0) / POSTINGS_PER_BLOCK), parallelism
        )
        with cached(_partition_into_blocks(postings, num_blocks)) as packed:
            block_words = materialize(
                packed.select("block", explode("words").alias("word")), "needs"
            )
            with SkewAwareLookup(block_words, ["word"]).pinned() as by_word:
                for _ in range(PASSES):
                    block_log_probs = by_word.join(model, "inner").repartitionById(
                        num_blocks, "block"
                    )
                    cogrouped = packed.groupBy("block").cogroup(
                        block_log_probs.groupBy("block")
                    )
                    partial_counts = cogrouped.applyInArrow(
                        _compute_expected_counts, model.schema
                    )
                    counts = (
                        partial_counts.groupBy("word")
                        .sum(*topic_cols)
                        .toDF("word", *topic_cols)
                    )
                    model = _compute_log_probabilities(counts, topic_cols)
        return cls(model)

    def save(self, path: str) -> None:
        """Write the model to a new directory as Parquet."""
        self.log_chances.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a saved model."""
        return cls(spark.read.parquet(path))

    def chances(self) -> DataFrame:
        """Return one row per ``word`` and ``topic``, with P(word | topic) as ``chance``."""
        probs = array(*map(exp, self._topics))
        return self.log_chances.select(
            "word", posexplode(probs).alias("topic", "chance")
        )

    def mixes(self, postings: DataFrame) -> DataFrame:
        """Return the topic distribution (``mix``) of each document with an in-vocabulary word."""
        scored_postings = lookup(
            postings.select("document", "word"), self.log_chances, "word", how="inner"
        )
        return _compute_topic_probabilities(scored_postings, self._topics).select(
            "document", array(self._topics).alias("mix")
        )

    def describe(self, documents: DataFrame, postings: DataFrame) -> DataFrame:
        """Add each document's dominant ``topic``, its ``topic_words`` and the full topic ``mix``.

        Documents with no in-vocabulary words get a uniform distribution and a null topic.
        """
        top_words = top_n(
            self.chances(), LEADING_WORDS, [desc("chance"), "word"], ["topic"]
        )
        sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
        topic_words = top_words.groupBy("topic").agg(sorted_words.alias("topic_words"))
        dominant_topic = array_position("mix", array_max("mix")).cast("int") - 1
        distribution = coalesce(
            "mix", array_repeat(lit(1 / len(self._topics)), len(self._topics))
        )
        return (
            documents.join(self.mixes(postings), "document", "left")
            .withColumn("topic", dominant_topic)
            .join(broadcast(topic_words), "topic", "left")
            .select(
                *documents.columns, "topic", "topic_words", distribution.alias("mix")
            )
        )
