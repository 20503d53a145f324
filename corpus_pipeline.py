"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Every stage treats null text as empty, never truncates
long text, returns no rows for empty input, and accepts extra columns with any name and value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedmill.llm import queries
from feedmill.llm.exact_dedup import drop_exact_duplicates
from feedmill.llm.quality_classifier import drop_low_quality
from feedmill.llm.simhash import drop_near_duplicates
from feedmill.llm.substring_dedup import remove_repeated_passages
from feedmill.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents.

    Scores depend only on the text, so duplicates score the same. A score at the threshold passes.
    """
    model = queries.fit_default_quality_model(spark, sf_dir)
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null ids sort last. Rows with the same id and text are kept or dropped together.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars``.

    All rows are kept, even if emptied. Rows with equal or null ids don't deduplicate each other.
    """
    deduped_df = remove_repeated_passages(docs, queries.PASSAGE_WORDS, removed=None)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document piece to a training sequence, including duplicates and null ids."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("substring_dedup", remove_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
