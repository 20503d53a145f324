"""Column expressions for document tables."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    xxhash64,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8, which Spark allows, with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> dict[str, Column]:
    """Return a document's composite key. The text hash disambiguates duplicate or null ids."""
    return {"doc_id": col("doc_id").cast("long"), "text_key": xxhash64(text_or_empty())}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and a non-null ``text``."""
    key_cols = (column.alias(name) for name, column in document_key().items())
    return docs.select(*key_cols, text_or_empty().alias("text"))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns.

    The struct is evaluated once per row. Exploding a single-element array prevents the optimiser
    from inlining the whole expression into every downstream filter on one of its fields.
    """
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, explode_outer(array(struct_col)))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
