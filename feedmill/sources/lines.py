"""Read and write folders of UTF-8 text files with one sentence per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from feedmill.functions.text import strip_padding
from feedmill.operators.partitioning import row_index_in_partition

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def write_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write the non-null values of ``column`` to a new folder, each followed by a line feed."""
    line = col(column)
    # Readers skip one BOM at the start of a file, so double a leading BOM that is part of the data.
    needs_extra_bom = (col("_place") == 0) & line.startswith(BYTE_ORDER_MARK)
    (
        df.filter(line.isNotNull())
        .withColumn("_place", row_index_in_partition())
        .select(
            when(needs_extra_bom, concat(lit(BYTE_ORDER_MARK), line)).otherwise(line)
        )
        .write.text(folder)
    )


def read_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files, returning each raw ``line`` and its trimmed ``sentence``."""
    return spark.read.text(folder).select(
        col("value").alias("line"), strip_padding("value").alias("sentence")
    )
