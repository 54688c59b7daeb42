"""Readers for the corpus tables. Each is a Parquet file or directory named `<table>.parquet` in the data directory.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality, toxic; covers a subset of the documents
benchmark      item_id, text
pages          page_id, url, html
conversations  conv_id, turn, role, text
"""

from pyspark.sql import DataFrame, SparkSession

from comeback.sources import files
from comeback.sources.inputs import table_path

SMALL_TABLE_BYTES = 32 * 2**20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    with files.storage_errors(f"read the table {table}"):
        return spark.read.parquet(table_path(data_dir, table))


def read_texts(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table for CPU-heavy processing. Repartition a single small file, which would otherwise use one core."""
    df = read(spark, data_dir, table)
    if (
        len(df.inputFiles()) == 1
        and files.size_in_bytes(spark, table_path(data_dir, table)) < SMALL_TABLE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df
