"""Readers for the input tables. Each is a Parquet file or folder named `<table>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback import schemas
from comeback.errors import StorageError
from comeback.session import resolve_work_dir
from comeback.sources import files

TABLES = {
    "order_log": schemas.ORDER_LOG,
    "order_feed": schemas.ORDER_FEED,
    "return_labels": schemas.RETURN_LABELS,
    "order_files": schemas.EXPORT_LINES,
    "label_files": schemas.EXPORT_LINES,
    "run_predictions": schemas.RUN_PREDICTIONS,
    "model_runs": schemas.MODEL_RUNS,
    "run_requests": schemas.RUN_REQUESTS,
}

BATCH_BYTES_SETTING = "spark.comeback.maxBatchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    with files.storage_errors(f"read the table {table}"):
        return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def read_with_fingerprint(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, str]:
    """Return the table and a fingerprint of its files.

    The fingerprint is computed before the read, so a file arriving in between cannot make stale data look current.
    """
    fingerprint = files.fingerprint(spark, table_path(data_dir, table))
    return read_table(spark, data_dir, table), fingerprint


def folder_for_input(
    spark: SparkSession, data_dir: str, table: str, work_dir: str | None, name: str
) -> str:
    """Return the folder for stored tables derived from `table`, keyed by its content hash if `work_dir` is set.

    The hash is recomputed only when the files change. Moving or compacting them does not invalidate stored results.
    """
    base_dir = resolve_work_dir(spark, work_dir)
    if not work_dir:
        return f"{base_dir}/{name}"
    df, fingerprint = read_with_fingerprint(spark, data_dir, table)
    cache_dir = f"{base_dir}/inputs/{table}-{fingerprint}"
    if not files.list_names(spark, cache_dir):
        row_hash = F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(28, 0)")
        files.make_folder(
            spark,
            f"{cache_dir}/{int(df.agg(F.sum(row_hash)).first()[0] or 0) % 2**64:016x}",
        )
    return f"{base_dir}/{name}-{files.list_names(spark, cache_dir)[0]}"


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table as a file stream with a bounded micro-batch size."""
    if not files.exists(spark, table_path(data_dir, table)):
        raise StorageError(
            f"Could not read the table {table}: {table_path(data_dir, table)} does not exist"
        )
    reader = (
        spark.readStream.schema(TABLES[table]).option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
        # By default, Spark skips a new file whose timestamp is over a week older than the newest it has seen.
        .option("maxFileAge", "36500d")
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
