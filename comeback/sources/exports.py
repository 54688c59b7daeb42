"""Read plain or gzipped CSV exports of orders and labels with strict schema validation.

Spark's CSV reader accepts padding, quotes, `NaN` and missing fields, and would load such lines as valid orders.
Files are therefore read as text, and every field is validated against its declared type before it is cast.
"""

import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from comeback import schemas
from comeback.errors import StorageError
from comeback.functions.columns import optimizer_barrier
from comeback.operators.frames import create_small_dataframe
from comeback.session import cached
from comeback.sources import files
from comeback.sources.stored_table import StoredTable

# Accepted format for each data type. Strings are accepted as is.
TYPE_PATTERNS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?",
}
# Spark's cast rejects integer overflow, but doubles overflow to infinity and need an explicit range check.
TYPE_RANGES = {"double": (-sys.float_info.max, sys.float_info.max)}
WRONG_FIELD_COUNT = "wrong_field_count"

HIDDEN_FROM_SPARK = re.compile(r"(^|/)[_.]|\._COPYING_$")


@dataclass(frozen=True)
class ExportFormat:
    """An unquoted CSV format with fields in `schema` order. Empty fields are read as null in nullable columns."""

    schema: StructType
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=dict)

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed columns, `field_count` and `fault` (the line's first validation error, or null if valid).

        Empty lines and header lines are skipped anywhere in the input.
        """
        raw_fields = {
            name: F.get("_fields", index)
            for index, name in enumerate(self.schema.names)
        }
        errors = [F.when(F.col("field_count") != len(self.schema), WRONG_FIELD_COUNT)]
        for column in self.schema:
            is_allowed_null = (
                (raw_fields[column.name] == "") if column.nullable else F.lit(False)
            )
            errors.append(
                F.when(F.col(column.name).isNull() & ~is_allowed_null, column.name)
            )
        return (
            lines_df.filter(~F.col("line_text").isin("", ",".join(self.schema.names)))
            .withColumn("_fields", F.split("line_text", ","))
            .withColumns(
                {
                    column.name: self._value(raw_fields[column.name], column)
                    for column in self.schema
                }
            )
            .withColumn("field_count", F.size("_fields"))
            .withColumn("fault", optimizer_barrier(F.coalesce(*errors)))
            .drop("_fields")
        )

    def valid_rows(self, parsed_df: DataFrame) -> DataFrame:
        return parsed_df.filter(F.col("fault").isNull()).select(
            *self.schema.names, "file_name"
        )

    def _value(self, raw_field: Column, column: StructField) -> Column:
        """Cast a raw field to its declared type, returning null if it fails validation."""
        type_name = column.dataType.simpleString()
        pattern = self.patterns.get(column.name, TYPE_PATTERNS.get(type_name))
        value = raw_field.try_cast(column.dataType)
        is_valid = raw_field.rlike(rf"\A{pattern}\z") if pattern else raw_field != ""
        if bounds := self.ranges.get(column.name, TYPE_RANGES.get(type_name)):
            is_valid &= value.between(*bounds)
        return F.when(is_valid, value)


ORDER_EXPORT = ExportFormat(
    schemas.ORDER, ranges={"order_hour": (0, 23), "is_failed": (0, 1)}
)
LABEL_EXPORT = ExportFormat(
    schemas.RETURN_LABELS, patterns={"is_returning_customer": "[01]"}
)


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("fault").isNotNull())


def read_lines(spark: SparkSession, export_dir: str, paths: Sequence[str]) -> DataFrame:
    """Read the given files as `line_text` rows, each with the `file_name` of its source export.

    Gzip is not splittable, so a very large export may be a directory of part files, whose name is the `file_name`.
    """
    lines_df = spark.read.schema("line_text string").text(
        [f"{export_dir}/{files.escape_glob(path)}" for path in paths]
    )
    path_segments = F.split(F.parse_url("_metadata.file_path", F.lit("PATH")), "/")
    # A plus sign is literal in a URL path; escape it so that url_decode does not turn it into a space.
    file_name = F.url_decode(
        F.replace(
            path_segments[1 + files.depth(spark, export_dir)], F.lit("+"), F.lit("%2B")
        )
    )
    return lines_df.select(file_name.alias("file_name"), "line_text")


def ingest(
    spark: SparkSession, export_format: ExportFormat, export_dir: str, table_dir: str
) -> StoredTable:
    """Incrementally load new files from `export_dir` into `<table_dir>/valid` and return that table.

    Invalid lines go to `<table_dir>/quarantine` with their file name and validation error. `<table_dir>/manifest` lists
    each load's files, including part files. It is written first, so an interrupted load resumes with the same files.
    """
    valid_table, quarantine_table, manifest_table = (
        StoredTable(spark, f"{table_dir}/{name}")
        for name in ("valid", "quarantine", "manifest")
    )

    def load_files(load_id: int, files_df: DataFrame) -> None:
        paths = [row.path for row in files_df.collect()]
        tag = f"load_{load_id}"
        if not paths:
            return
        # One task decompresses each file, regardless of size; rebalance to parallelize the far costlier validation.
        validated_df = export_format.parse(
            read_lines(spark, export_dir, paths).hint("rebalance")
        )
        with cached(
            validated_df.withColumn(
                "line_text", F.when(F.col("fault").isNotNull(), F.col("line_text"))
            )
        ) as parsed_df:
            with files.storage_errors(f"read the exports in {export_dir}"):
                parsed_df.count()
            manifest_table.append(
                files_df.withColumn("load", F.lit(load_id)).coalesce(1), tag
            )
            quarantine_table.append(
                filter_invalid_lines(parsed_df).select(
                    "file_name", "line_text", "fault"
                ),
                tag,
            )
            valid_table.append(export_format.valid_rows(parsed_df), tag)

    new_files_df = _list_export_files(spark, export_dir)
    last_load_id = 0
    if manifest_table.exists():
        manifest_df = manifest_table.read()
        last_load_id = manifest_df.agg(F.max("load")).first()[0]
        if not valid_table.has(f"load_{last_load_id}"):
            load_files(last_load_id, manifest_df.filter(F.col("load") == last_load_id))
        new_files_df = _find_new_files(new_files_df, manifest_df)
    load_files(last_load_id + 1, new_files_df)
    return valid_table


def _list_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    file_sizes = files.list_files(spark, export_dir)
    if not file_sizes:
        raise StorageError(f"There are no exports in {export_dir}")
    for path in file_sizes:
        if HIDDEN_FROM_SPARK.search(path):
            raise StorageError(
                f"Spark would skip {export_dir}/{path} for its name; rename it or move it away"
            )
    return create_small_dataframe(spark, file_sizes.items(), "path string, size long")


def _find_new_files(files_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    joined_df = files_df.join(
        manifest_df.select("path", F.col("size").alias("loaded_size")), "path", "left"
    )
    if changed_file := joined_df.filter(F.col("size") != F.col("loaded_size")).first():
        raise StorageError(
            f"The export {changed_file.path} has changed since it was loaded; send changes as a new file"
        )
    return joined_df.filter(F.col("loaded_size").isNull()).drop("loaded_size")
