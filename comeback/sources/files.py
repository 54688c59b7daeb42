"""File system utilities that resolve each path through the session's Hadoop configuration."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from comeback.errors import StorageError

# Non-data files left by writers and file systems: commit markers, checksums and folder metadata.
MARKER_NAME = re.compile(
    r"_SUCCESS|_temporary|_(started|committed)_.*|\..*\.crc|\.DS_Store"
)

SAMPLED_FILES = 32


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ManagedFolder:
    """A new, uniquely named folder under `parent`. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes by relative path, skipping marker files but including other hidden files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)

    def walk(parent, prefix: str) -> Iterator[tuple[str, int]]:
        for status in fs.listStatus(parent):
            name = status.getPath().getName()
            if MARKER_NAME.fullmatch(name):
                continue
            if status.isDirectory():
                yield from walk(status.getPath(), f"{prefix}{name}/")
            else:
                yield prefix + name, status.getLen()

    return dict(walk(hadoop_path, "")) if fs.isDirectory(hadoop_path) else {}


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in `path`, counted from the file system root."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def escape_glob(name: str) -> str:
    """Escape glob characters in a file name, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def marked_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that creates a `_SUCCESS` marker, even if the cluster has disabled them."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


def next_numbered_folder(spark: SparkSession, parent: str) -> str:
    """Return the next sequentially numbered path under `parent`, so that existing output is never overwritten."""
    existing_numbers = [
        int(name) for name in list_names(spark, parent) if name.isdecimal()
    ]
    return f"{parent}/{max(existing_numbers, default=0) + 1:04d}"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's input files from a sample of them."""
    urls = sorted(rows.inputFiles())
    sample = urls[:: len(urls) // SAMPLED_FILES + 1]
    return (
        len(urls)
        * sum(size_in_bytes(rows.sparkSession, unquote(url)) for url in sample)
        // max(len(sample), 1)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under `path` is added, removed or rewritten. Reads only file metadata."""
    with storage_errors(f"list {path}"):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        digest = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


@contextmanager
def storage_errors(action: str) -> Iterator[None]:
    """Re-raise Spark and Py4J errors as a `StorageError` that names the failed action and its cause."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise StorageError(
            f"Could not {action}: {reason.strip().splitlines()[0]}"
        ) from error
