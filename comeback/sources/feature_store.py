"""Persistent cache of feature tables, keyed by input fingerprint, settings and library version."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from comeback import __version__
from comeback.operators.features import build_feature_table
from comeback.rules import START_DATE
from comeback.session import resolve_work_dir
from comeback.sources.inputs import read_with_fingerprint
from comeback.sources.stored_table import StoredTable


@dataclass(frozen=True)
class FeatureStore:
    """Caches the feature tables for one order `log` in `folder`. `log_id` must change whenever the log does."""

    folder: str
    log: DataFrame
    log_id: str

    @classmethod
    def for_order_log(cls, spark: SparkSession, data_dir: str, work_dir: str) -> Self:
        return cls(
            f"{work_dir}/features", *read_with_fingerprint(spark, data_dir, "order_log")
        )

    def holds(
        self, count_failed_orders: bool = False, start_date: date = START_DATE
    ) -> bool:
        return self._table(count_failed_orders, start_date).exists()

    def features(
        self, count_failed_orders: bool = False, start_date: date = START_DATE
    ) -> DataFrame:
        """Return the stored feature table, building it first if no complete version exists."""
        table = self._table(count_failed_orders, start_date)
        if not table.exists():
            table.replace(
                build_feature_table(self.log, count_failed_orders, start_date)
            )
        return table.read()

    def _table(self, count_failed_orders: bool, start_date: date) -> StoredTable:
        mode = "with_failed" if count_failed_orders else "without_failed"
        return StoredTable(
            self.log.sparkSession,
            f"{self.folder}/{mode}/{start_date}-{self.log_id}-v{__version__}",
        )


def get_training_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the default stored feature table for training, built from the log's successful orders."""
    return FeatureStore.for_order_log(
        spark, data_dir, resolve_work_dir(spark, work_dir)
    ).features()
