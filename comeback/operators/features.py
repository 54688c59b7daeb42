"""The feature table: one row per clean order, with its features and both targets."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.cyclic import CYCLIC_COLUMNS, cyclic_features
from comeback.operators.cleaning import filter_from_start_date
from comeback.operators.encoding import Vocabulary
from comeback.operators.targets import compute_clean_targets, is_last_order
from comeback.rules import MISSING_GAP_HOURS, START_DATE
from comeback.schemas import AMOUNT_COLUMNS

ID_COLUMNS = ("order_id", "customer_id", "order_time")
OUTCOME_COLUMNS = ("time_to_next_order", "is_returning_customer")
NUMERIC_FEATURES = (
    "customer_order_rank",
    *AMOUNT_COLUMNS,
    "time_since_last_order",
    "year",
    *CYCLIC_COLUMNS,
)


@dataclass(frozen=True)
class FeatureLayout:
    """The names and order of the features in a table or model."""

    vocabulary: Vocabulary
    count_failed_orders: bool

    @classmethod
    def of(cls, features: DataFrame) -> Self:
        """Infer the layout from a feature table's column names."""
        return cls(
            Vocabulary.from_indicator_names(features.columns),
            "is_failed" in features.columns,
        )

    @property
    def numeric_names(self) -> list[str]:
        return (
            ["is_failed", *NUMERIC_FEATURES]
            if self.count_failed_orders
            else list(NUMERIC_FEATURES)
        )

    @property
    def names(self) -> list[str]:
        return [*self.numeric_names, *self.vocabulary.levels]

    def describe(self, sequenced: DataFrame) -> DataFrame:
        """Build feature rows from sequenced orders. Restaurant and city IDs are excluded due to high cardinality."""
        order_date = F.col("order_date")
        enriched = sequenced.withColumns(
            {
                "year": F.year(order_date),
                **cyclic_features(order_date, F.col("order_hour")),
            }
        )
        return self.vocabulary.encode(enriched).select(
            *ID_COLUMNS, *self.names, *OUTCOME_COLUMNS
        )

    def filled(self, missing_gap_hours: float = MISSING_GAP_HOURS) -> list[Column]:
        """Return the features as doubles, filling a null order gap with `missing_gap_hours` and other nulls with 0."""
        fill_values = dict.fromkeys(self.names, 0) | {
            "time_since_last_order": missing_gap_hours
        }
        return [
            F.coalesce(name, F.lit(float(fill_value)))
            for name, fill_value in fill_values.items()
        ]

    def as_array(self, missing_gap_hours: float = MISSING_GAP_HOURS) -> Column:
        """Assemble the imputed features from `filled` into an array column."""
        return F.array(*self.filled(missing_gap_hours))

    def compact_columns(self) -> list[Column | str]:
        """Return the features with the indicators concatenated into one string, so the schema is data-independent."""
        return [
            *self.numeric_names,
            self.vocabulary.indicator_text().alias("indicators"),
        ]


def build_feature_table(
    order_log: DataFrame,
    count_failed_orders: bool = False,
    start_date: date = START_DATE,
) -> DataFrame:
    """Build the feature table from the raw order log.

    The vocabulary is also fitted on failed orders, so both modes have the same indicator columns.
    """
    layout = FeatureLayout(
        Vocabulary.learn(filter_from_start_date(order_log, start_date)),
        count_failed_orders,
    )
    return layout.describe(
        compute_clean_targets(order_log, count_failed_orders, start_date)
    )


def get_last_order_features(features: DataFrame) -> DataFrame:
    """Return the features of each customer's last order for scoring, without the training targets."""
    return features.filter(is_last_order()).drop(*OUTCOME_COLUMNS)


def build_scoring_table(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the last order of each labelled customer, with `is_returning_customer` taken from the labels."""
    return labels.select("customer_id", "is_returning_customer").join(
        get_last_order_features(features), "customer_id"
    )
