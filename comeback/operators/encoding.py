"""One-hot encoding of the payment, platform and transmission codes."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import flag, unpivot_columns
from comeback.operators.frames import create_small_dataframe
from comeback.schemas import CODE_COLUMNS

# Each indicator adds a column, so the vocabulary size is capped. Exceeding the cap raises rather than truncating.
MAX_INDICATORS_SETTING = "spark.comeback.maxIndicators"
DEFAULT_MAX_INDICATORS = 2_000


@dataclass(frozen=True)
class Vocabulary:
    """The values of each encoded column, in ascending order. Every value has an indicator; no level is dropped."""

    values: Mapping[str, Sequence[int]]

    @classmethod
    def learn(cls, orders: DataFrame, columns: Sequence[str] = CODE_COLUMNS) -> Self:
        """Collect the distinct non-null values, raising `ValueError` if they exceed the indicator limit."""
        limit = int(
            orders.sparkSession.conf.get(
                MAX_INDICATORS_SETTING, str(DEFAULT_MAX_INDICATORS)
            )
        )
        # There are few code combinations, so deduplicate before unpivoting to hash each order once, not per column.
        combinations = orders.select(*columns).distinct()
        levels = (
            _codes(combinations, columns)
            .select("column_name", "category_value")
            .distinct()
            .take(limit + 1)
        )
        if len(levels) > limit:
            raise ValueError(
                f"{', '.join(columns)} hold over {limit} values, too many for {MAX_INDICATORS_SETTING}"
            )
        return cls(
            {
                column: sorted(value for name, value in levels if name == column)
                for column in columns
            }
        )

    @classmethod
    def from_indicator_names(
        cls, names: Iterable[str], columns: Sequence[str] = CODE_COLUMNS
    ) -> Self:
        """Recover the vocabulary from the column names of an encoded table."""
        levels = [name.rpartition("_") for name in names]
        return cls(
            {
                column: sorted(
                    int(value) for name, _, value in levels if name == column
                )
                for column in columns
            }
        )

    @property
    def levels(self) -> dict[str, tuple[str, int]]:
        """A mapping from each indicator name to its source column and value."""
        return {
            f"{column}_{value}": (column, value)
            for column, values in self.values.items()
            for value in values
        }

    def encode(self, orders: DataFrame) -> DataFrame:
        """Replace the code columns with 0/1 indicators. Null and unseen codes are encoded as all zeros."""
        indicators = {
            name: F.col(code).eqNullSafe(value).cast("int")
            for name, (code, value) in self.levels.items()
        }
        return orders.withColumns(indicators).drop(*self.values)

    def indicator_text(self) -> Column:
        """Concatenate an encoded row's indicators into a string of 0s and 1s."""
        return F.concat_ws("", *self.levels)

    def unseen_count(self) -> Column:
        """Count the out-of-vocabulary codes in each row."""
        codes = [
            (F.col(column), list(known_values))
            for column, known_values in self.values.items()
        ]
        return sum(
            flag(code.isNotNull() & ~code.isin(known_values))
            for code, known_values in codes
        )


def compute_vocabulary_usage(orders: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per indicator, with its name, index, and total and successful order counts."""
    levels = create_small_dataframe(
        orders.sparkSession,
        [
            (*level, name, index)
            for index, (name, level) in enumerate(vocabulary.levels.items())
        ],
        "column_name string, category_value long, indicator_name string, indicator_no int",
    )
    usage = (
        _codes(orders, list(vocabulary.values))
        .groupBy("column_name", "category_value")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("is_failed") == 0).alias("successful_count"),
        )
    )
    return levels.join(usage, ["column_name", "category_value"])


def _codes(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    codes = unpivot_columns(
        {column: F.col(column) for column in columns}, "column_name", "category_value"
    )
    return orders.select("*", codes).filter(F.col("category_value").isNotNull())
