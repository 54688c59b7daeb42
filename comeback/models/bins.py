"""Quantile binning of numeric features, with bin edges computed from the full dataset.

By default, MLlib derives candidate split thresholds from a sample, which varies with the partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.operators.quantiles import rank_values
from comeback.session import Staging

QUANTILES = 32
# Reserve one extra bin for values above the observed maximum and one for nulls.
MAX_BINS = QUANTILES + 2


@dataclass(frozen=True)
class Bins:
    """Inclusive lower bin edges for each feature, in ascending order."""

    edges: Mapping[str, Sequence[float]]

    @classmethod
    def learn(cls, df: DataFrame, names: Sequence[str]) -> Self:
        """Compute bin edges so that each bin ends at an exact quantile."""
        cum_count = F.col("values_so_far")
        total = F.col("value_count")
        is_bin_end = F.floor(cum_count * QUANTILES / total) > F.floor(
            (cum_count - F.col("count")) * QUANTILES / total
        )
        feature_array = F.array(*[F.col(name).cast("double") for name in names])
        # Identify features by their index in `names`: grouping by an integer is faster than by a string.
        values_df = df.select(F.posexplode(feature_array).alias("feature", "value"))
        with Staging(df.sparkSession) as staging:
            counts_df = staging.stage(
                values_df.filter(F.col("value").isNotNull())
                .groupBy("feature", "value")
                .count()
            )
            ends = (
                rank_values(counts_df, ["feature"])
                .filter(is_bin_end)
                .select("feature", "value")
                .collect()
            )
        edges = {
            name: sorted(
                math.nextafter(end, math.inf) for i, end in ends if names[i] == name
            )
            for name in names
        }
        return cls(
            {name: feature_edges or [0.0] for name, feature_edges in edges.items()}
        )

    def with_vector(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add a `features` vector of bin indices, with a dedicated bin for nulls. Unbinned features pass through."""
        bin_cols = {name: f"_bin_of_{name}" for name in self.edges}
        bucketizer = Bucketizer(
            inputCols=list(bin_cols),
            outputCols=list(bin_cols.values()),
            splitsArray=[
                sorted({-math.inf, *edges, math.inf}) for edges in self.edges.values()
            ],
        )
        values = [
            (
                F.coalesce(bin_cols[name], F.lit(MAX_BINS - 1.0))
                if name in bin_cols
                else name
            )
            for name in names
        ]
        vector = array_to_vector(F.array(*values))
        return (
            bucketizer.transform(df)
            .withColumn("features", vector)
            .drop(*bin_cols.values())
        )
