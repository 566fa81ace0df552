"""Column standardisation using the mean and population standard deviation.

MLlib's scaler takes vectors and uses the sample standard deviation; this one takes scalar columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """A standard scaler with a mean and scale per column. Both are None if fit on empty input."""

    means: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: list[str], min_deviation: float = 0.0
    ) -> "Scaler":
        """Compute each column's mean and scale in one pass.

        A constant column gets scale 1 by default. A standard deviation below `min_deviation` is
        treated as rounding noise: the column gets an infinite scale, mapping all its values to 0.
        """
        stats = df.agg(
            *(
                F.struct(F.avg(c), F.stddev_pop(c), F.min(c), F.max(c)).alias(c)
                for c in columns
            )
        ).first()
        means, scales = {}, {}
        for column in columns:
            mean, stddev, min_value, max_value = stats[column]
            if mean is None:
                means[column] = scales[column] = None
                continue
            if min_value == max_value:
                # Sums of large ids lose precision, so a constant's computed stats can be inexact.
                mean, stddev = float(min_value), 0.0
            means[column] = mean
            scales[column] = float("inf") if stddev < min_deviation else stddev or 1.0
        return cls(means, scales)

    def scaled(self, column: str) -> Column:
        mean = F.lit(self.means[column])
        scale = F.lit(self.scales[column])
        return (F.col(column).cast("double") - mean) / scale

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({column: self.scaled(column) for column in self.means})
