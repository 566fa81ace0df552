"""Business constants and the forecast timeline."""

from dataclasses import dataclass

# Month 0 is January of this year.
BASE_YEAR = 2013

# Monthly units are clipped to this range so that returns and bulk orders do not distort training.
MIN_LABEL = 0.0
MAX_LABEL = 20.0

# Fallback forecast for a shop-item pair with no observations.
DEFAULT_FORECAST = 0.5

# Default category for items that are missing from the catalogue or have no category.
UNKNOWN_CATEGORY = 0

# Number of months on each side of the neighbour forecast's window.
NEIGHBOUR_REACH = 2

# Month assigned to scoring samples. Their prices are imputed from the adjacent months.
SAMPLE_SCORING_MONTH = 32

# Default shop and item for extracts and lookups.
DEFAULT_SHOP = 20
DEFAULT_ITEM = 17


@dataclass(frozen=True)
class Timeline:
    """The lag warm-up, training and validation periods, and the target month of a forecast."""

    target_month: int = 34
    first_training_month: int = 12
    lags: tuple[int, ...] = (1, 2, 3, 4, 12)
    n_validation_months: int = 7
    n_backtest_months: int = 3

    def __post_init__(self) -> None:
        if self.first_training_month >= self.target_month:
            raise ValueError("training must start before the target month")
        if not self.lags or min(self.lags) < 1:
            raise ValueError("lags must look at least one month back")

    @property
    def last_month(self) -> int:
        """The last month of history."""
        return self.target_month - 1

    @property
    def feature_months(self) -> list[int]:
        """The months in the feature table: all training months, followed by the target month."""
        return list(range(self.first_training_month, self.target_month + 1))

    @property
    def validation_months(self) -> list[int]:
        """The labelled months used for out-of-time validation."""
        return list(
            range(self.target_month - self.n_validation_months, self.target_month)
        )

    @property
    def walk_forward_months(self) -> list[int]:
        """The validation months, followed by the target month."""
        return [*self.validation_months, self.target_month]

    @property
    def backtest_months(self) -> list[int]:
        """The months that the neighbour backtest holds out in turn."""
        return list(
            range(self.target_month - self.n_backtest_months, self.target_month)
        )

    def horizon(self, n_months: int) -> list[int]:
        """Return `n_months` consecutive months, starting at the target month."""
        return list(range(self.target_month, self.target_month + n_months))


TIMELINE = Timeline()
