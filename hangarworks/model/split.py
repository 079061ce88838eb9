"""Time-based train/test splits. A random split would leak future data into training."""

import calendar
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from hangarworks.domain import IS_FINISHED, IS_OPEN
from hangarworks.functions.dates import time_literal
from hangarworks.model.features import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES
from hangarworks.operators.frames import summarize
from hangarworks.operators.lineage import materialize_with_metrics

TRAINING_MONTHS = 24

_REQUIRED_COLUMNS = {
    "event_id",
    "opened_at",
    LABEL,
    *CATEGORICAL_FEATURES,
    *NUMERIC_FEATURES,
}


@dataclass(frozen=True)
class TimeSplit:
    """A split of labelled events in which those opened before `cutoff` form the training set.

    `start` is the earliest opening time. `start` and `cutoff` are None if no events are labelled.
    """

    labelled: DataFrame
    start: datetime | None
    training_months: int = TRAINING_MONTHS

    @property
    def cutoff(self) -> datetime | None:
        """The start of the test period (inclusive)."""
        return self._boundary(self.training_months)

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.labelled.filter(self._is_train)

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.labelled.filter(f"NOT {self._is_train}")

    def fold(self, training_months: int, test_months: int) -> "TimeSplit":
        """Return a new split of the same events, excluding those after its test period."""
        end = time_literal(self._boundary(training_months + test_months))
        return TimeSplit(
            self.labelled.filter(f"opened_at < {end}"), self.start, training_months
        )

    def summary(self) -> DataFrame:
        """Return each non-empty set's size, base rate and time range, plus training class weights."""
        stats_df = summarize(
            self.labelled,
            [f"IF({self._is_train}, 'train', 'test') AS split"],
            n_rows="count(1)",
            n_positive=f"count_if({LABEL} = 1)",
            first_opened_at="min(opened_at)",
            last_opened_at="max(opened_at)",
        )
        weight_expr = "IF(split = 'train', try_divide(n_rows, 2 * ({})), NULL)".format
        return stats_df.selectExpr(
            "split",
            f"{time_literal(self.cutoff)} AS cutoff",
            "n_rows",
            "n_positive",
            "n_positive / n_rows AS base_rate",
            "first_opened_at",
            "last_opened_at",
            f"{weight_expr('n_positive')} AS weight_positive",
            f"{weight_expr('n_rows - n_positive')} AS weight_negative",
        )

    def sides(self) -> dict[str, Row]:
        """Collect the `summary` rows, keyed by split name (`train` or `test`)."""
        return {row["split"]: row for row in self.summary().collect()}

    @property
    def _is_train(self) -> str:
        return f"opened_at < {time_literal(self.cutoff)}"

    def _boundary(self, months: int) -> datetime | None:
        """Add calendar months to `start`, clamping to the last day of the resulting month."""
        if self.start is None:
            return None
        year, month = divmod(self.start.year * 12 + self.start.month - 1 + months, 12)
        if year > datetime.max.year:
            return datetime.max
        last_day = calendar.monthrange(year, month + 1)[1]
        return self.start.replace(year, month + 1, min(self.start.day, last_day))


def split_by_time(features: DataFrame) -> TimeSplit:
    """Split finished events, using the first two years for training and the rest for testing."""
    labelled_df = features.filter(IS_FINISHED).drop(
        *set(features.columns) - _REQUIRED_COLUMNS
    )
    labelled_df, metrics = materialize_with_metrics(
        labelled_df, start="string(min(opened_at))"
    )
    return _build_time_split(labelled_df, **metrics)


def split_with_open_events(features: DataFrame) -> tuple[TimeSplit, DataFrame]:
    """Return the `split_by_time` result and the open events with the same schema.

    `features` is evaluated only once.
    """
    events_df = features.filter(f"({IS_FINISHED}) OR {IS_OPEN}")
    events_df, metrics = materialize_with_metrics(
        events_df.drop(*set(features.columns) - _REQUIRED_COLUMNS - {"status"}),
        start=f"string(min(IF({IS_FINISHED}, opened_at, NULL)))",
    )
    labelled_df, open_df = (
        events_df.filter(condition).drop("status")
        for condition in (IS_FINISHED, IS_OPEN)
    )
    return _build_time_split(labelled_df, **metrics), open_df


def _build_time_split(labelled_df: DataFrame, start: str | None) -> TimeSplit:
    return TimeSplit(labelled_df, start and datetime.fromisoformat(start))
