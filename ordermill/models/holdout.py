"""Hold out the latest orders as a test set and report model evaluation metrics."""

import logging
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.reports.churn import ACTIVE_DAYS, checkpoint_with_max_date

logger = logging.getLogger(__name__)

# Length of the holdout window. One purchase within it makes a customer active at the end of the window.
QUARTER_DAYS = ACTIVE_DAYS + 1


class Tested(NamedTuple):
    """A model's output DataFrame, with evaluation metrics for the model and its baselines."""

    rows: DataFrame
    measures: dict[str, Any]

    def logged(self, model_name: str) -> DataFrame:
        """Log the metrics and return the output DataFrame."""
        logger.info("%s: %s", model_name, self.measures)
        return self.rows


def with_days_before_cutoff(df: DataFrame, date_col: str) -> DataFrame:
    """Checkpoint ``df`` and add ``age``, the days before the cutoff (one quarter before the latest ``date_col``).

    Rows with a negative age form the test set and must not be used for training.
    """
    checkpointed_df, max_date = checkpoint_with_max_date(df, date_col)
    return checkpointed_df.withColumn(
        "age", F.datediff(max_date, date_col) - QUARTER_DAYS
    )


def mean_absolute_error(predicted: Column | str, actual: str) -> Column:
    """Return an aggregate expression for the mean absolute error, ignoring rows where ``actual`` is null."""
    return F.avg(
        F.abs(
            (F.col(predicted) if isinstance(predicted, str) else predicted)
            - F.col(actual)
        )
    )
