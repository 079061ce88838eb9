"""Walk-forward backtesting of the logistic model with periodic retraining."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from hangarworks.functions.dates import time_literal
from hangarworks.model.encoding import learn_encoding
from hangarworks.model.evaluation import average_precision
from hangarworks.model.features import LABEL
from hangarworks.model.logistic import fit_logistic
from hangarworks.model.split import TimeSplit
from hangarworks.operators.frames import with_sql_columns
from hangarworks.session import run_concurrently


def rolling_backtest(
    split: TimeSplit, n_folds: int = 4, fold_months: int = 3
) -> DataFrame:
    """Retrain every `fold_months` from the split's cutoff and evaluate on the following period.

    Each fold refits its categorical levels, scaling and class weights. A fold is omitted from the
    result if its training set lacks either class or its test set is empty.
    """
    folds = (
        partial(_score_fold, split, number, fold_months) for number in range(n_folds)
    )
    scored = reduce(
        DataFrame.unionByName, run_concurrently(split.labelled.sparkSession, *folds)
    )
    metrics = average_precision(scored, ["fold", "cutoff", "n_train"])
    return metrics.withColumnRenamed("n_rows", "n_test")


def _score_fold(split: TimeSplit, number: int, fold_months: int) -> DataFrame:
    fold = split.fold(split.training_months + number * fold_months, fold_months)
    encoding = learn_encoding(fold.train)
    if encoding.has_both_labels:
        scored = fit_logistic(fold.train, encoding).score(fold.test)
    else:
        scored = with_sql_columns(fold.test.limit(0), risk_score="0D")
    return scored.selectExpr(
        f"{number} AS fold",
        f"{time_literal(fold.cutoff)} AS cutoff",
        f"{encoding.n_rows}L AS n_train",
        "risk_score",
        LABEL,
    )
