"""Result comparison helpers and brute-force reference implementations."""

import math
from pathlib import Path

import duckdb
import numpy as np

from hangarworks.plans.statements import SqlStatements

STATEMENTS = SqlStatements()


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against a directory of raw Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def get_expected_result(data_dir, statement_name):
    """Run the library's named SQL statement in DuckDB and return the result."""
    return run_sql(data_dir, STATEMENTS.text(statement_name))


def assert_matches_arrow_table(df, table):
    """Assert that a DataFrame has the same columns and rows as an Arrow table, ignoring row order."""
    assert df.columns == table.column_names
    assert_same_rows(df.collect(), [tuple(row.values()) for row in table.to_pylist()])


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(map(_values_match, left, right)) and len(left) == len(right), (
            left,
            right,
        )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_executed_plan(df):
    """Run the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Run the query and count the rows written by shuffles whose schema includes the column."""

    def count_in_subtree(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        child_total = sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )
        if (
            node_type == "ShuffleExchangeExec"
            and column in node.schema().catalogString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df = df.select("*")
    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def brute_force_average_precision(scores, labels):
    """Compute average precision, using each positive row's score as an inclusive threshold."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
