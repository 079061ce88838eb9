"""Fit a class-balanced logistic regression with one coefficient per aircraft.

The objective is the weighted log loss plus an L2 penalty (half the sum of squared coefficients,
excluding the intercept). Spark ML would collect all tail numbers into one dictionary and one
coefficient vector, and make a hundred or more passes over the data. Newton's method needs about
five passes, each a single aggregation:

* Grouping by *cell*, a combination of class, base, priority and month, gives the gradient and
  Hessian of the *shared* terms: the intercept, numeric features and coded feature levels.
* Grouping by tail gives that tail's row of the Hessian. Each event has exactly one tail, so the
  tail block is diagonal and each tail can be eliminated independently (a Schur complement).

Only the cells and one equation per shared term are collected to the driver, and their number is
bounded by the coded features' cardinality. Per-tail coefficients stay in a DataFrame throughout.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.functions.numbers import double_array, double_literal
from hangarworks.functions.text import string_literals
from hangarworks.model.encoding import Encoding, repartition_by_tail
from hangarworks.model.features import (
    CODED_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TAIL,
    level_term,
)
from hangarworks.model.linear import LinearModel, Term
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.session import run_concurrently

# Take one final step once the predicted decrease is at most this fraction of the objective.
# Convergence is quadratic, so the remaining error is on the order of the tolerance squared.
_TOLERANCE = 1e-6
_MAX_ITERATIONS = 60

# The intercept and numeric features come first in the coefficient vector, then the coded levels.
_DENSE_INPUTS = ("1D", *NUMERIC_FEATURES)


@dataclass(frozen=True)
class _Coefficients:
    """Shared and per-tail coefficients. `tails` is None while all per-tail coefficients are 0."""

    shared: np.ndarray
    tails: DataFrame | None = None


@dataclass(frozen=True)
class _ObjectiveTerm:
    """One term of the objective and its contribution to the shared gradient and Hessian."""

    objective: float
    gradient: np.ndarray
    hessian: np.ndarray
    gain_in_tails: float = 0.0


@dataclass(frozen=True)
class _NewtonStep:
    """The objective value and Newton direction at the current coefficients."""

    objective: float
    promised_gain: float
    shared: np.ndarray
    shared_change: np.ndarray
    tails: DataFrame

    def taken(self, length: float) -> _Coefficients:
        """Return the coefficients after a step scaled by `length`, back-substituting for tails."""
        cross_term = " + ".join(
            f"curvature[{n}] * change[{n}]" for n in range(len(self.shared))
        )
        update_expr = (
            f"{double_literal(length)} * (gradient + {cross_term}) / own_curvature"
        )
        tails_df = with_sql_columns(
            self.tails, change=double_array(self.shared_change)
        ).selectExpr(TAIL, "n_rows", f"coefficient - {update_expr} AS coefficient")
        return _Coefficients(self.shared + length * self.shared_change, tails_df)


def fit_logistic(train: DataFrame, encoding: Encoding) -> LinearModel:
    """Fit the model. `train` must contain both classes, and `encoding` must be fitted on it."""
    terms = _shared_terms(encoding)
    design_df = materialize(
        _build_design_matrix(repartition_by_tail(train, encoding), encoding, terms)
    )
    step = _newton_step(design_df, _Coefficients(np.zeros(len(terms))))
    step_size = 1.0
    for _ in range(_MAX_ITERATIONS):
        if step.promised_gain <= _TOLERANCE * step.objective:
            solution = step.taken(1.0)
            fitted_terms = (
                replace(t, coefficient=float(b)) for t, b in zip(terms, solution.shared)
            )
            return LinearModel(
                {term.term: term for term in fitted_terms}, solution.tails
            )
        next_step = _newton_step(design_df, step.taken(step_size))
        if next_step.objective < step.objective:
            step, step_size = next_step, 1.0
        else:
            step_size /= 2
    raise RuntimeError(
        f"The logistic fit did not converge in {_MAX_ITERATIONS} passes."
    )


def _shared_terms(encoding: Encoding) -> list[Term]:
    """Return the shared terms in coefficient vector order."""
    return [
        Term("intercept", encoding.n_rows, None, None, 0.0),
        *(
            Term(name, encoding.n_rows, *encoding.scaling[name], 0.0)
            for name in NUMERIC_FEATURES
        ),
        *(
            Term(f"{name}_{level}", n_rows, None, None, 0.0)
            for name in CODED_FEATURES
            for level, n_rows in encoding.levels[name].items()
        ),
    ]


def _build_design_matrix(
    train: DataFrame, encoding: Encoding, terms: list[Term]
) -> DataFrame:
    """Standardise numeric features and replace coded features with their coefficient indices."""
    term_names = f"array({string_literals(term.term for term in terms)})"
    return train.selectExpr(
        TAIL,
        f"{LABEL} AS label",
        f"{encoding.class_weight()} AS weight",
        *(f"{encoding.scaled(name)} AS {name}" for name in NUMERIC_FEATURES),
        *(
            f"int(array_position({term_names}, {level_term(x)})) - 1 AS {x}"
            for x in CODED_FEATURES
        ),
    )


def _newton_step(design_df: DataFrame, coefficients: _Coefficients) -> _NewtonStep:
    size = len(coefficients.shared)
    derivatives_df = materialize(
        _aggregate_derivatives(_with_logit(design_df, coefficients), size)
    )
    # A tail's indicator is 1 in its own group, so reuse the intercept's sums and add the L2 penalty.
    tails_df = derivatives_df.filter(f"{TAIL} IS NOT NULL").selectExpr(
        TAIL,
        "n_rows",
        "coefficient",
        "gradient[0] + coefficient AS gradient",
        "curvature",
        "curvature[0] + 1 AS own_curvature",
    )
    terms = run_concurrently(
        design_df.sparkSession,
        lambda: _build_loss_term(derivatives_df.filter(f"{TAIL} IS NULL"), size),
        lambda: _tail_penalty_terms(tails_df, size),
    )
    terms.append(_shared_penalty_terms(coefficients.shared))
    gradient = sum(term.gradient for term in terms)
    direction = -np.linalg.solve(sum(term.hessian for term in terms), gradient)
    gain = sum(term.gain_in_tails for term in terms) - gradient @ direction / 2
    return _NewtonStep(
        sum(term.objective for term in terms),
        gain,
        coefficients.shared,
        direction,
        tails_df,
    )


def _with_logit(design_df: DataFrame, coefficients: _Coefficients) -> DataFrame:
    if coefficients.tails is None:
        df = with_sql_columns(design_df, coefficient="0D")
    else:
        df = join_lookup(
            design_df,
            coefficients.tails.selectExpr(TAIL, "coefficient"),
            TAIL,
            like=design_df,
        )
    logit_terms = [
        "coefficient",
        *(f"shared[{index}] * {value}" for index, value in enumerate(_DENSE_INPUTS)),
        *(f"shared[{name}]" for name in CODED_FEATURES),
    ]
    return with_sql_columns(
        with_sql_columns(df, shared=double_array(coefficients.shared)),
        logit=" + ".join(logit_terms),
    )


def _aggregate_derivatives(rows: DataFrame, size: int) -> DataFrame:
    """Sum the loss and its first and second derivatives per cell and per tail."""
    index_columns = ", ".join(CODED_FEATURES)
    feature_exprs = [
        *_DENSE_INPUTS,
        *(f"int({n} IN ({index_columns}))" for n in range(len(_DENSE_INPUTS), size)),
    ]
    product_exprs = [
        " * ".join(sorted((x, y))) for x in _DENSE_INPUTS for y in _DENSE_INPUTS
    ]
    contributions_df = with_sql_columns(
        with_sql_columns(rows, risk="1 / (1 + exp(-logit))"),
        loss="weight * (greatest(logit, 0D) + log1p(exp(-abs(logit))) - label * logit)",
        residual="weight * (risk - label)",
        variance="weight * risk * (1 - risk)",
    )
    return contributions_df.groupingSets(
        [[TAIL], CODED_FEATURES], TAIL, *CODED_FEATURES
    ).agg(
        F.expr("count(1) AS n_rows"),
        F.expr("max(coefficient) AS coefficient"),
        F.expr("sum(loss) AS loss"),
        F.expr(f"{_sums('residual', _DENSE_INPUTS)} AS gradient"),
        F.expr(f"{_sums('variance', feature_exprs)} AS curvature"),
        F.expr(f"{_sums('variance', product_exprs)} AS dense_curvature"),
    )


def _build_loss_term(cells: DataFrame, size: int) -> _ObjectiveTerm:
    """Assemble the loss, gradient and Hessian from the per-cell aggregates.

    Within a cell, each active level's indicator is 1, so it reuses the intercept's sums.
    """
    rows = cells.selectExpr(
        f"array({', '.join(CODED_FEATURES)})", "loss", "gradient", "dense_curvature"
    ).collect()
    level_indices, loss, gradient, curvature = map(np.array, zip(*sorted(rows)))
    n_dense = len(_DENSE_INPUTS)
    dense_to_shared = np.tile(np.eye(size, n_dense), (len(rows), 1, 1))
    np.put_along_axis(dense_to_shared[:, :, 0], level_indices, 1, axis=1)
    hessians = (
        dense_to_shared
        @ curvature.reshape(-1, n_dense, n_dense)
        @ dense_to_shared.transpose(0, 2, 1)
    )
    return _ObjectiveTerm(
        loss.sum(),
        np.einsum("csd,cd->s", dense_to_shared, gradient),
        hessians.sum(axis=0),
    )


def _tail_penalty_terms(tails_df: DataFrame, size: int) -> _ObjectiveTerm:
    """Compute the tails' L2 penalty and their Schur complement update to the shared equations."""
    factor = "-towards_slot / own_curvature"
    equations_df = summarize(
        tails_df.selectExpr("*", "posexplode(curvature) AS (slot, towards_slot)"),
        ["slot"],
        penalty="sum(coefficient * coefficient) / 2",
        gradient=f"sum({factor} * gradient)",
        hessian=_sums(factor, [f"curvature[{n}]" for n in range(size)]),
        gain="sum(gradient * gradient / own_curvature) / 2",
    )
    _, penalty, gradient, hessian, gain = map(
        np.array, zip(*sorted(equations_df.collect()))
    )
    return _ObjectiveTerm(penalty[0], gradient, hessian, gain[0])


def _shared_penalty_terms(shared: np.ndarray) -> _ObjectiveTerm:
    penalty_matrix = np.diag(np.arange(len(shared)) > 0).astype(float)
    return _ObjectiveTerm(
        shared @ penalty_matrix @ shared / 2, penalty_matrix @ shared, penalty_matrix
    )


def _sums(factor: str, exprs: Iterable[str]) -> str:
    return f"array({', '.join(f'sum({factor} * {expr})' for expr in exprs)})"
