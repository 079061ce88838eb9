"""Linear risk model, stored as two tables and scored and explained with column expressions."""

from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from hangarworks.functions.drivers import top_drivers
from hangarworks.functions.numbers import double_literal
from hangarworks.functions.text import literal
from hangarworks.model.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TAIL,
    level_term,
)
from hangarworks.operators.frames import to_ddl, with_sql_columns, create_literal_df
from hangarworks.operators.lookup import join_lookup
from hangarworks.session import run_concurrently

TERMS_TABLE = "model_terms.parquet"
TAIL_TERMS_TABLE = "model_tail_terms.parquet"

TERM_COLUMNS = {
    "term": "string",
    "n_rows": "bigint",
    "center": "double",
    "spread": "double",
    "coefficient": "double",
}
_TAIL_TERM_COLUMNS = {TAIL: "string", "n_rows": "bigint", "coefficient": "double"}

# Non-tail terms are low-cardinality and are inlined in the query plan as literals.
_MAX_CODED_TERMS = 10_000


@dataclass(frozen=True)
class Term:
    """A model coefficient. Numeric features set `center` and `spread`; fitted terms set `n_rows`."""

    term: str
    n_rows: int | None
    center: float | None
    spread: float | None
    coefficient: float


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model with a few named terms and a table of per-aircraft coefficients."""

    name: ClassVar[str] = "logistic_regression"

    terms: dict[str, Term]
    tail_terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Read the model's two tables from a folder."""
        terms_df = spark.read.schema(to_ddl(TERM_COLUMNS)).parquet(
            f"{folder}/{TERMS_TABLE}"
        )
        rows = terms_df.take(_MAX_CODED_TERMS + 1)
        if len(rows) > _MAX_CODED_TERMS:
            raise ValueError(
                f"{TERMS_TABLE} is too long; tails belong in {TAIL_TERMS_TABLE}."
            )
        tails_df = spark.read.schema(to_ddl(_TAIL_TERM_COLUMNS)).parquet(
            f"{folder}/{TAIL_TERMS_TABLE}"
        )
        return cls({row.term: Term(*row) for row in rows}, tails_df)

    def save(self, folder: str) -> None:
        """Write both tables, including categorical levels and scaling parameters, to a new folder."""
        run_concurrently(
            self.tail_terms.sparkSession,
            lambda: self._named_terms().write.parquet(f"{folder}/{TERMS_TABLE}"),
            lambda: self.tail_terms.write.parquet(f"{folder}/{TAIL_TERMS_TABLE}"),
        )

    def coefficients(self) -> DataFrame:
        """Return one row per term, including the per-tail terms."""
        tails_df = self.tail_terms.selectExpr(
            f"{level_term(TAIL)} AS term", "n_rows", "coefficient"
        )
        return self._named_terms().unionByName(tails_df, allowMissingColumns=True)

    def score(self, features: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add `logit`, `risk_score`, per-event `drivers` and `n_unseen_levels` columns.

        The logit is the intercept plus one contribution per feature, summed in a fixed order so
        identical features give identical scores. Unknown terms and unseen levels contribute zero.
        If `features` is not materialized, pass a cheap scan of its tail numbers as `like`.
        """
        feature_names = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
        tails_df = self.tail_terms.selectExpr(TAIL, "coefficient AS tail_coefficient")
        contributions_df = join_lookup(
            features, tails_df, TAIL, like=features if like is None else like
        ).selectExpr(
            "*",
            *(f"{self._contribution(name)} AS from_{name}" for name in feature_names),
        )
        intercept = (
            self.terms["intercept"].coefficient if "intercept" in self.terms else 0
        )
        logit = " + ".join(
            [
                double_literal(intercept),
                *(f"coalesce(from_{x}, 0D)" for x in feature_names),
            ]
        )
        labels = {name: level_term(name) for name in CATEGORICAL_FEATURES}
        contributions = ", ".join(
            f"named_struct('feature', {labels.get(x, literal(x))}, 'contribution', from_{x})"
            for x in feature_names
        )
        unseen_count_expr = " + ".join(
            f"int(from_{name} IS NULL)" for name in CATEGORICAL_FEATURES
        )
        return with_sql_columns(contributions_df, logit=logit).selectExpr(
            *features.columns,
            "logit",
            "1 / (1 + exp(-logit)) AS risk_score",
            f"{top_drivers(f'array({contributions})')} AS drivers",
            f"{unseen_count_expr} AS n_unseen_levels",
        )

    def _contribution(self, feature: str) -> str:
        """Return a SQL expression for a feature's logit contribution, which is null if unknown."""
        if feature == TAIL:
            return "tail_coefficient"
        if feature in NUMERIC_FEATURES:
            term = self.terms.get(feature, Term(feature, None, None, None, 0.0))
            weight = double_literal(term.coefficient)
            center = double_literal(term.center)
            return f"try_divide({weight} * ({feature} - {center}), {double_literal(term.spread)})"
        map_entries = ", ".join(
            f"{literal(name.removeprefix(f'{feature}_'))}, {double_literal(term.coefficient)}"
            for name, term in self.terms.items()
            if name.startswith(f"{feature}_")
        )
        return f"try_element_at(CAST(map({map_entries}) AS map<string, double>), string({feature}))"

    def _named_terms(self) -> DataFrame:
        rows = map(asdict, self.terms.values())
        return create_literal_df(self.tail_terms.sparkSession, TERM_COLUMNS, rows)
