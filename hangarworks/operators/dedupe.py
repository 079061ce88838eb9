"""Deterministic deduplication by key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from hangarworks.operators.frames import summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.lookup import filter_by_keys, split_by_keys

# Column that stores each record version's hash, computed by `content_digest_expr`.
DIGEST_COLUMN = "content_digest"


def version_order_expr(columns: Sequence[str], precedence: Sequence[str] = ()) -> str:
    """Return a SQL struct that orders by the `precedence` expressions, then `columns`, nulls lowest."""
    precedence_fields = [
        f"{expression} AS precedence_{n}" for n, expression in enumerate(precedence)
    ]
    return f"struct({', '.join([*precedence_fields, *columns])})"


def deduplicate_by_key(
    df: DataFrame,
    key: str,
    precedence: Sequence[str] = (),
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest `precedence` per key, breaking ties by the other columns in order.

    Rows are deduplicated separately for each combination of `group_columns`. The ordering is total,
    so the result does not depend on input order or partitioning. Partial aggregation reduces a
    skewed key to one row per task. Grouping by the key's hash first lets the sort compare numbers
    instead of IDs with long common prefixes.
    """
    value_columns = [name for name in df.columns if name != key]
    deduplicated_df = summarize(
        df,
        [f"xxhash64({key})", key, *group_columns],
        best=f"max({version_order_expr(value_columns, precedence)})",
    )
    return deduplicated_df.selectExpr(
        *(name if name == key else f"best.{name}" for name in df.columns)
    )


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be duplicated and rows whose key is known to be unique.

    `df` should be cheap to read. Only the keys are shuffled, and the unique rows can skip
    `deduplicate_by_key` and its two sorts.
    """
    duplicate_keys = summarize(df, [key], _n="count(1)").filter("_n > 1").select(key)
    return split_by_keys(df, materialize(duplicate_keys))


def content_digest_expr(columns: Iterable[str]) -> str:
    """Return a SQL expression that hashes all columns except `batch_id`, the last column."""
    hash_inputs = (f"{name} IS NULL, {name}" for name in columns if name != "batch_id")
    return f"xxhash64({', '.join(hash_inputs)})"


def find_superseded_versions(
    df: DataFrame, key: str, precedence: Sequence[str], candidate_keys: DataFrame
) -> DataFrame:
    """Return the key and `load_id` of rows `deduplicate_by_key` would drop for `candidate_keys`.

    Each key has at most one row per load. Precedence, digest and batch resolve nearly all keys, so
    only those columns are read. Full rows are read only when the top-ranked versions tie on
    precedence but differ in content.
    """
    load_columns = [name for name in ("batch_id", "load_id") if name in df.columns]
    metadata_df = df.selectExpr(
        key,
        *load_columns,
        DIGEST_COLUMN,
        f"{version_order_expr([], precedence)} AS claim",
    )
    window = f"OVER (PARTITION BY {key} ORDER BY {version_order_expr(['claim', *load_columns])} DESC)"
    conflict_expr = f"claim = first(claim) {window} AND {DIGEST_COLUMN} != first({DIGEST_COLUMN}) {window}"
    ranked_df = (
        filter_by_keys(metadata_df, candidate_keys)
        .selectExpr(
            key,
            "load_id",
            f"row_number() {window} AS place",
            f"{conflict_expr} AS is_rival",
        )
        .selectExpr("*", f"any(is_rival) OVER (PARTITION BY {key}) AS is_tied")
    )
    lower_ranked_df, metrics = materialize_with_metrics(
        ranked_df.filter("place > 1"), n_tied="count_if(is_tied)"
    )
    superseded_df = lower_ranked_df.filter("NOT is_tied").select(key, "load_id")
    if not metrics["n_tied"]:
        return superseded_df
    order_expr = version_order_expr(
        [name for name in df.columns if name != DIGEST_COLUMN], precedence
    )
    tied_df = filter_by_keys(
        df, lower_ranked_df.filter("is_tied").select(key)
    ).selectExpr(
        key,
        "load_id",
        f"row_number() OVER (PARTITION BY {key} ORDER BY {order_expr} DESC) AS place",
    )
    return superseded_df.union(tied_df.filter("place > 1").drop("place"))
