"""Deterministic weighted sampling without replacement."""

import math

from pyspark.sql import DataFrame

from hangarworks.operators.frames import with_sql_columns


def weighted_sample(
    df: DataFrame, size: int, *, key: str, weight: str, total_weight: float, seed: int
) -> DataFrame:
    """Sample `size` rows without replacement, with each draw proportional to a positive weight.

    Each row gets an exponentially distributed score whose rate is its weight, and the lowest
    scores are selected (Efraimidis and Spirakis, 2006). Scores are derived from a hash of the
    unique `key`, so the sample is independent of row order and partitioning. Only rows within a
    score threshold are sorted; it is raised until enough qualify, so it never affects the result.
    `df` is read more than once and must contain at least `size` rows.
    """
    if size == 0:
        return df.limit(0)
    uniform_expr = (
        f"(shiftrightunsigned(xxhash64({key}, {seed}L), 12) + 0.5D) / {2**52}"
    )
    scored_df = with_sql_columns(df, _wait=f"-ln({uniform_expr}) / {weight}")
    for oversampling in (2, 16, math.inf):
        candidates_df = scored_df.filter(
            scored_df["_wait"] <= oversampling * (size + 20) / total_weight
        )
        if candidates_df.count() >= size:
            break
    return candidates_df.orderBy("_wait", key).limit(size).drop("_wait")
