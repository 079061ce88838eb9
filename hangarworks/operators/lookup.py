"""Skew-tolerant joins between a large DataFrame and a lookup table with unique keys.

Small lookup tables are broadcast, which makes skew irrelevant. Registers grow with the fleet,
though, so the size is checked first. Tables above the broadcast limit use a shuffle hash join with
salted hot keys. A sort-merge join is used only if the size per partition also exceeds the limit.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.session import get_broadcast_limit, estimate_task_count

# Assumed maximum ratio of in-memory size to file size.
_COMPRESSION_RATIO = 10

# Rows to sample per shuffle task, and sampled rows per salt bucket of a hot key.
_SAMPLES_PER_TASK = 400
_SAMPLES_PER_SALT = 25

# Bloom filter size in 64-bit words. Caps the broadcast size and suits ten million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_BYTES_PER_WORD = 32


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with unique keys; `how` is left, inner, semi or anti.

    Hot keys are detected by sampling `like`, a cheap-to-read DataFrame with the same keys, such as
    the source scan of `rows`. If it is omitted, `rows` is checkpointed and sampled instead.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    table, n_bytes = _materialize_with_size(table)
    broadcast_limit = get_broadcast_limit(rows.sparkSession)
    if n_bytes <= broadcast_limit:
        joined_df = rows.join(F.broadcast(table), join_keys, how)
    else:
        if like is None:
            rows = like = materialize(rows)
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        join_hint = (
            "shuffle_hash" if n_bytes <= broadcast_limit * n_partitions else "merge"
        )
        joined_df = _salted_join(
            rows, table, join_keys, how, _find_hot_keys(like, join_keys), join_hint
        )
    return joined_df.selectExpr(*dict.fromkeys([*rows.columns, *joined_df.columns]))


def flag_known_keys(
    rows: DataFrame, keys_df: DataFrame, flag_col: str, *, source: DataFrame
) -> DataFrame:
    """Add `flag_col`, which is true if the row's key exists in `keys_df` and null otherwise.

    `keys_df` must have a single column of unique keys. Nearly all references are valid, so when it
    is large, `rows` is joined to the missing keys instead. This shuffles only keys, unless the
    missing keys are also too large to broadcast. `source` must be cheap to read and contain every
    key in `rows`.
    """
    (key,) = keys_df.columns
    if is_broadcastable(keys_df):
        return join_lookup(rows, with_sql_columns(keys_df, **{flag_col: "true"}), key)
    missing_keys_df = (
        source.select(key).distinct().join(keys_df.hint("merge"), key, "anti")
    )
    flagged_df = join_lookup(
        rows, with_sql_columns(missing_keys_df, _lacking="true"), key, like=source
    )
    is_known = f"IF({key} IS NULL OR _lacking, NULL, true)"
    return with_sql_columns(flagged_df, **{flag_col: is_known}).drop("_lacking")


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key exists in the single-column `keys_df`. Assumes no hot keys.

    A small key set is broadcast. For a larger one, a Bloom filter is broadcast instead to drop
    most non-matching rows before the shuffle.
    """
    (key,) = keys_df.columns
    keys_df, n_bytes = _materialize_with_size(keys_df)
    if n_bytes <= get_broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(keys_df), key, "semi")
    candidates_df = rows.join(
        *_build_bloom_filter(keys_df, _BLOOM_FILTER_WORDS), "semi"
    )
    return candidates_df.join(keys_df.hint("merge"), key, "semi")


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches of the single-column `keys_df`.

    Uses a Bloom filter to avoid shuffling `rows`. Its size is capped by the broadcast limit, so
    more keys mean more false positives in the first result. Each result scans `rows` separately.
    """
    n_words = min(
        _BLOOM_FILTER_WORDS, get_broadcast_limit(rows.sparkSession) // _BYTES_PER_WORD
    )
    if n_words < 1:
        return rows, rows.limit(0)
    bloom_filter = _build_bloom_filter(keys_df, n_words)
    return rows.join(*bloom_filter, "semi"), rows.join(*bloom_filter, "anti")


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the estimated in-memory size of a table's inputs fits the broadcast limit.

    The estimate is valid for tables with one row per input key and does not trigger a Spark job.
    """
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return n_bytes * _COMPRESSION_RATIO <= get_broadcast_limit(table.sparkSession)


def _materialize_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table and return it with its estimated in-memory size in bytes.

    A table already known to be broadcastable is returned unchanged with a size of 0.
    """
    if is_broadcastable(table):
        return table, 0
    size_exprs = (
        f"coalesce(octet_length({name}), 0) + 16L" if dtype == "string" else "16L"
        for name, dtype in table.dtypes
    )
    table, metrics = materialize_with_metrics(
        table, n_bytes=f"sum({' + '.join(size_exprs)})"
    )
    return table, metrics["n_bytes"] or 0


def _build_bloom_filter(keys_df: DataFrame, n_words: int) -> tuple[DataFrame, Column]:
    """Build a Bloom filter as a broadcast table and a join condition that tests membership."""
    (key,) = keys_df.columns
    word_index = f"pmod(xxhash64({key}), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * i}))" for i in range(4)
    )
    bloom_df = summarize(
        keys_df, [f"{word_index} AS _word"], _bits=f"bit_or({bitmask})"
    )
    return F.broadcast(bloom_df), F.expr(
        f"{word_index} = _word AND _bits | {bitmask} = _bits"
    )


def _find_hot_keys(rows: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return the hash and salt count of each key that would take up a large share of a task.

    The sample size, and therefore the result size, scales with task count rather than data volume.
    """
    sample_size = _SAMPLES_PER_TASK * estimate_task_count(rows.sparkSession)
    hashes_df = rows.selectExpr(f"{_hash(join_keys)} AS _hot_key")
    sample_df = hashes_df.sample(min(1.0, sample_size / max(1, rows.count())), seed=0)
    salt_counts_df = summarize(
        sample_df, ["_hot_key"], _n_salts=f"int(count(1) DIV {_SAMPLES_PER_SALT})"
    )
    return materialize(salt_counts_df.filter("_n_salts > 1"))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    hot: DataFrame,
    join_hint: str,
) -> DataFrame:
    """Join with salted hot keys, replicating each hot key's lookup row once per salt value.

    The salt is derived from the row's partition ID and first column, usually an ID. Unlike a
    random salt, it is stable across task retries. Unlike a full-row hash, it also spreads exact
    duplicates and does not prevent pruning of the other columns.
    """

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot), F.expr(f"{_hash(join_keys)} = _hot_key"), "left"
        )

    salt_expr = (
        f"pmod(hash(spark_partition_id(), {rows.columns[0]}), coalesce(_n_salts, 1))"
    )
    salted_df = with_sql_columns(with_salt_count(rows), _salt=salt_expr)
    replicated_df = with_salt_count(table).selectExpr(
        *table.columns, "explode(sequence(0, coalesce(_n_salts, 1) - 1)) AS _salt"
    )
    # The hint keeps Spark from broadcasting a table that has just been measured as too large.
    joined_df = salted_df.drop(*hot.columns).join(
        replicated_df.hint(join_hint), [*join_keys, "_salt"], how
    )
    return joined_df.drop("_salt")


def _hash(expressions: Sequence[str]) -> str:
    return f"xxhash64({', '.join(expressions)})"
