"""Maintain the persisted feature table used by analysts and other models."""

from pyspark.sql import DataFrame

from hangarworks.model.features import build_features
from hangarworks.operators.dedupe import content_digest_expr
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup, filter_by_keys
from hangarworks.sources.tables import FEATURES
from hangarworks.sources.warehouse import Warehouse


def rebuild_feature_table(warehouse: Warehouse) -> int:
    """Recompute features for all events, overwrite the table and return the row count."""
    revision = _next_revision(warehouse)
    return warehouse.replace(
        FEATURES, with_sql_columns(build_features(warehouse), revision=f"{revision}")
    )


def refresh_feature_table(warehouse: Warehouse, merged_df: DataFrame) -> DataFrame:
    """Upsert the feature rows affected by the event versions in `merged_df`.

    A late-arriving or reassigned event changes the history counts of its old and new components,
    so all events of those components are recomputed. Only new or changed rows are written. They
    are also returned, with `old_prior_event_count` and a `change_kind` of inserted or changed.
    The comparison shuffles only the digest and that count for each existing row.
    """
    existing_df = warehouse.read(FEATURES)
    old_components_df = filter_by_keys(
        existing_df, merged_df.select("event_id").distinct()
    ).select("component_id")
    affected_df = materialize(
        old_components_df.union(merged_df.select("component_id")).distinct()
    )
    digest = content_digest_expr(FEATURES.columns)
    digests_df = existing_df.selectExpr(
        "event_id",
        "component_id",
        f"struct({digest} AS digest, prior_event_count) AS old",
    )
    old_digests_df = join_lookup(
        digests_df, affected_df, "component_id", "semi", like=existing_df
    )
    changes_df = materialize(
        build_features(warehouse, of_components=affected_df)
        .join(old_digests_df.drop("component_id"), "event_id", "left")
        .filter(f"NOT {digest} <=> old.digest")
        .selectExpr(
            *FEATURES.columns,
            "old.prior_event_count AS old_prior_event_count",
            "IF(old IS NULL, 'inserted', 'changed') AS change_kind",
        )
    )
    revision = _next_revision(warehouse)
    warehouse.add(
        FEATURES,
        with_sql_columns(changes_df, revision=f"{revision}"),
        f"revision {revision}",
    )
    return changes_df


def _next_revision(warehouse: Warehouse) -> int:
    return (
        summarize(warehouse.stored_rows(FEATURES), n="coalesce(max(revision), 0) + 1")
        .first()
        .n
    )
