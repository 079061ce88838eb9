"""Model feature definitions, shared by training and scoring.

To avoid target leakage, features may only use data available when an event is opened. For
example, waiting for spares is a strong predictor of a long repair, but is not known at that time.
"""

from pyspark.sql import DataFrame

from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import is_broadcastable, filter_by_keys, split_by_keys
from hangarworks.operators.ordered import with_row_numbers
from hangarworks.sources.fleet import FleetSource
from hangarworks.sources.tables import FEATURES

CATEGORICAL_FEATURES = (
    "component_class",
    "base_code",
    "aircraft_tail",
    "priority_code",
    "month",
)
NUMERIC_FEATURES = ("component_age_hours", "hours_since_overhaul", "prior_event_count")
LABEL = "exceeds_48h"

# Tail number cardinality grows with the fleet, so per-tail model parameters stay in a DataFrame.
# The other categorical features are low-cardinality codes.
TAIL = "aircraft_tail"
CODED_FEATURES = tuple(name for name in CATEGORICAL_FEATURES if name != TAIL)

_HISTORY_ORDER = ("opened_at", "event_id")
_DETAIL_COLUMNS = (
    "status",
    LABEL,
    "event_type",
    "base_code",
    "aircraft_tail",
    "priority_code",
    "component_age_hours",
    "hours_since_overhaul",
)


def build_features(
    fleet: FleetSource,
    condition: str = "true",
    of_components: DataFrame | None = None,
    *,
    rare: bool = False,
) -> DataFrame:
    """Build one feature row per event matching the SQL `condition`.

    `prior_event_count` counts all earlier events for the component, ordered by opening time with
    ties broken by event ID. Non-matching events are only needed for this count, so their detail
    columns are nulled before the sort. Matching events get their component class after the sort.

    `of_components` optionally restricts the result to the given component IDs and is read multiple
    times. A Bloom filter removes nearly all other events before the sort, and the component class
    join drops the false positives.

    `rare` is a performance hint that `condition` is highly selective; it does not affect results.
    Matching events are then retained from a single pass over the history, and components with no
    matching events are pruned from stored events.
    """
    events = fleet.events("component_id", *_HISTORY_ORDER, *_DETAIL_COLUMNS)
    history = events.selectExpr(
        "component_id",
        *_HISTORY_ORDER,
        f"IF({condition}, struct({', '.join(_DETAIL_COLUMNS)}), NULL) AS own",
    )
    classes = fleet.components().select("component_id", "component_class")
    if of_components is not None:
        history, _ = split_by_keys(history, of_components.select("component_id"))
        classes = filter_by_keys(classes, of_components.select("component_id"))
    elif rare and fleet.scans_events and not is_broadcastable(events):
        matching_ids = materialize(events.filter(condition).select("component_id"))
        history, classes = (
            split_by_keys(df, matching_ids)[0] for df in (history, classes)
        )
    numbered_df = with_row_numbers(
        history,
        _HISTORY_ORDER,
        ["component_id"],
        stored=fleet.scans_events,
        like=fleet.event_keys(),
        groups=classes,
        keep="own IS NOT NULL" if rare else None,
    )
    features_df = numbered_df.filter("own IS NOT NULL").selectExpr(
        *classes.columns, *_HISTORY_ORDER, "own.*", "position - 1 AS prior_event_count"
    )
    return with_sql_columns(
        features_df,
        priority_code="coalesce(priority_code, 'Unknown')",
        month="month(opened_at)",
    ).selectExpr(*FEATURES.columns)


def level_term(feature: str) -> str:
    """Return a SQL expression for the term name of a categorical level, such as `month_7`."""
    return f"concat('{feature}_', string({feature}))"
