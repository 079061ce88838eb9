"""Profiling of raw extracts before or alongside a load, covering both valid and invalid rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.functions.parsing import parse_time, detect_time_format
from hangarworks.functions.text import trimmed
from hangarworks.ingest.lookups import with_canonical_base
from hangarworks.ingest.preview import FleetPreview
from hangarworks.operators.frames import (
    with_sql_columns,
    create_literal_df,
    sketch,
    summarize,
)
from hangarworks.sources.flight_files import parse_flight_records

TIME_FIELDS = ("opened_at", "closed_at", "record_loaded_at")

_DISTINCT_COUNT_COLUMNS = {
    "n_events": "event_id",
    "n_components": "component_id",
    "n_aircraft": "aircraft_tail",
    "n_technicians": "technician_id",
}


def profile_columns(extract_df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and the maximum length of each string column."""
    value_counts_df = summarize(
        _unpivot_columns(extract_df, extract_df.columns),
        ["column_name", "text"],
        n="count(1)",
    )
    profile_df = summarize(
        value_counts_df,
        ["column_name"],
        n_rows="sum(n)",
        n_missing="sum(IF(text IS NULL, n, 0))",
        n_distinct="count(text)",
        max_length="max(length(text))",
    )
    column_rows = ({"column_name": name} for name in extract_df.columns)
    return (
        create_literal_df(
            extract_df.sparkSession, {"column_name": "string"}, column_rows
        )
        .join(profile_df, "column_name", "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
    )


def summarize_time_formats(events_df: DataFrame) -> DataFrame:
    """Return counts and ranges per time column and format, including blank and unparseable values."""
    values_df = with_sql_columns(
        _unpivot_columns(events_df, TIME_FIELDS),
        text=f"coalesce({trimmed('text')}, '')",
    )
    format_expr = f"""CASE
        WHEN text = '' THEN 'blank' WHEN moment IS NULL THEN 'unreadable' ELSE {detect_time_format("text")}
    END"""
    return summarize(
        with_sql_columns(values_df, moment=parse_time("text")),
        ["column_name", f"{format_expr} AS time_format"],
        n_rows="count(1)",
        earliest="min(moment)",
        latest="max(moment)",
    )


def count_base_spellings(events_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Count rows per raw base spelling and add its canonical base code, if any."""
    counts_df = summarize(
        events_df, ["coalesce(base_code, '') AS base_code"], n_rows="count(1)"
    )
    return with_canonical_base(counts_df, aliases_df, like=counts_df).selectExpr(
        "base_code AS raw_spelling", "canonical_base AS base_code", "n_rows"
    )


def find_orphan_references(fleet: FleetPreview) -> DataFrame:
    """Find tail numbers and component IDs in raw records that are missing from the dimensions.

    The cause is 'rejected' if the dimension's source has the key only on invalid rows, and
    'unknown' otherwise.
    """
    reader = fleet.raw
    references_by_source = {
        "components": _unpivot_columns(reader.components(), ["aircraft_tail"]),
        "events": _unpivot_columns(reader.events(), ["aircraft_tail", "component_id"]),
        "flights": _unpivot_columns(
            parse_flight_records(reader.flight_files()), ["aircraft_tail"]
        ),
    }
    reference_dfs = (
        with_sql_columns(df, source_table=f"'{source}'")
        for source, df in references_by_source.items()
    )
    counts_df = summarize(
        reduce(DataFrame.unionByName, reference_dfs).filter("text IS NOT NULL"),
        ["source_table", "column_name", "text"],
        n_records="count(1)",
    )
    dimension_sources = {
        "aircraft_tail": fleet.checked_aircraft(),
        "component_id": fleet.checked_components(),
    }
    key_dfs = (
        checked_df.selectExpr(
            f"'{key}' AS column_name", f"{key} AS text", "rule_broken"
        )
        for key, checked_df in dimension_sources.items()
    )
    key_status_df = summarize(
        reduce(DataFrame.unionByName, key_dfs),
        ["column_name", "text"],
        is_loaded="any(rule_broken IS NULL)",
    )
    orphans_df = counts_df.join(key_status_df, ["column_name", "text"], "left").filter(
        "is_loaded IS NOT TRUE"
    )
    return orphans_df.selectExpr(
        "source_table",
        "column_name AS reference_column",
        "text AS orphan_value",
        "n_records",
        "IF(is_loaded IS NULL, 'unknown', 'rejected') AS cause",
    )


def estimate_distinct_counts(events_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Estimate distinct events, components, aircraft and technicians per base and overall.

    HyperLogLog sketches with a standard error under 1 percent are built per base and then merged
    for the total, so only sketches are shuffled.
    """
    sketches_df = sketch(
        with_canonical_base(events_df, aliases_df, like=events_df),
        ["coalesce(canonical_base, '(unknown)') AS base_code"],
        n_rows="count(1)",
        **{
            name: f"hll_sketch_agg({column}, 14)"
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        },
    )
    rollup_df = sketches_df.rollup("base_code").agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )
    return rollup_df.fillna("(all)", ["base_code"])


def estimate_frequent_components(
    events_df: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Find components in at least `min_support` of the rows, using one frequent-items sketch.

    There are no false negatives, and no component below half of `min_support` is reported: the
    sketch is sized to keep its error below a quarter of `min_support`, and the threshold lies
    midway between the two bounds.
    """
    max_items_tracked = round(11 / min_support)
    top_k = round(2 / min_support)
    top_k_df = sketch(
        events_df.filter("component_id IS NOT NULL"),
        n_total="count(1)",
        top=f"approx_top_k(component_id, {top_k}, {max_items_tracked})",
    )
    return top_k_df.selectExpr(
        "inline(top) AS (component_id, n_rows)", "n_total"
    ).filter(f"n_rows >= {0.75 * min_support!r}D * n_total")


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", "text")
