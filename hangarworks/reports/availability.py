"""Monthly aircraft availability and maintenance downtime."""

from pyspark.sql import DataFrame

from hangarworks.functions.dates import date_literal, month_start
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.sources.tables import DIM_DATE
from hangarworks.sources.warehouse import Warehouse

_AIRCRAFT_MONTH_KEYS = ["aircraft_tail", "month_start"]


def monthly_availability(warehouse: Warehouse) -> DataFrame:
    """Compute monthly downtime, aircraft-on-ground hours and availability per in-service aircraft.

    Overlapping event intervals count once. Events without `closed_at` have no known duration;
    they add no downtime and are counted in `n_unclosed` from their opening month onward.
    """
    date_range = summarize(
        warehouse.read(DIM_DATE), lo=month_start("min(date)"), hi="max(date)"
    ).first()
    start_date, end_date = map(date_literal, date_range)
    events_df = warehouse.events(
        "aircraft_tail", "priority_code", "opened_at", "closed_at"
    )
    unclosed_df = summarize(
        events_df.filter("closed_at IS NULL"),
        ["aircraft_tail", f"{month_start('opened_at')} AS month_start"],
        n_opened="count(1)",
    )
    aircraft_months_df = (
        warehouse.aircraft()
        .selectExpr(
            "*", f"explode({_month_sequence_expr(start_date, end_date)}) AS month_start"
        )
        .join(
            _compute_downtime_hours(events_df, end_date), _AIRCRAFT_MONTH_KEYS, "left"
        )
        .join(unclosed_df, _AIRCRAFT_MONTH_KEYS, "left")
        .fillna(0, ["down_hours", "aog_hours", "n_opened"])
    )
    month_hours = "(24 * day(last_day(month_start)))"
    return (
        with_sql_columns(
            aircraft_months_df,
            availability=f"({month_hours} - down_hours) / {month_hours}",
            n_unclosed="sum(n_opened) OVER (PARTITION BY aircraft_tail ORDER BY month_start)",
        )
        .filter(f"month_start >= {month_start('entered_service_date')}")
        .select(
            *_AIRCRAFT_MONTH_KEYS,
            "base_code",
            "down_hours",
            "aog_hours",
            "availability",
            "n_unclosed",
        )
    )


def _compute_downtime_hours(events_df: DataFrame, end_date: str) -> DataFrame:
    """Compute monthly downtime with a sweep line over each aircraft's open event count.

    Deltas are pre-aggregated per second, so window partition size is bounded by the number of
    seconds in a month, regardless of how many events the aircraft has.
    """
    months_expr = _month_sequence_expr(
        "opened_at", f"least(date(closed_at), {end_date})"
    )
    event_months_df = events_df.filter("closed_at > opened_at").selectExpr(
        "*",
        f"explode({months_expr}) AS month_start",
        "int(priority_code <=> 'AOG') AS aog",
    )

    def to_offset_seconds(timestamp_column: str) -> str:
        elapsed_expr = (
            f"CAST({timestamp_column} - CAST(month_start AS timestamp_ntz) AS bigint)"
        )
        return f"least(greatest({elapsed_expr}, 0), 86400 * day(last_day(month_start)))"

    deltas_df = event_months_df.selectExpr(
        *_AIRCRAFT_MONTH_KEYS,
        f"stack(2, {to_offset_seconds('opened_at')}, 1, aog, {to_offset_seconds('closed_at')}, -1, -aog)"
        " AS (moment, down, aog)",
    )
    over_clause = (
        f"OVER (PARTITION BY {', '.join(_AIRCRAFT_MONTH_KEYS)} ORDER BY moment)"
    )
    intervals_df = with_sql_columns(
        summarize(
            deltas_df,
            [*_AIRCRAFT_MONTH_KEYS, "moment"],
            down="sum(down)",
            aog="sum(aog)",
        ),
        down=f"sum(down) {over_clause}",
        aog=f"sum(aog) {over_clause}",
        seconds=f"lead(moment) {over_clause} - moment",
    )
    sum_hours = "sum(IF({} > 0, seconds, 0)) / 3600D".format
    return summarize(
        intervals_df,
        _AIRCRAFT_MONTH_KEYS,
        down_hours=sum_hours("down"),
        aog_hours=sum_hours("aog"),
    )


def _month_sequence_expr(start: str, end: str) -> str:
    """Build a SQL array of month start dates covering `start` through `end`, inclusive."""
    month_diff = f"12 * (year({end}) - year({start})) + month({end}) - month({start})"
    return f"transform(sequence(0, {month_diff}), n -> add_months({month_start(start)}, n))"
