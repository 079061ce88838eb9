"""The date dimension."""

from pyspark.sql import DataFrame

from hangarworks.functions.dates import date_key, date_range
from hangarworks.operators.frames import summarize


def build_date_dimension(events: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to latest `opened_at`; empty if `events` is."""
    bounds = summarize(
        events,
        first_day="CAST(min(opened_at) AS date)",
        last_day="CAST(max(opened_at) AS date)",
    )
    return bounds.selectExpr(
        f"explode({date_range('first_day', 'last_day')}) AS date"
    ).selectExpr(
        f"{date_key('date')} AS date_id",
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "weekday(date) AS day_of_week",
        "date_format(date, 'MMMM') AS month_name",
        "quarter(date) AS quarter",
        "CAST(weekday(date) >= 5 AS int) AS is_weekend",
    )
