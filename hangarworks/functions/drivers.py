"""Expressions for risk drivers: the features that contribute most to an event's score."""

DRIVERS_TYPE = "array<struct<feature: string, contribution: double>>"
MAX_DRIVERS = 4
NEGLIGIBLE_CONTRIBUTION = 1e-9


def top_drivers(contributions: str) -> str:
    """Return the top entries of a (feature, contribution) array, rounded to four decimal places.

    Entries are ranked by unrounded absolute contribution, with ties broken by feature name.
    """
    with_sort_key = f"""transform(
        filter({contributions}, term -> abs(term.contribution) > {NEGLIGIBLE_CONTRIBUTION}),
        term -> named_struct('order', -abs(term.contribution), 'term', term))"""
    return f"""transform(
        slice(sort_array({with_sort_key}), 1, {MAX_DRIVERS}),
        top -> named_struct(
            'feature', top.term.feature,
            'contribution', try_cast({_format_decimal("top.term.contribution", 4)} AS double)))"""


def drivers_from_json(json_text: str) -> str:
    """Parse a JSON string into an array of drivers."""
    return f"from_json({json_text}, '{DRIVERS_TYPE}')"


def drivers_text(drivers: str) -> str:
    """Format drivers for display: `month_7 (+0.12) · base_code_QB (−0.03)`, or a dash if none."""
    labels = f"""transform({drivers}, term -> concat(
        term.feature, IF(term.contribution >= 0, ' (+', ' (−'),
        {_format_decimal("abs(term.contribution)", 2)}, ')'))"""
    return f"coalesce(nullif(array_join({labels}, ' · '), ''), '—')"


def _format_decimal(number: str, scale: int) -> str:
    """Unlike `round`, `format_number` rounds the exact binary value, with exact ties to even."""
    return f"format_number({number}, '0.{'0' * scale}')"
