"""Strict parsers for trimmed strings. Unparseable values become null.

Spark's casts are fast and validate calendar dates, but accept far more than the source formats allow
(time zones, fractions, `1d`, `Infinity`), so a regex validates the format before the cast.

Range checks reference the parsed value twice to trigger subexpression elimination. Spark evaluates
it once in a separate method, keeping a record's generated code small enough for the JVM to compile.
"""

from hangarworks.functions.text import matches

# The three source timestamp formats: 2024-03-09 07:05:00, 03/09/2024 07:05 and
# 09-Mar-2024 07:05:00.
TIME_FORMATS = {
    "iso": r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?",
    "us": r"\d\d?/\d\d?/\d{4} \d\d?:\d\d?",
    "month_name": r"\d\d?-[A-Za-z]{3}-\d{4} \d\d?:\d\d?:\d\d?",
}
MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
MONTH_ABBREVIATIONS = ",".join(name[:3] for name in MONTH_NAMES.split(","))

_ISO_DATE = r"\d{4}-\d\d?-\d\d?"
_US_DATE = r"\d\d?/\d\d?/\d{4}"


def detect_time_format(text: str) -> str:
    """Return the format name of a parseable timestamp string."""
    return _case_by_separator(text, {name: f"'{name}'" for name in TIME_FORMATS})


def parse_time(text: str) -> str:
    """Parse a string in any of the `TIME_FORMATS` as a TIMESTAMP_NTZ."""
    space_pos = f"instr({text}, ' ')"
    year = f"substr({text}, {space_pos} - 4, 4)"
    time_part = f"substr({text}, {space_pos})"
    month = f"find_in_set(lower(substr({text}, {space_pos} - 8, 3)), '{MONTH_ABBREVIATIONS}')"
    day = f"substring_index({text}, '-', 1)"
    as_iso = {
        "iso": text,
        "us": f"concat({year}, '-', {_us_month_and_day(text)}, {time_part})",
        "month_name": f"concat({year}, '-', string({month}), '-', {day}, {time_part})",
    }
    validated = {
        name: f"IF({matches(text, regex)}, {as_iso[name]}, NULL)"
        for name, regex in TIME_FORMATS.items()
    }
    return _cast_iso_timestamp(_case_by_separator(text, validated))


def parse_date(text: str) -> str:
    """Parse a register date from any supported timestamp format or one of the formats below.

    2024-03-09, 2024-03-09T07:05:00, 2024/03/09, 09-Mar-2024, March 9, 2024, and 03/09/2024. The
    last is parsed month-first unless its first number is greater than 12.
    """
    year = f"substr({text}, -4)"
    first, second = (f"split({text}, '[-/ ,]')[{index}]" for index in (0, 1))

    def to_iso(month: str, day: str) -> str:
        return f"concat({year}, '-', string({month}), '-', {day})"

    as_iso = {
        rf"{_ISO_DATE}(T\d\d?:\d\d?:\d\d?)?|\d{{4}}/\d\d?/\d\d?": f"replace({text}, '/', '-')",
        _US_DATE: f"IF(int({first}) > 12, {to_iso(second, first)}, {to_iso(first, second)})",
        r"\d\d?-[A-Za-z]{3}-\d{4}": to_iso(
            f"find_in_set(lower({second}), '{MONTH_ABBREVIATIONS}')", first
        ),
        r"[A-Za-z]+ \d\d?, \d{4}": to_iso(
            f"find_in_set(lower({first}), '{MONTH_NAMES}')", second
        ),
    }
    cases = " ".join(
        f"WHEN {matches(text, regex)} THEN {value}" for regex, value in as_iso.items()
    )
    return f"CAST(coalesce({_cast_iso_timestamp(f'CASE {cases} END')}, {parse_time(text)}) AS date)"


def parse_us_date(text: str) -> str:
    """Parse a date in month/day/year format."""
    as_iso = f"concat(substr({text}, -4), '-', {_us_month_and_day(text)})"
    return f"CAST({_cast_iso_timestamp(f'IF({matches(text, _US_DATE)}, {as_iso}, NULL)')} AS date)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number, with optional sign and exponent, as a double."""
    return finite_or_null(
        f"IF({matches(text, '[-+.0-9eE]+')}, try_cast({text} AS double), NULL)"
    )


def parse_integer(text: str) -> str:
    """Parse digits with an optional sign as an integer."""
    return f"IF({matches(text, '[-+]?[0-9]+')}, try_cast({text} AS int), NULL)"


def parse_flag(text: str) -> str:
    """Parse `True` as 1 and `False` as 0, ignoring case."""
    return f"CASE lower({text}) WHEN 'false' THEN 0 WHEN 'true' THEN 1 END"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"IF({number} - {number} = 0, {number}, NULL)"


def _case_by_separator(text: str, branches: dict[str, str]) -> str:
    """Select a branch by the format the separators imply, so that only one regex is evaluated."""
    return f"""CASE
        WHEN contains({text}, '/') THEN {branches["us"]}
        WHEN instr({text}, '-') = 5 THEN {branches["iso"]}
        ELSE {branches["month_name"]}
    END"""


def _us_month_and_day(text: str) -> str:
    return f"replace(substring_index({text}, '/', 2), '/', '-')"


def _cast_iso_timestamp(iso_text: str) -> str:
    """Cast to TIMESTAMP_NTZ. Year 0 is valid in Spark but a source placeholder, so it is nulled."""
    ts = f"try_cast({iso_text} AS timestamp_ntz)"
    return f"IF({ts} = greatest({ts}, TIMESTAMP_NTZ '0001-01-01'), {ts}, NULL)"
