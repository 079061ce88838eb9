"""SQL expressions for raw strings from the source systems."""

from collections.abc import Iterable

# Placeholders that the CSV sources use for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITESPACE = "".join(
    map(
        chr,
        (
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ),
    )
)


def literal(value: str) -> str:
    """Quote and escape `value` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_literals(values: Iterable[str]) -> str:
    """Return `values` as comma-separated SQL string literals."""
    return ", ".join(map(literal, values))


def is_in(text: str, values: Iterable[str]) -> str:
    """Build an IN predicate: true on an exact match with one of `values`, else false or null."""
    return f"{text} IN ({string_literals(values) or 'NULL'})"


def present(text: str) -> str:
    """Replace missing-value markers with null, leaving other strings unchanged."""
    return f"IF({is_in(text, MISSING_MARKERS)}, NULL, {text})"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_blank(text: str) -> str:
    """Check whether the string is null, empty or whitespace-only."""
    return f"coalesce({trimmed(text)}, '') = ''"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a regular expression."""
    return rf"{text} RLIKE r'\A(?:{pattern})\z'"


def pad_to_width(text: str, width: int) -> str:
    """Right-pad with spaces to `width` characters, without truncating longer strings."""
    return f"rpad({text}, greatest({width}, length({text})))"
