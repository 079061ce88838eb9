"""DuckDB reference SQL defining each query's expected result over views of the landed raw tables.

The statements share no code or constants with the Spark jobs, so the two implementations
validate each other. A file can declare dependencies on its first line, for example
`-- uses: ingest_events, ingest_components`, and then read those files' results as tables.
`$name` placeholders are substituted from `SQL_MACROS`.
"""

from pathlib import Path
from string import Template

# Null markers and value format patterns of the source data, as DuckDB literals.
SQL_MACROS = {
    "markers": """[
        '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']""",
    "padding": r"'^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$'",
    "number_form": r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'",
    "date_form": (
        r"'\d{4}-\d\d?-\d\d?(T\d\d?:\d\d?:\d\d?)?|\d{4}/\d\d?/\d\d?"
        r"|(\d\d?/\d\d?/|\d\d?-[A-Za-z]{3}-|[A-Za-z]+ \d\d?, )\d{4}'"
    ),
    "time_form": (
        r"'(\d{4}-\d\d?-\d\d?|\d\d?-[A-Za-z]{3}-\d{4}) \d\d?:\d\d?:\d\d?"
        r"|\d\d?/\d\d?/\d{4} \d\d?:\d\d?'"
    ),
}

_USES_DIRECTIVE = "-- uses: "


class SqlStatements:
    """SQL statements loaded from `sql/` and any extra folders, keyed by file stem."""

    def __init__(self, *extra_folders: Path):
        self._texts = {
            path.stem: Template(path.read_text("utf-8")).safe_substitute(SQL_MACROS)
            for folder in (Path(__file__).with_name("sql"), *extra_folders)
            for path in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def text(self, name: str) -> str:
        """Return the complete SQL statement, with its transitive dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self._texts[cte_name]})"
            for cte_name in self._needed_for(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _needed_for(self, name: str) -> list[str]:
        first_line = self._texts[name].partition("\n")[0]
        dependencies = (
            first_line.removeprefix(_USES_DIRECTIVE).split(", ")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *dict.fromkeys(
                cte_name for dep in dependencies for cte_name in self._needed_for(dep)
            ),
            name,
        ]
