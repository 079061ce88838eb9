"""Column definitions, dialect, readers and writers for the CSV extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from hangarworks.functions.text import literal, matches, present
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.rules import ValidationRule, apply_rules, json_object_expr
from hangarworks.session import estimate_task_count
from hangarworks.sources.files import create_export_writer

AIRCRAFT_FIELDS = (
    "aircraft_tail",
    "base_code",
    "model",
    "entered_service_date",
    "monthly_flight_hours",
)
COMPONENT_FIELDS = ("component_id", "aircraft_tail", "component_class", "install_date")
EVENT_FIELDS = (
    "event_id",
    "component_id",
    "aircraft_tail",
    "base_code",
    "component_class",
    "event_type",
    "priority_code",
    "status",
    "opened_at",
    "closed_at",
    "hours_since_overhaul",
    "component_age_hours",
    "duration_hours",
    "staffing_level",
    "parts_backorder",
    "technician_id",
    "notes",
    "record_loaded_at",
)
UPDATE_FIELDS = (*EVENT_FIELDS, "batch_id")

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum number of columns per file, including unknown columns.
MAX_COLUMNS = 64

# Added to rows read from CSV. Holds the raw text of a malformed record, otherwise null.
CORRUPT_RECORD_COLUMN = "damaged_text"
MALFORMED_CSV_RULE = ValidationRule(
    "malformed_csv",
    "record",
    f"{CORRUPT_RECORD_COLUMN} IS NULL",
    f"left({CORRUPT_RECORD_COLUMN}, 200)",
)

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+)'
_FIELD_COUNT_EXPR = f"size(split(regexp_replace(record_text, '(?<![^,]){_QUOTED_FIELD_PATTERN}', ''), ','))"
_LINE_TRIM_CHARS = "\r\n\N{BYTE ORDER MARK}"
_REPARTITION_THRESHOLD_BYTES = 256 * 1024

type Reader = DataFrameReader | DataStreamReader


def read_extract(
    reader: Reader, path: str, fields: Sequence[str], *, landed: bool = False
) -> DataFrame:
    """Read an extract as string columns, with missing values as null.

    `reader` is `spark.read` or `spark.readStream`. The files are CSV, or Parquet holding the
    same strings if `landed`. A CSV stream returns raw records; call `map_columns_by_header` on
    each micro-batch.
    """
    if landed:
        rows = reader.schema(", ".join(f"{name} string" for name in fields)).parquet(
            path
        )
        return rows.selectExpr(*map(_field_value_expr, fields))
    # The schema is wider than any allowed record, so Spark marks each corrupt and keeps its text.
    cell_cols = [f"cell_{i}" for i in range(MAX_COLUMNS + 1)]
    schema = ", ".join(f"{name} string" for name in [*cell_cols, "record_text"])
    options = {
        "header": False,
        "multiLine": True,
        "columnNameOfCorruptRecord": "record_text",
    }
    raw_text_expr = "coalesce(record_text, array_join(cells, ',', ''))"
    records = (
        reader.schema(schema)
        .options(**_CSV_OPTIONS | options)
        .csv(path)
        .selectExpr(
            "_metadata.file_path AS file",
            f"array({', '.join(cell_cols)}) AS cells",
            f"btrim({raw_text_expr}, {literal(_LINE_TRIM_CHARS)}) AS record_text",
        )
    )
    return records if records.isStreaming else map_columns_by_header(records, fields)


def map_columns_by_header(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Map raw CSV records to columns using each file's header; return other input unchanged.

    Unknown columns are ignored and missing columns are null. A record is malformed if it has a
    stray or unclosed quote, or a different field count from its header. Files are not splittable,
    so each is parsed only once. Records are then repartitioned if the largest file exceeds both
    the size threshold and twice the average bytes per core.
    """
    if "record_text" not in records.columns:
        return records
    records = _checkpoint_records(records)
    file_stats, size_metrics = materialize_with_metrics(
        summarize(
            records,
            ["file"],
            place="min(place)",
            n_bytes="sum(octet_length(record_text))",
        ),
        largest="coalesce(max(n_bytes), 0)",
        total="coalesce(sum(n_bytes), 0)",
    )
    headers = join_lookup(
        records, file_stats.select("place"), "place", "semi", like=records
    )
    rows = (
        join_lookup(
            records, _parse_header_layouts(headers, fields), "file", like=records
        )
        .filter("place != header_place")
        .selectExpr(
            "place",
            "* EXCEPT (place)",
            *(f"get(cells, at_{name}) AS {name}" for name in fields),
        )
    )
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    if size_metrics["largest"] > max(
        _REPARTITION_THRESHOLD_BYTES, 2 * size_metrics["total"] / n_cores
    ):
        rows = rows.repartition(estimate_task_count(records.sparkSession), "place")
    is_well_formed = f"{matches('record_text', f'{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+')} AND {_FIELD_COUNT_EXPR} = n_columns"
    rows = with_sql_columns(
        rows, **{CORRUPT_RECORD_COLUMN: f"IF({is_well_formed}, NULL, record_text)"}
    )
    if "batch_id" in fields:
        rows = with_sql_columns(rows, batch_id="nullif(batch_id, '')")
        # A malformed record's fields may be misaligned, so use its file's batch ID instead.
        file_batch_ids = summarize(
            rows.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL"),
            ["file"],
            of_file="max(batch_id)",
        )
        rows = join_lookup(rows, file_batch_ids, "file", like=records)
        rows = with_sql_columns(
            rows, batch_id=f"IF({CORRUPT_RECORD_COLUMN} IS NULL, batch_id, of_file)"
        )
    return rows.selectExpr(*map(_field_value_expr, fields), CORRUPT_RECORD_COLUMN)


def apply_extract_rules(
    rows: DataFrame,
    rules: Sequence[ValidationRule],
    fields: Sequence[str],
    output: Sequence[str],
) -> DataFrame:
    """Run `apply_rules` on an extract keyed by its first field, checking malformed CSV first."""
    raw_json = json_object_expr(fields)
    if CORRUPT_RECORD_COLUMN in rows.columns:
        rules = [MALFORMED_CSV_RULE, *rules]
        corrupt_record_json = json_object_expr(
            [f"{CORRUPT_RECORD_COLUMN} AS record_text"]
        )
        raw_json = (
            f"IF({CORRUPT_RECORD_COLUMN} IS NULL, {raw_json}, {corrupt_record_json})"
        )
    return apply_rules(rows, rules, key=fields[0], raw_json=raw_json, output=output)


def write_extract(rows: DataFrame, folder: str, fields: Sequence[str]) -> None:
    """Write CSV files with headers, overwriting any previous export in the folder."""
    create_export_writer(rows.select(*fields), folder, ".csv").options(
        **_CSV_OPTIONS
    ).csv(folder)


def _checkpoint_records(records: DataFrame) -> DataFrame:
    """Checkpoint records with a row ID, `place`, omitting cells a comma split can rebuild."""
    can_split_on_commas = """NOT contains(record_text, '"')
        AND startswith(array_join(cells, ',', ''), concat(record_text, ','))"""
    records_with_id = records.selectExpr("monotonically_increasing_id() AS place", "*")
    checkpointed_records = materialize(
        with_sql_columns(
            records_with_id, cells=f"IF({can_split_on_commas}, NULL, cells)"
        )
    )
    return with_sql_columns(
        checkpointed_records, cells="coalesce(cells, split(record_text, ','))"
    )


def _parse_header_layouts(headers: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each file's header row ID, column count and field indexes (`at_<field>`)."""
    header_names_expr = (
        f"transform(cells, name -> btrim(name, {literal(_LINE_TRIM_CHARS + '" ')}))"
    )
    column_limit_error = (
        f"raise_error(concat(file, ' has more than {MAX_COLUMNS} columns.'))"
    )
    return headers.selectExpr(
        "file",
        "place AS header_place",
        f"IF({_FIELD_COUNT_EXPR} > {MAX_COLUMNS}, {column_limit_error}, {_FIELD_COUNT_EXPR}) AS n_columns",
        *(
            f"int(array_position({header_names_expr}, '{name}')) - 1 AS at_{name}"
            for name in fields
        ),
    )


def _field_value_expr(name: str) -> str:
    return name if name == "batch_id" else f"{present(name)} AS {name}"
