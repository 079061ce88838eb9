"""Read and write flight-hour exports, stored as one JSON array per file or as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.functions.dates import epoch_millis
from hangarworks.functions.parsing import finite_or_null
from hangarworks.functions.text import is_blank
from hangarworks.operators.frames import create_literal_df, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.sources.extracts import Reader
from hangarworks.sources.files import list_empty_files, create_export_writer

# Record schema: each field's Spark type and a regex matching its accepted variant types.
RECORD_FIELDS = {
    "aircraft_tail": ("string", "^STRING"),
    "month_start": ("bigint", "^BIGINT"),
    "flight_hours": ("double", "^(BIGINT|DECIMAL|DOUBLE)"),
}
RECORDS_PER_FILE = 20_000

# An array is parsed as one value, which takes several times its size in one task's memory.
MAX_ARRAY_BYTES = 64 * 1024 * 1024

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def read_flight_files(reader: Reader, path: str, *, landed: bool = False) -> DataFrame:
    """Read one row of `file_name` and `json_text` per file, or the Parquet table if `landed`.

    An oversized file fails the read before it is opened. Batch reads include the rows from
    `empty_flight_files`; streaming jobs must add those themselves.
    """
    if landed:
        return reader.schema("file_name string, json_text string").parquet(path)
    error_message = (
        "is too large for one JSON array. Deliver it as smaller files or as JSON lines."
    )
    error_expr = f"raise_error(concat(_metadata.file_path, ' {error_message}'))"
    files_df = (
        reader.text(path, wholetext=True)
        .filter(f"IF(_metadata.file_size > {MAX_ARRAY_BYTES}, {error_expr}, true)")
        .selectExpr(_file_name_expr("_metadata.file_path"), "value AS json_text")
    )
    return (
        files_df
        if files_df.isStreaming
        else files_df.union(empty_flight_files(files_df.sparkSession, path))
    )


def empty_flight_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a row per zero-byte export. Spark's scans skip these, but they count as corrupt."""
    return list_empty_files(spark, path).selectExpr(
        _file_name_expr("path"), "'' AS json_text"
    )


def read_flight_lines(reader: Reader, path: str) -> DataFrame:
    """Read JSON Lines files of any size, wrapping each non-blank line in its own JSON array."""
    lines_df = reader.text(path).filter(f"NOT {is_blank('value')}")
    return lines_df.selectExpr(
        _file_name_expr("_metadata.file_path"), "concat('[', value, ']') AS json_text"
    )


def parse_flight_records(files_df: DataFrame) -> DataFrame:
    """Return one row per array element, numbered from 1, and a row numbered 0 per corrupt file.

    Missing or mistyped fields are null. `element` holds the raw record, and `damaged_text`
    holds the text of any file that is not a single complete JSON array.
    """
    parsed_df = files_df.selectExpr(
        "file_name", "json_text", f"{_variant_elements_expr('json_text')} AS elements"
    )
    flagged_df = parsed_df.selectExpr(
        "file_name", "IF(elements IS NULL, json_text, NULL) AS damaged_text", "elements"
    )
    exploded_df = flagged_df.selectExpr(
        "file_name", "damaged_text", "posexplode_outer(elements) AS (place, element)"
    ).filter("place IS NOT NULL OR damaged_text IS NOT NULL")
    fields_df = exploded_df.selectExpr(
        "*",
        *(f"try_variant_get(element, '$.{name}') AS {name}" for name in RECORD_FIELDS),
    )
    return fields_df.selectExpr(
        "file_name",
        "coalesce(place + 1, 0) AS record_number",
        f"{_cast_if_type_matches_expr('aircraft_tail')} AS aircraft_tail",
        f"{_cast_if_type_matches_expr('month_start')} AS month_start",
        f"{finite_or_null(_cast_if_type_matches_expr('flight_hours'))} AS flight_hours",
        "element",
        "damaged_text",
    )


def write_flight_files(
    flight_hours: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write loaded flight hours in the source format, overwriting any previous export.

    Rows are assigned to files by input position, so duplicates cannot push an array past its
    limit. The assignment is checkpointed because it is nondeterministic across task retries.
    """
    record_expr = f"struct(aircraft_tail, {epoch_millis('month_start')} AS month_start, flight_hours)"
    file_number_expr = f"monotonically_increasing_id() DIV {records_per_file}"
    assigned_df = materialize(
        flight_hours.selectExpr(
            f"{file_number_expr} AS file", f"{record_expr} AS record"
        )
    )
    arrays_df = summarize(
        assigned_df, ["file"], value="to_json(collect_list(record))"
    ).select("value")
    # Spark writes a file for the first partition even if it has no rows. A zero-byte file would
    # count as corrupt, so put an empty array in that partition.
    placeholder_df = create_literal_df(
        flight_hours.sparkSession, {"value": "string"}, [{"value": "[]"}]
    )
    create_export_writer(placeholder_df.union(arrays_df), output_dir, ".txt").option(
        "maxRecordsPerFile", 1
    ).text(output_dir)


def _file_name_expr(path_col: str) -> str:
    return f"url_decode(replace(substring_index({path_col}, '/', -1), '+', '%2B')) AS file_name"


def _variant_elements_expr(text: str) -> str:
    """Build SQL that parses an array into variants, preserving JSON types; null if malformed.

    A variant cannot hold an object with duplicate keys, so such files use a fallback parse
    that keeps the last value of each key.
    """
    record_schema = f"struct<{', '.join(f'{name}: variant' for name in RECORD_FIELDS)}>"
    fallback_expr = f"""transform({_strict_json_array_expr(text, "string")},
        written -> to_variant_object(from_json(written, '{record_schema}')))"""
    return f"coalesce({_strict_json_array_expr(text, 'variant')}, {fallback_expr})"


def _strict_json_array_expr(text: str, element_type: str) -> str:
    """Build SQL that parses a JSON array and rejects trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an object and followed
    by a sentinel field holding the text's hash. Only a complete parse reaches the sentinel.
    """
    checksum_expr = f"string(xxhash64({text}))"
    wrapped_expr = (
        f"""concat('{{"elements":', {text}, ',"seal":"', {checksum_expr}, '"}}')"""
    )
    schema = f"struct<elements: array<{element_type}>, seal: string>"
    parsed_expr = (
        f"array(from_json({wrapped_expr}, '{schema}', {_STRICT_JSON_OPTIONS}))"
    )
    return (
        f"get(filter({parsed_expr}, parse -> parse.seal = {checksum_expr}), 0).elements"
    )


def _cast_if_type_matches_expr(name: str) -> str:
    column_type, type_pattern = RECORD_FIELDS[name]
    type_matches = f"schema_of_variant({name}) RLIKE '{type_pattern}'"
    return f"IF({type_matches}, try_cast({name} AS {column_type}), NULL)"
