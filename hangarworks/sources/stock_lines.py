"""Read and write the inventory feed, a headerless fixed-width text format."""

from itertools import accumulate

from pyspark.sql import DataFrame

from hangarworks.functions.dates import us_date_text
from hangarworks.functions.text import is_blank, pad_to_width, trimmed
from hangarworks.sources.extracts import Reader
from hangarworks.sources.files import create_export_writer

# The fields of a line from left to right, with their widths in characters.
FIELD_WIDTHS = {
    "base_code": 10,
    "snapshot_date": 10,
    "part_category": 24,
    "qty_available": 8,
    "qty_backorder": 8,
}


def read_stock_lines(reader: Reader, path: str, *, landed: bool = False) -> DataFrame:
    """Read one `line_text` row per line of text, or the Parquet table if `landed`."""
    if landed:
        return reader.schema("line_text string").parquet(path)
    return reader.text(path, lineSep="\n").withColumnRenamed("value", "line_text")


def parse_stock_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into trimmed fields. Fields past the end of a line are empty."""
    start_positions = accumulate(FIELD_WIDTHS.values(), initial=1)
    field_exprs = [
        f"{trimmed(f'substr(line_text, {start}, {width})')} AS {name}"
        for (name, width), start in zip(FIELD_WIDTHS.items(), start_positions)
    ]
    return lines_df.filter(f"NOT {is_blank('line_text')}").selectExpr(
        *field_exprs, "line_text"
    )


def write_stock_lines(inventory_df: DataFrame, output_dir: str) -> None:
    """Write loaded inventory in the source format, overwriting any previous export."""
    string_exprs = {name: f"string({name})" for name in FIELD_WIDTHS}
    string_exprs["snapshot_date"] = us_date_text("snapshot_date")
    padded_fields = ", ".join(
        pad_to_width(string_exprs[name], width) for name, width in FIELD_WIDTHS.items()
    )
    create_export_writer(
        inventory_df.selectExpr(f"concat({padded_fields}) AS value"), output_dir, ".txt"
    ).text(output_dir)
