"""Builders for small raw test datasets. All data is synthetic, including the malformed records."""

import csv
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hangarworks.domain import COMPONENT_CLASSES
from hangarworks.sources import extracts


def _string_fields(*names):
    return [(name, pa.string()) for name in names]


def _double_fields(*names):
    return [(name, pa.float64()) for name in names]


SCHEMAS = {
    "raw_aircraft": _string_fields(*extracts.AIRCRAFT_FIELDS),
    "raw_components": _string_fields(*extracts.COMPONENT_FIELDS),
    "raw_events": _string_fields(*extracts.EVENT_FIELDS),
    "raw_event_updates": _string_fields(*extracts.UPDATE_FIELDS),
    "raw_flight_files": _string_fields("file_name", "json_text"),
    "raw_inventory": _string_fields("line_text"),
    "bases": _string_fields("base_code", "base_name")
    + _double_fields("planned_staffing"),
    "base_aliases": _string_fields("spelling", "base_code"),
    "model_terms": _string_fields("term")
    + _double_fields("coefficient", "center", "spread"),
    "model_tail_terms": _string_fields("aircraft_tail") + _double_fields("coefficient"),
}
LOOKUPS = {
    "bases": [
        ("NTH", "Northfield", 0.9),
        ("ELV", "Élvenby", 0.6),
        ("IDLE", "Idlemoor", 0.7),
    ],
    "base_aliases": [
        ("nth", "NTH"),
        ("north field", "NTH"),
        ("elv", "ELV"),
        ("élvenby", "ELV"),
        ("idle", "IDLE"),
    ],
    "model_terms": [
        ("intercept", -0.4, None, None),
        ("component_class_actuator", 0.125, None, None),
        ("component_class_landing_gear", -0.125, None, None),
        ("base_code_ELV", 0.125, None, None),
        ("priority_code_Unknown", -0.00003, None, None),
        ("priority_code_AOG", 0.0006, None, None),
        ("month_3", 0.0, None, None),
        ("month_07", 9.0, None, None),
        ("month_11", 0.675, None, None),
        ("component_age_hours", 0.3, 5000.0, 0.0),
        ("hours_since_overhaul", 0.7, 800.0, 400.0),
        ("prior_event_count", -0.05, 0.0, 30.0),
    ],
    "model_tail_terms": [("T1", 0.25), ("T2", -1.005), ("T404", 3.0)],
}


def aircraft(tail="T1", **overrides):
    """Build a valid aircraft register row with optional field overrides."""
    return (
        dict(zip(extracts.AIRCRAFT_FIELDS, (tail, "NTH", "Heron", "2019-05-01", "40")))
        | overrides
    )


def component(key="C1", **overrides):
    """Build a valid component register row with optional field overrides."""
    return (
        dict(zip(extracts.COMPONENT_FIELDS, (key, "T1", "actuator", "2020-01-01")))
        | overrides
    )


def make_event(key="E1", **overrides):
    """Build a valid closed event with optional field overrides."""
    return {
        "event_id": key,
        "component_id": "C1",
        "aircraft_tail": "T1",
        "base_code": "NTH",
        "component_class": "actuator",
        "event_type": "Routine",
        "priority_code": "Routine",
        "status": "Closed",
        "opened_at": "2024-03-09 07:05:00",
        "closed_at": "2024-03-09 09:05:00",
        "hours_since_overhaul": "100",
        "component_age_hours": "2000",
        "duration_hours": "1.5",
        "staffing_level": "0.8",
        "parts_backorder": "False",
        "technician_id": "M1",
        "notes": "",
        "record_loaded_at": "2024-03-12 00:00:00",
    } | overrides


def make_flight_file(name, *records):
    """Build a (file name, JSON text) export from (tail, epoch milliseconds, hours) records."""
    fields = ("aircraft_tail", "month_start", "flight_hours")
    return (name, json.dumps([dict(zip(fields, record)) for record in records]))


def make_stock_line(
    base="NTH", day="03/04/2024", category="actuator", available="5", backorder="0"
):
    """Build a fixed-width inventory line."""
    return f"{base:<10}{day:<10}{category:<24}{available:<8}{backorder:<8}"


def to_epoch_millis(*datetime_parts):
    """Convert UTC datetime components to epoch milliseconds."""
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp() * 1000)


def write_table(path, name, rows):
    """Write rows (dicts, tuples or single strings) as a landed Parquet table."""
    schema = pa.schema(SCHEMAS[name])
    rows = [(row,) if isinstance(row, str) else row for row in rows]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_csv(path, rows, encoding="utf-8"):
    """Write dicts to a CSV file without using Spark."""
    with open(path, "w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(file, list(rows[0]), lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)


def write_malformed_events(folder):
    """Write CSV files in which E1, E2 and E5 are valid, and return the malformed records' text."""

    def make_csv_line(key, **overrides):
        return ",".join(make_event(key, **overrides).values())

    stale_fields = {"status": "Open", "record_loaded_at": "2024-03-10 00:00:00"}
    extra_field = make_csv_line("E1", notes="worn, cracked", **stale_fields)
    missing_field = make_csv_line("E3").rpartition(",")[0]
    unclosed_quote = "\n".join(
        [
            make_csv_line("E6", notes='"6 inch crack'),
            make_csv_line("E7"),
            make_csv_line("E8"),
        ]
    )
    unclosed_last_field = "\n".join(
        [
            make_csv_line("E1", **stale_fields | {"record_loaded_at": '"soon'}),
            make_csv_line("E9"),
        ]
    )
    files = (
        [make_csv_line("E1"), extra_field, missing_field, make_csv_line("E2")],
        [make_csv_line("E5"), unclosed_quote],
        [unclosed_last_field],
    )
    Path(folder).mkdir(exist_ok=True)
    for index, lines in enumerate(files):
        text = "\n".join([",".join(extracts.EVENT_FIELDS), *lines, ""])
        Path(folder, f"{index}.csv").write_text(text)
    return sorted([extra_field, missing_field, unclosed_quote, unclosed_last_field])


def read_landed_rows(folder, name):
    """Read a landed table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_fleet(folder, **tables):
    """Write a raw dataset, defaulting to the lookup tables, one aircraft and one component."""
    tables = (
        LOOKUPS
        | {"raw_aircraft": [aircraft()], "raw_components": [component()]}
        | tables
    )
    for name in SCHEMAS:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_empty_fleet(folder):
    """Write a raw dataset with empty source tables."""
    return write_fleet(folder, raw_aircraft=[], raw_components=[], model_tail_terms=[])


def write_edge_case_fleet(folder):
    """Write a small three-year dataset with hot keys, many ties and every kind of invalid data."""
    rng = random.Random(7)
    events = [_make_random_event(rng, f"E{n}") for n in range(700)]
    versions = [
        _make_random_event(rng, rng.choice(["E0", f"E{n}"])) for n in range(150)
    ]
    updates = [
        row | {"batch_id": rng.choice(["", "b/1=x", "b2 'é' ${x}", "b3"])}
        for row in [
            *rng.sample(events, 30),
            *(_make_random_event(rng, f"E{n * 7}") for n in range(130)),
        ]
    ]
    updates += [
        *updates[:10],
        make_event("E1", status="?", batch_id="b4"),
        events[2] | {"batch_id": "full_history_load"},
        events[3] | {"batch_id": "z"},
    ]
    return write_fleet(
        folder,
        raw_aircraft=_make_edge_case_aircraft(),
        raw_components=_make_edge_case_components(),
        raw_events=[*events, *versions, *[events[5]] * 200, *_make_edge_case_events()],
        raw_event_updates=updates,
        raw_flight_files=_make_edge_case_flight_files(rng),
        raw_inventory=_make_edge_case_stock_lines(rng),
    )


def _make_random_event(rng, key):
    opened_at = datetime(2022, 4, 1) + timedelta(
        days=3 * rng.randrange(365), hours=rng.choice([0, 7])
    )
    hours = round(rng.weibullvariate(900, 1.7), rng.choice([-2, 1]))
    closed_at = opened_at + timedelta(hours=rng.choice([0, 5, 30, 48, hours / 15]))
    loaded_at = closed_at + timedelta(days=rng.randrange(3))
    is_open = rng.random() < 0.2

    def format_timestamp(timestamp):
        return timestamp.strftime(
            rng.choice(["%F %T", "%m/%d/%Y %H:%M", "%d-%b-%Y %T"])
        )

    return make_event(
        key,
        component_id=f"C{rng.choice([1, rng.randrange(1, 25), rng.randrange(1, 25)])}",
        aircraft_tail=rng.choice(
            ["T1", "T1", "T2", "T3", "T4"] if opened_at.year < 2025 else ["T1", "T5"]
        ),
        base_code=rng.choice(
            ["NTH", " nth", "North Field\t", "ELV", "\N{NO-BREAK SPACE}ÉLVENBY"]
        ),
        event_type=rng.choice(["Unscheduled", "Scheduled", "Routine"]),
        priority_code=rng.choice(["Routine", "Priority", "AOG", "aog", None]),
        status="Open" if is_open else "Closed",
        opened_at=format_timestamp(opened_at),
        closed_at=(
            rng.choice([" ", None])
            if is_open != (rng.random() < 0.05)
            else format_timestamp(closed_at)
        ),
        hours_since_overhaul=str(hours),
        component_age_hours=rng.choice(["unk", str(hours + 1000), str(hours * 3)]),
        parts_backorder=rng.choice(["True", " FALSE", "yes"]),
        notes=rng.choice(["", "  ", "N/A", 'a "b", c\\', "two\r\nlines\n", "点検 🔧"]),
        record_loaded_at="soon" if rng.random() < 0.03 else format_timestamp(loaded_at),
    )


def _make_edge_case_aircraft():
    return [
        aircraft("T1"),
        aircraft("T1"),
        aircraft("T1", model=None),
        aircraft("T1", model="Zephyr", base_code="nth"),
        aircraft("T2", base_code="ELV", model="N/A", monthly_flight_hours="0"),
        aircraft(
            "T3", entered_service_date=" 6/1/2023 10:30", monthly_flight_hours="n. a."
        ),
        aircraft(
            "T4", entered_service_date="02-jun-2023 0:0:0", monthly_flight_hours="-5"
        ),
        aircraft("T5", base_code="ELV", model="Swift"),
        aircraft("T6 "),
        aircraft("T7", entered_service_date="0000-01-01"),
        aircraft("T8", base_code=None),
        aircraft("T9", entered_service_date="march 9, 2024"),
        aircraft("T10", entered_service_date="13/9/2023"),
        aircraft("NULL", entered_service_date="tbd"),
        dict.fromkeys(extracts.AIRCRAFT_FIELDS),
    ]


def _make_edge_case_components():
    return [
        *(
            component(
                f"C{n}",
                aircraft_tail=f"T{1 + n % 5}",
                component_class=COMPONENT_CLASSES[n % 4],
            )
            for n in range(1, 28)
        ),
        component("C2", aircraft_tail="T3", component_class="landing_gear"),
        component("C3", aircraft_tail="T7"),
        component("C90", aircraft_tail="T7"),
        component("C91", aircraft_tail="T6"),
        component("C92", component_class="Actuator", install_date="?"),
        component("C93", install_date="2023-02-29"),
        dict.fromkeys(extracts.COMPONENT_FIELDS),
    ]


def _make_edge_case_events():
    return [
        dict.fromkeys(extracts.EVENT_FIELDS),
        *(
            make_event(f"F{n}", **{field: "?"})
            for n, field in enumerate(extracts.EVENT_FIELDS)
        ),
        *(
            make_event(f"G{n}", **{field: "#N/A"})
            for n, field in enumerate(extracts.EVENT_FIELDS)
        ),
        make_event("H1", aircraft_tail="T7", component_id="C90"),
        make_event("H2", component_id="C90"),
        make_event("H3", hours_since_overhaul="-0.1"),
        make_event("H4", hours_since_overhaul="1e999"),
        make_event("H5", closed_at="03/09/2024 07:04"),
        make_event(
            "H6", opened_at="2024-03-10 02:30:00", closed_at="2024-03-12 02:30:01"
        ),
        make_event(
            "H7", opened_at="2024-11-02 01:30:00", closed_at="2024-11-04 01:30:00"
        ),
        make_event(
            "H8", opened_at="2024-07-01 00:00:00", closed_at="2024-07-01 00:00:00"
        ),
        make_event(
            "H9", opened_at="2025-01-01 00:00:00", closed_at="2031-01-01 00:00:00"
        ),
        make_event(
            "H9",
            opened_at="1999-01-01 00:00:00",
            record_loaded_at="1999-01-01 00:00:00",
        ),
        *(make_event("TIE", notes=notes) for notes in ("a", "～", "🔧", None)),
        *(
            make_event(key)
            for key in (" ", "E1 ", "e1", "#1", "～", "🔧", "it's \\ ${x}")
        ),
    ]


def _make_edge_case_flight_files(rng):
    def make_records(tail):
        months = [
            (year, month) for year in (2022, 2023, 2024) for month in range(1, 13)
        ]
        return [
            (tail, to_epoch_millis(*month, 1), rng.randrange(900) / 10)
            for month in rng.sample(months, 25)
        ]

    valid_json = make_flight_file("t2.json", *make_records("T2"))[1]
    june_ms = to_epoch_millis(2023, 6, 1)
    return [
        make_flight_file("t1.json", *make_records("T1"), *[("T1", june_ms, 12.5)] * 40),
        ("t2.json", valid_json),
        ("t2 again.json", f"\n {valid_json}\n"),
        make_flight_file(
            "edges.json",
            ("T3", june_ms - 1, 0),
            ("T3", june_ms, -0.0),
            ("T3", june_ms, 0.0),
        ),
        make_flight_file(
            "early.json", ("T5", -1, 1e2), ("T4", to_epoch_millis(2021, 1, 1), 0)
        ),
        make_flight_file(
            "bad.json",
            ("T7", june_ms, 1),
            ("t1", june_ms, 1),
            ("T1", None, -1),
            ("T1", None, 1),
        ),
        make_flight_file(
            "types.json", (1, june_ms, 1), ("T1", str(june_ms), 1), ("T1", june_ms, "1")
        ),
        make_flight_file(
            "more types.json",
            ("T1", float(june_ms), 1),
            ("T1", june_ms, True),
            ("T1", [], 1),
        ),
        (
            "strays.json",
            json.dumps([7, None, [], {}, json.dumps(json.loads(valid_json)[0])]),
        ),
        ("cut.json", valid_json[:-30]),
        ("text+after it.json", valid_json + " x"),
        ("two.json", valid_json + valid_json),
        ("comma.json", valid_json[:-1] + ",]"),
        ("quotes.json", valid_json.replace('"', "'")),
        ("object.json", json.dumps(json.loads(valid_json)[0])),
        ("null.json", "null"),
        ("no bytes.json", ""),
        ("none.json", "[ ]"),
    ]


def _make_edge_case_stock_lines(rng):
    def make_random_line():
        day = datetime(2022, 9, 5) + timedelta(
            weeks=rng.randrange(0, 120, 4), days=rng.choice([0, 0, 6])
        )
        return make_stock_line(
            rng.choice(["NTH", "Élvenby", "\telv"]),
            f"{day.month}/{day.day}/{day.year}",
            rng.choice([*COMPONENT_CLASSES[:3], "dichtsätze 🔧", "", "N/A"]),
            str(rng.randrange(-2, 9)),
            str(rng.randrange(6)),
        )

    return [
        *(make_random_line() for _ in range(250)),
        *[make_stock_line()] * 3,
        *(
            make_stock_line(available=text)
            for text in ("+7", "    0031", "12.0", "", "1_0", "- 1")
        ),
        *(
            make_stock_line(day=text)
            for text in ("02/30/2024", "2024-03-04", "3/4/24", "")
        ),
        make_stock_line(base="NOWHERE", day="?"),
        make_stock_line() + "ignored",
        make_stock_line()[:53],
        make_stock_line()[:30],
        " " * 60 + "x",
        "",
        " \t\N{NO-BREAK SPACE}",
    ]
