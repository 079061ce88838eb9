"""Edge-case tests for reports, using small synthetic datasets with hand-calculated results."""

import math
from datetime import date

from hangarworks.jobs.load import load_warehouse
from hangarworks.plans import operations, scoring, training, updates
from hangarworks.reports.integrity import audit_integrity
from hangarworks.sources import tables
from hangarworks.sources.raw import RawFolder
from tests.fleets import aircraft, component, make_event, make_stock_line, write_fleet
from tests.support import assert_same_rows, collect_sorted_tuples


def ticket(event_id, opened, closed, **fields):
    """Build an event in 2024 from open and close times formatted as MM-DD HH:MM:SS."""
    timestamps = {
        "opened_at": f"2024-{opened}",
        "closed_at": closed and f"2024-{closed}",
    }
    return make_event(event_id, **timestamps, **fields)


def test_backlog_is_counted_at_end_of_day(spark, tmp_path):
    events = [
        ticket("at midnight", "03-01 00:00:00", "03-04 00:00:00"),
        ticket("a second early", "03-01 23:59:59", "03-03 23:59:59"),
        ticket("never closed", "03-02 00:00:00", None, status="Open"),
        ticket("no closing time", "03-01 12:00:00", None),
        ticket("times decide", "03-04 08:00:00", "03-04 08:00:00", status="Open"),
    ]
    backlog_df = operations.open_backlog_daily(
        spark, write_fleet(tmp_path, raw_events=events)
    )
    rows = collect_sorted_tuples(backlog_df)
    assert [row[1:] for row in rows if row[0] == "NTH"] == [
        (date(2024, 3, 1), 2, 0, 2, 0),
        (date(2024, 3, 2), 1, 0, 3, 0),
        (date(2024, 3, 3), 0, 1, 2, 1),
        (date(2024, 3, 4), 1, 2, 1, 1),
    ]
    assert [row[2:] for row in rows if row[0] != "NTH"] == [(0, 0, 0, 0)] * 8


def test_repair_joins_latest_stock_snapshot_as_of_open_date(spark, tmp_path):
    stock_lines = [
        make_stock_line(day="03/04/2024", available="5", backorder="3"),
        make_stock_line(day="03/04/2024", available="0", backorder="3"),
        make_stock_line(day="03/11/2024", available="4", backorder="4"),
        make_stock_line("ELV", day="03/01/2024", backorder="9"),
    ]
    events = [
        ticket(
            "before any count", "03-03 23:00:00", "03-04 01:00:00", parts_backorder="?"
        ),
        ticket(
            "on the day", "03-04 00:00:00", "03-06 00:00:00", parts_backorder="True"
        ),
        ticket("on the eve", "03-10 23:00:00", "03-13 01:00:00"),
        ticket("much later", "09-01 00:00:00", "09-01 06:00:00"),
        ticket("still open", "09-01 00:00:00", "09-09 00:00:00", status="Open"),
    ]
    raw_dir = write_fleet(tmp_path, raw_events=events, raw_inventory=stock_lines)
    assert collect_sorted_tuples(operations.stock_shortage_delays(spark, raw_dir)) == [
        ("actuator", "short", 2, 0.5, 49.0, 0.5),
        ("actuator", "stocked", 1, 0.0, 6.0, 0.0),
        ("actuator", "unknown", 1, 0.0, 2.0, None),
    ]


def test_update_batch_audit_accounts_for_every_row(spark, tmp_path):
    def make_update(batch_id, event_id, day, **fields):
        return make_event(
            event_id,
            batch_id=batch_id,
            record_loaded_at=f"2024-03-{day} 00:00:00",
            **fields,
        )

    event_updates = [
        make_update("a", "E1", 11),
        make_update("a", "E2", 12),
        make_update("a", "E3", 13),
        make_update("a", "E3", 14),
        make_update("a", "E4", 13, status="?"),
        make_update("z", "E1", "??"),
        make_update("z", "E2", 12),
        make_update("z", "E3", 13),
        make_update("z", "E4", 13),
    ]
    raw_dir = write_fleet(
        tmp_path,
        raw_events=[make_event(), make_event("E2")],
        raw_event_updates=event_updates,
    )
    assert collect_sorted_tuples(updates.update_batch_audit(spark, raw_dir)) == [
        ("a", 5, 1, 1, 1, 0, 2),
        ("z", 4, 0, 0, 1, 2, 1),
    ]


def test_capacity_sweep_rounds_up_and_breaks_score_ties(spark, tmp_path):
    late_close = "03-20 00:00:00"
    early_close = "03-09 01:00:00"
    events = [
        make_event("training", opened_at="2022-03-09 00:00:00"),
        ticket("A", "03-09 00:00:00", early_close, hours_since_overhaul="900"),
        ticket("B", "03-09 00:00:00", late_close, hours_since_overhaul="900"),
        ticket("C", "03-09 00:00:00", late_close, hours_since_overhaul="0"),
    ]
    model_terms = [("hours_since_overhaul", math.log(3), 0.0, 900.0)]
    raw_dir = write_fleet(
        tmp_path, raw_events=events, model_terms=model_terms, model_tail_terms=[]
    )
    sweep_df = scoring.capacity_sweep(spark, raw_dir).filter(
        "capacity_pct IN (1, 33, 34, 66, 67, 100)"
    )
    assert_same_rows(
        sweep_df.collect(),
        [
            (1, 1, 0.75, 0, 0.0, 0.0),
            (33, 1, 0.75, 0, 0.0, 0.0),
            (34, 2, 0.75, 1, 0.5, 0.5),
            (66, 2, 0.75, 1, 0.5, 0.5),
            (67, 3, 0.5, 2, 2 / 3, 1.0),
            (100, 3, 0.5, 2, 2 / 3, 1.0),
        ],
    )


def test_spares_demand_depends_on_component_operating_hours(spark, tmp_path):
    """Half the lifetimes are 100 hours and half 100 * e, so the Weibull shape k solves k * tanh(k / 2) = 2."""
    shape = 2.3993572805154675
    scale = 100 * ((1 + math.exp(shape)) / 2) ** (1 / shape)
    failures = [
        make_event(
            f"F{n}",
            event_type="Unscheduled",
            hours_since_overhaul=str(100 * math.e ** (n % 2)),
        )
        for n in range(10)
    ]
    raw_dir = write_fleet(
        tmp_path,
        raw_aircraft=[
            aircraft(),
            aircraft("T2", base_code="ELV", monthly_flight_hours="-5"),
        ],
        raw_components=[
            *map(component, ("C1", "C2", "C3")),
            component("C4", aircraft_tail="T2"),
            component("C5", component_class="landing_gear"),
        ],
        raw_events=[
            *failures,
            make_event("E1", component_id="C2", hours_since_overhaul="150"),
        ],
        raw_inventory=[
            make_stock_line(day="02/26/2024", available="9"),
            make_stock_line(),
            make_stock_line(),
        ],
    )

    def compute_failure_probability(hours):
        return 1 - math.exp((hours / scale) ** shape - ((hours + 40) / scale) ** shape)

    assert_same_rows(
        operations.spares_demand_outlook(spark, raw_dir).collect(),
        [
            ("ELV", "actuator", 1, 0.0, None),
            (
                "NTH",
                "actuator",
                3,
                2 * compute_failure_probability(0) + compute_failure_probability(150),
                10,
            ),
        ],
    )


def test_overlapping_tickets_do_not_double_count_downtime(spark, tmp_path):
    events = [
        ticket("over the month's end", "02-29 18:00:00", "03-01 06:00:00"),
        ticket("within it", "02-29 20:00:00", "02-29 22:00:00", priority_code="AOG"),
        ticket(
            "overlapping it", "03-01 03:00:00", "03-01 09:00:00", priority_code="AOG"
        ),
        ticket("beyond the calendar", "03-31 21:00:00", "07-01 00:00:00"),
        ticket("unclosed", "02-01 00:00:00", None, aircraft_tail="T2"),
    ]
    fleet = [aircraft(), aircraft("T2", entered_service_date="2024-03-31")]
    raw_dir = write_fleet(tmp_path, raw_aircraft=fleet, raw_events=events)
    assert collect_sorted_tuples(operations.aircraft_availability(spark, raw_dir)) == [
        ("T1", date(2024, 2, 1), "NTH", 6, 2, 690 / 696, 0),
        ("T1", date(2024, 3, 1), "NTH", 12, 6, 732 / 744, 0),
        ("T2", date(2024, 3, 1), "NTH", 0, 0, 1, 1),
    ]


def test_drift_report_compares_categorical_levels_and_distributions(spark, tmp_path):
    def make_observation(event_id, year, base_code, hours):
        fields = {
            "base_code": base_code,
            "hours_since_overhaul": hours,
            "component_age_hours": "?",
        }
        return make_event(event_id, opened_at=f"{year}-03-09 07:05:00", **fields)

    events = [
        make_observation("A", 2022, "NTH", "10"),
        make_observation("B", 2022, "NTH", "30"),
    ]
    events += [make_observation(f"C{n}", 2024, "NTH", "30") for n in range(3)] + [
        make_observation("D", 2024, "ELV", "31")
    ]
    drift_df = training.feature_drift_report(
        spark, write_fleet(tmp_path, raw_events=events)
    )
    metrics_by_feature = {
        row.feature: (row.cohort, *row[2:]) for row in drift_df.collect()
    }
    assert metrics_by_feature["base_code"] == ("test", 4, 0, 1, 0.25)
    assert metrics_by_feature["hours_since_overhaul"] == ("test", 4, 0, 1, 0.5)
    assert metrics_by_feature["component_age_hours"] == ("test", 4, 4, None, None)
    assert metrics_by_feature["month"] == ("test", 4, 0, 0, 0)


def test_integrity_audit_detects_duplicate_keys_and_orphaned_foreign_keys(
    spark, warehouse, tmp_path
):
    raw_dir = write_fleet(
        tmp_path / "raw", raw_events=[make_event(), make_event("E2", base_code="ELV")]
    )
    load_warehouse(RawFolder(spark, raw_dir), warehouse)
    northfield_df = warehouse.bases().filter("base_code = 'NTH'")
    warehouse.replace(tables.DIM_BASE, northfield_df.union(northfield_df))
    audit_rows = collect_sorted_tuples(audit_integrity(warehouse))
    assert len(audit_rows) == 16
    assert [row for row in audit_rows if row[-1]] == [
        ("dim_base", "base_code", "key", 2, 1),
        ("fact_maintenance_events", "base_code", "reference", 2, 1),
    ]
