"""Tests for each analysis against hand-computed results, using synthetic rows with boundary values, ties and nulls."""

import itertools
from datetime import date, datetime

import pytest

from forecourt.ready_made import QUERIES
from tests.support import assert_same_rows, write_tables

M = 1_000_000
_ticket_numbers = itertools.count()


def parse_timestamp(text):
    """Parse an ISO timestamp, defaulting the year to 2025 if omitted."""
    return text and datetime.fromisoformat(text if text[4] == "-" else f"2025-{text}")


def parse_date(text) -> date:
    return text and parse_timestamp(text).date()


def make_sale(vin="V", customer=1, model="A", on="01-01", price="1", entered=None):
    return vin, customer, model, parse_date(on), price, parse_timestamp(entered)


def ticket(on, vin="V", customer=1, model="A", kind="FIX", number=None, entered=None):
    return (
        number or f"N{next(_ticket_numbers)}",
        vin,
        customer,
        model,
        parse_date(on),
        kind,
        parse_timestamp(entered),
    )


def tickets(count, on, vin="V"):
    return [ticket(on, vin) for _ in range(count)]


def version(
    record_id, address, made, customer=1, province="P", file="f", ingested="06-01"
):
    return (
        record_id,
        customer,
        address,
        "C",
        province,
        parse_timestamp(made),
        file,
        parse_timestamp(ingested),
    )


def current(record_id, customer=1, address="a", made="01-02", province="P"):
    return record_id, customer, address, "C", province, parse_timestamp(made), None


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test's name on the given tables and checks its rows."""

    def assert_query_result(expected, where="true", **tables):
        query = QUERIES[request.node.name.removeprefix("test_")]
        assert_same_rows(
            query(spark, write_tables(tmp_path, **tables)).filter(where), expected
        )

    return assert_query_result


def test_sales_rollup(check):
    grouping_sets = [
        (0, "LOW", True),
        (1, "LOW", False),
        (2, None, True),
        (3, None, False),
    ]
    year_groups = [
        (0, 2025, "arena", 1, 100),
        (0, None, "ARÉNA", 1, 150),
        (4, None, "ARÉNA", 2, 250),
    ]
    check(
        [
            (
                year_bit + grouping_bits,
                year,
                price_class,
                model if by_model else None,
                units,
                total * M,
                1,
            )
            for grouping_bits, price_class, by_model in grouping_sets
            for year_bit, year, model, units, total in year_groups
        ],
        sales_raw=[
            make_sale("V", 1, "arena", price="100.000.000"),
            make_sale("W", 1, "ARÉNA", None, "150.000.000"),
        ],
    )


def test_sales_trend(check):
    check(
        [
            ("A", "2024-11", 1, 10, 10, None, None),
            ("A", "2024-12", 1, 0, 10, -10, None),
            *(("A", f"2025-{month:02d}", 0, 0, 0, 0, None) for month in range(1, 11)),
            ("A", "2025-11", 1, 15, 15, 15, 0.5),
        ],
        sales_raw=[
            make_sale(on="2024-11-30", price="10"),
            make_sale(on="2024-12-01", price=None),
            make_sale(on="11-01", model="a", price="15"),
            make_sale(on=None),
        ],
    )


def test_top_models_by_province(check):
    sales = [
        (1, "D", "1"),
        (None, "d", "1"),
        (9, "C", "5"),
        (1, "B", "3"),
        (1, "A", "3"),
        (2, "B", None),
    ]
    rankings = [
        ("-", 1, "D", 2, 2),
        ("-", 2, "C", 1, 5),
        ("-", 3, "A", 1, 3),
        ("Bali", 1, "B", 1, 0),
    ]
    check(
        [(2025, *ranking) for ranking in rankings],
        sales_raw=[
            make_sale("V", customer, model, price=price)
            for customer, model, price in sales
        ],
        customer_addresses=[current(1, 1, province=""), current(2, 2, province="Bali")],
    )


def test_sales_by_buyer_group(check):
    check(
        [
            (2026, "UNDER_30", 1, 0, 0, 0, 250 * M - 1),
            (2026, "30_TO_44", 0, 1, 0, 0, 400 * M),
            (None, "CORPORATE", 0, 0, 1, 0, 400 * M + 1),
            (2025, "AGE_UNKNOWN", 0, 0, 0, 1, 100 * M - 1),
            (2024, "60_PLUS", 1, 0, 0, 0, 100 * M),
            (2025, "NO_CUSTOMER", 0, 0, 0, 1, 0),
        ],
        customers_raw=[
            (1, "Ani", "1996-02-29", None),
            (2, "pt X", None, None),
            (3, "Budi", "1914-01-01", None),
        ],
        sales_raw=[
            make_sale(on="2026-02-28", price="249.999.999"),
            make_sale(on="2026-03-01", price="400.000.000"),
            make_sale(customer=2, on=None, price="400.000.001"),
            make_sale(customer=3, price="99.999.999"),
            make_sale(customer=3, on="2024-12-31", price="100.000.000"),
            make_sale(customer=9, price=None),
        ],
    )


def test_revenue_concentration(check):
    purchases = [(2, "30"), (1, "10"), (1, "20"), (3, "40"), (4, "free"), (None, "99")]
    check(
        [(3, 40, 1, 40, 0.4), (1, 30, 2, 70, 0.7), (2, 30, 3, 100, 1.0)],
        sales_raw=[
            make_sale(customer=customer, price=price) for customer, price in purchases
        ],
    )


def test_repurchase_flows(check):
    purchases = [
        (1, "b", "01-01"),
        (1, "A", "01-01"),
        (1, "a", "01-11"),
        (2, "B", "01-01"),
        (2, "A", "01-22"),
    ]
    check(
        [("B", "A", 2, 2, 15.5)],
        sales_raw=[make_sale("V", *purchase) for purchase in purchases],
    )


def test_customer_overview(check):
    check(
        [
            (
                1,
                "Ani",
                "INDIVIDUAL",
                "C",
                "P",
                2,
                5,
                parse_date("01-01"),
                parse_date("01-01"),
                3,
                1,
                parse_date("02-01"),
            ),
            (2, "PT X", "CORPORATE", None, None, 0, 0, None, None, 0, 0, None),
        ],
        customers_raw=[(1, " Ani ", None, None), (2, "PT X", None, None)],
        sales_raw=[
            make_sale(price="5"),
            make_sale(on=None, price=None),
            make_sale(customer=9),
        ],
        after_sales_raw=[ticket("02-01", "v"), ticket(None), ticket("01-15", None)],
        customer_addresses=[current(1)],
    )


def test_orphan_references(check):
    check(
        [(8, 1, 0, 0, True), (9, 0, 1, 2, False)],
        customers_raw=[(1, "Ani", None, None)],
        customers_load=[(1, 8, "Budi", None, None), (2, 8, "Budi", None, None)],
        sales_raw=[make_sale(customer=customer) for customer in (8, 8, 1, None)],
        after_sales_raw=[
            ticket(None, customer=9, number="T"),
            ticket(None, customer=7, number="t", entered="01-02"),
        ],
        customer_addresses=[current(1, 9), current(2, 9)],
    )


def test_vehicle_service_summary(check):
    check(
        [
            ("V", 2, 5, parse_date("01-10"), parse_date("01-30"), 0, 20),
            ("W", 1, 0, parse_date("03-01"), None, None, None),
            ("V ", 0, 1, None, parse_date("02-01"), None, None),
        ],
        sales_raw=[
            make_sale("v", on="01-10"),
            make_sale(on=None),
            make_sale("W", on="03-01"),
            make_sale(None),
        ],
        after_sales_raw=[
            *map(ticket, ["01-01", "01-10", "01-10", "01-30", None]),
            ticket("02-01", "V "),
        ],
    )


def test_ticket_owner_check(check):
    visits = [
        ("01-09", "V", 1),
        ("01-10", "V", 1),
        ("02-01", "v", 3),
        ("02-05", "V", None),
        (None,),
        ("03-01", "U"),
    ]
    resales = [
        make_sale("V", 2, on="02-01", entered="02-02"),
        make_sale("V", 3, on="02-01"),
    ]
    check(
        [
            ("a", 1, None, None, "before_sale"),
            ("b", 1, 1, parse_date("01-10"), "buyer"),
            ("c", 3, 2, parse_date("02-01"), "other_customer"),
            ("d", None, 2, parse_date("02-01"), "unknown"),
            ("e", 1, None, None, "incomplete"),
            ("f", 1, None, None, "never_sold"),
        ],
        sales_raw=[make_sale(on="01-10"), *resales, make_sale("U", on=None)],
        after_sales_raw=[
            ticket(*visit, number=number) for number, visit in zip("abcdef", visits)
        ],
    )


def test_service_retention_cohorts(check):
    check(
        [("2023-01", 0, 2, 1, 2, 0.5), ("2023-01", 1, 2, 1, 1, 0.5)],
        sales_raw=[
            make_sale(on="2023-01-31"),
            make_sale(on="2023-06-01"),
            make_sale("W", on="2023-01-01"),
        ],
        after_sales_raw=list(
            map(ticket, ["2023-01-30", "2023-01-31", "2024-01-30", "2024-01-31"])
        ),
    )


def test_overdue_service_list(check):
    check(
        [("V", parse_date("07-04"), 181, 1, "Ani", "-")],
        customers_raw=[(1, "Ani", None, None)],
        sales_raw=[make_sale(on="07-04")],
        after_sales_raw=[
            ticket("07-04", "v", 2),
            ticket("2026-01-01"),
            ticket("07-05", "W"),
        ],
    )


def test_repeat_visit_rates(check):
    repairs = [*tickets(2, "01-01"), ticket("01-31", "v", 2, None), ticket("03-03")]
    check(
        [("A", "FIX", 3, 0, 0.0), (None, "FIX", 1, 1, 1.0), ("A", "RTN", 1, 0, 0.0)],
        after_sales_raw=[*repairs, ticket("01-02", kind=" rtn")],
    )


def test_rolling_service_priority(check):
    check(
        [
            ("V", parse_date("2022-01-01"), 4, "LOW"),
            ("V", parse_date("2022-12-31"), 5, "MED"),
            ("V", parse_date("2023-01-01"), 11, "HIGH"),
        ],
        after_sales_raw=[
            *tickets(4, "2022-01-01"),
            ticket("2022-12-31", "v"),
            *tickets(10, "2023-01-01"),
        ],
    )


def test_priority_transitions(check):
    transitions = [(2024, "MED", "NONE", 0.5), (2024, "MED", "HIGH", 0.5)]
    transitions += [(2025, "NONE", "LOW", 1), (2025, "HIGH", "NONE", 1)]
    frequent_visits = [*tickets(10, "2023-05-01", "W"), *tickets(11, "2024-05-01", "W")]
    check(
        [(*transition, 1, share) for *transition, share in transitions],
        after_sales_raw=[*tickets(5, "2023-12-31"), ticket("01-01"), *frequent_visits],
    )


def test_workshop_daily_load(check):
    daily_loads = [
        ("01-01", 1, 1, 1),
        ("01-07", 2, 3, 2),
        ("01-14", 1, 4, 0),
        ("01-29", 1, 4, 1),
    ]
    visits = [
        ("01-01", "V"),
        ("01-07", "W"),
        ("01-07", "v"),
        ("01-14", None),
        ("01-29", "X"),
        (None, "V"),
    ]
    check(
        [
            ("FIX", parse_date(day), count, rolling_count / 28, vehicles)
            for day, count, rolling_count, vehicles in daily_loads
        ],
        after_sales_raw=[ticket(*visit) for visit in visits],
    )


def test_address_table_drift(check):
    created_at = parse_timestamp("01-02")
    drifted = [current(2, made=None), current(3, made="01-03"), current(4, 1, None)]
    check(
        [
            (1, "missing", None, created_at),
            (2, "stale", None, created_at),
            (3, "ahead", parse_timestamp("01-03"), created_at),
            (4, "edited", created_at, created_at),
            (6, "no_history", created_at, None),
        ],
        customer_addresses_raw=[
            version(record_id, "a", "01-02") for record_id in range(1, 6)
        ],
        customer_addresses=[*drifted, current(5), current(6)],
    )


def test_address_validity_periods(check):
    periods = [
        (1, "a", "01-01", "01-03"),
        (2, "x", "01-03", "01-04"),
        (3, "a", "01-04", None),
    ]
    history = [("a", "01-01"), ("a", "01-02"), ("b", "01-03"), ("a", "01-04")]
    check(
        [
            (
                1,
                number,
                1,
                address,
                "C",
                "P",
                parse_timestamp(start),
                parse_timestamp(end),
            )
            for number, address, start, end in periods
        ],
        customer_addresses_raw=[
            *(version(1, *fields) for fields in history),
            version(1, "x", "01-03", ingested="06-02"),
        ],
    )


def test_late_address_versions(check):
    second_batch = [
        version(*fields, file="h", ingested="06-02")
        for fields in [(1, "a", "01-02")] * 2 + [(2, "c", "01-01")]
    ]
    first_batch = [
        version(1, "a", "01-02"),
        version(1, "old", "01-01"),
        version(1, "b", "01-03", file="g"),
    ]
    check(
        [
            ("f", parse_timestamp("06-01"), 2, 1, 0, 0),
            ("g", parse_timestamp("06-01"), 1, 1, 0, 0),
            ("h", parse_timestamp("06-02"), 3, 1, 2, 2),
        ],
        customer_addresses_raw=first_batch + second_batch,
    )


def test_province_moves(check):
    first_record_changes = [
        ("2024-01-01", 1, "P"),
        ("01-01", 1, "Q"),
        ("02-01", 1, ""),
        ("03-01", 1, "R"),
        ("04-01", 2, "S"),
    ]
    second_record_versions = [
        version(2, "a", "01-01"),
        version(2, "a", "02-01", province="Q"),
    ]
    check(
        [(2025, "P", "Q", 2, 1)],
        customer_addresses_raw=[
            *(version(1, "a", *change) for change in first_record_changes),
            *second_record_versions,
        ],
    )


def test_ticket_address_as_of(check):
    reassigned_versions = [
        version(2, "b", "01-05 23:59"),
        version(2, "b", "01-10 12:00", customer=2),
    ]
    check(
        [
            ("2024-12-31", 1, parse_date("2024-12-31"), None, None, None, None),
            ("01-05", 1, parse_date("01-05"), 2, "b", "C", "P"),
            ("01-10", 1, parse_date("01-10"), 1, "a", "C", "P"),
        ],
        customer_addresses_raw=[version(1, "a", "01-01"), *reassigned_versions],
        after_sales_raw=[
            ticket(day, number=day) for day in ("2024-12-31", "01-05", "01-10")
        ],
    )


def test_raw_column_profile(check):
    check(
        [
            ("customers_raw", "id", 3, 0, 3, 1, None, None),
            ("customers_raw", "name", 3, 0, 2, 2, 0, 2),
            ("customers_raw", "dob", 3, 1, 2, 1, 2, 2),
            ("customers_raw", "created_at", 3, 3, 0, 0, None, None),
            ("sales_raw", "price", 0, 0, 0, 0, 0, None),
        ],
        where="table_name = 'customers_raw' OR column_name = 'price'",
        customers_raw=[
            (1, "é🚗", "  ", None),
            (2, "é🚗", "", None),
            (3, "É🚗", None, None),
        ],
    )


def test_sales_reconciliation(check):
    check(
        [("2025-01", 3, 20, 2, 10, 1, 10, 1), (None, 1, 0, 1, 0, 0, 0, 1)],
        sales_raw=[
            make_sale("V", price="10"),
            make_sale("v", price="10"),
            make_sale("W", price="free"),
            make_sale(on=None, price=None),
        ],
    )


def test_surviving_sale_duplicates(check):
    duplicates = [
        make_sale(price="1.000"),
        make_sale(price="1.000"),
        make_sale("v", price="1000"),
        make_sale(model="B", price=None),
    ]
    check(
        [("V", 1, parse_date("01-01"), 3, 1, 1000)],
        sales_raw=[*duplicates, make_sale("W", None), make_sale("W", None, price="2")],
    )


def test_price_text_audit(check):
    prices = [
        None,
        "  ",
        "007",
        "9" * 20,
        " 1.000 ",
        "1500.50",
        "-5",
        "1.500,50",
        "1234.567",
    ]
    check(
        [
            ("missing", 2, 1, 1, 0, 0),
            ("plain", 2, 1, 0, 7, 7),
            ("dotted", 1, 0, 0, 1000, 1000),
            ("cents", 1, 0, 0, 150050, 150050),
            ("negative", 1, 1, 0, None, None),
            ("comma", 1, 0, 0, 1500, 1500),
            ("other", 1, 0, 0, 1234567, 1234567),
        ],
        sales_raw=[make_sale(price=price) for price in prices],
    )


def test_birth_date_audit(check):
    raw_dobs = [
        " ",
        "1/1/1900",
        "2001-02-29",
        "2025-01-02",
        "12/11/1990",
        "13/11/1990",
        "11/11/1990",
        "2025-01-01",
    ]
    status_counts = {
        "missing": 1,
        "placeholder": 1,
        "unreadable": 1,
        "after_registration": 1,
        "ambiguous": 1,
        "ok": 3,
    }
    check(
        [("INDIVIDUAL", *status_count) for status_count in status_counts.items()]
        + [("CORPORATE", "ok", 1)],
        customers_raw=[
            *(
                (n, "Ani", dob, parse_timestamp("01-01"))
                for n, dob in enumerate(raw_dobs)
            ),
            (9, "PT X", "2999-1-1", None),
        ],
    )


def test_discarded_ticket_corrections(check):
    check(
        [
            ("T1", "customer_id", "1", None),
            ("T1", "service_date", "2025-01-01", "2025-01-03"),
        ],
        after_sales_raw=[
            ticket("01-01", "V", 1, "A", " fix", "T1", None),
            ticket("01-02", "W", 5, "B", "RTN", "t1", "01-02"),
            ticket("01-03", "v", None, "Á", "FIX", "t1", "01-03"),
        ],
    )


def test_recording_delay(check):
    check(
        [("ticket", "2025-01", 4, 2, 1, 30, 30), ("sale", "2024-12", 1, 1, 1, 1, 1)],
        sales_raw=[
            make_sale(on="2024-12-31", entered="01-01"),
            make_sale(on=None, entered="01-01"),
        ],
        after_sales_raw=[
            ticket("01-30", entered=created_at)
            for created_at in ("01-29", "01-31 23:59", "02-01", "03-01", None)
        ],
    )


def test_price_outliers(check):
    check(
        [
            ("e", 1, "A", parse_date("01-01"), 121, 100, 0),
            ("f", 1, "A", parse_date("01-01"), 79, 100, 0),
        ],
        sales_raw=[
            make_sale(vin, price=str(price))
            for vin, price in zip("abcdefg", [100, 100, 100, 120, 121, 79, 0])
        ],
    )
