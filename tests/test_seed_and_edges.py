"""Golden results on an invented ledger of a theatre and on an edge-case ledger built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake import schemas
from ledgerlake.plans import gold, silver
from ledgerlake.operators.aggregates import summarise

D = dt.date
T0 = dt.datetime(2024, 1, 1)


def theatre_posting_types(spark, extra=()):
    """Made up for the test: what a theatre books; one type is retired."""
    rows = [(1, "TICKETS", "Tickets sold at the door", True, T0, T0), (3, "BAR", "Drinks in the interval", True, T0, T0),
            (5, "PROGRAMME", "Printed programmes", False, T0, T0), *extra]
    return spark.createDataFrame(rows, schemas.POSTING_TYPE)


def theatre_cost_centres(spark, extra=()):
    """Made up for the test: where a theatre books; one place is closed."""
    rows = [(1, "ROOF", "Roof terrace", "Garden", True, T0, T0), (2, "HALL", "Great hall", "Stage", True, T0, T0),
            (3, "CELLAR", "Cellar stage", "Stage", True, T0, T0), (5, "TOUR", "Touring van", "Travel", True, T0, T0),
            (6, "TENT", "Summer tent", "Fair", False, T0, T0), *extra]
    return spark.createDataFrame(rows, schemas.COST_CENTRE)


def facts(spark, rows):
    """Facts from (id, date, posting type, cost centre, amount, currency); stamps at the date."""
    full = [(i, d, p, c, a, cur, f"entry {i}", dt.datetime(d.year, d.month, d.day),
             dt.datetime(d.year, d.month, d.day)) for i, d, p, c, a, cur in rows]
    return spark.createDataFrame(full, schemas.JOURNAL_ENTRY)


SEASON = [
    (1, D(2031, 9, 4), 1, 2, 640.0, "CHF"), (2, D(2031, 9, 4), 1, 3, 85.5, "CHF"), (3, D(2031, 9, 4), 3, 1, 212.25, "CHF"),
    (4, D(2031, 9, 5), 1, 2, -40.0, "CHF"), (5, D(2031, 9, 6), 3, 5, 19.0, "SEK"), (6, D(2031, 9, 6), 3, 5, None, "SEK"),
]


def summary_rows(df):
    return {(r.department, r.posting_type_code, r.posting_type_description, r.currency_code,
             r.journal_date): (r.entry_count, r.total_amount, r.avg_amount, r.min_amount, r.max_amount)
            for r in df.collect()}


def test_season_gold(spark):
    pts, ccs, je = theatre_posting_types(spark), theatre_cost_centres(spark), facts(spark, SEASON)
    assert silver.silver_posting_type(pts).count() == 2
    assert silver.silver_cost_centre(ccs).count() == 4
    enriched = silver.journal_entry_enriched(je, pts, ccs)
    assert enriched.count() == silver.silver_journal_entry(je).count() == 5
    assert enriched.where(F.col("posting_type_code").isNull() | F.col("department").isNull()).count() == 0
    summary = gold.journal_summary(enriched)
    tickets, drinks = ("TICKETS", "Tickets sold at the door"), ("BAR", "Drinks in the interval")
    assert summary_rows(summary) == {
        ("Stage", *tickets, "CHF", D(2031, 9, 4)): (2, 725.5, 362.75, 85.5, 640.0),
        ("Stage", *tickets, "CHF", D(2031, 9, 5)): (1, -40.0, -40.0, -40.0, -40.0),
        ("Garden", *drinks, "CHF", D(2031, 9, 4)): (1, 212.25, 212.25, 212.25, 212.25),
        ("Travel", *drinks, "SEK", D(2031, 9, 6)): (1, 19.0, 19.0, 19.0, 19.0)}
    control = {r.currency_code: (r.entry_count, r.total_amount) for r in gold.currency_control_totals(summary).collect()}
    assert control["CHF"][0] == 4 and math.isclose(control["CHF"][1], 897.75) and control["SEK"] == (1, 19.0)


EDGE_DATE = D(2024, 5, 1)
EDGE_FACTS = [
    (101, EDGE_DATE, 1, 2, 100.00, "GBP"), (102, EDGE_DATE, 1, 3, 50.00, "GBP"),
    (103, EDGE_DATE, 1, 2, -30.00, "GBP"), (104, EDGE_DATE, 1, 2, None, "GBP"),
    (105, EDGE_DATE, 1, 2, 0.00, "USD"), (106, EDGE_DATE, 5, 1, 10.00, "GBP"),
    (107, EDGE_DATE, 99, 1, 20.00, "GBP"), (108, EDGE_DATE, None, 1, 60.00, "GBP"),
    (109, EDGE_DATE, 3, 6, 1.00, "GBP"), (110, EDGE_DATE, 3, 99, 2.00, "GBP"),
    (111, EDGE_DATE, 3, None, 3.00, "GBP"), (112, EDGE_DATE, 3, 7, 6.00, "GBP"),
    (113, EDGE_DATE, 6, 5, 7.00, None),
]
EDGE_PT = [(6, "NODESC", None, True, T0, T0)]
EDGE_CC = [(7, "CC007", "Unassigned", None, True, T0, T0)]

EDGE_GOLD = {
    ("Stage", "TICKETS", "Tickets sold at the door", "GBP", EDGE_DATE): (3, 120.0, 40.0, -30.0, 100.0),
    ("Stage", "TICKETS", "Tickets sold at the door", "USD", EDGE_DATE): (1, 0.0, 0.0, 0.0, 0.0),
    ("Garden", None, None, "GBP", EDGE_DATE): (3, 90.0, 30.0, 10.0, 60.0),
    (None, "BAR", "Drinks in the interval", "GBP", EDGE_DATE): (4, 12.0, 3.0, 1.0, 6.0),
    ("Travel", "NODESC", None, None, EDGE_DATE): (1, 7.0, 7.0, 7.0, 7.0),
}


def edge_inputs(spark, cc_extra=()):
    return (facts(spark, EDGE_FACTS), theatre_posting_types(spark, EDGE_PT),
            theatre_cost_centres(spark, tuple(EDGE_CC) + tuple(cc_extra)))


@pytest.mark.parametrize("exact_cents", [False, True])
def test_edge_gold(spark, exact_cents):
    je, pts, ccs = edge_inputs(spark)
    got = summary_rows(gold.journal_summary(silver.journal_entry_enriched(je, pts, ccs),
                                            exact_cents=exact_cents))
    assert got == EDGE_GOLD


def test_duplicate_active_row_fans_out(spark):
    dup = (5, "TOUR", "Touring van", "Travel", True, T0, T0)
    je, pts, ccs = edge_inputs(spark, cc_extra=(dup,))
    got = summary_rows(gold.journal_summary(silver.journal_entry_enriched(je, pts, ccs)))
    assert got[("Travel", "NODESC", None, None, EDGE_DATE)][:2] == (2, 14.0)


def test_no_facts_give_no_rows(spark):
    je = spark.createDataFrame([], schemas.JOURNAL_ENTRY)
    enriched = silver.journal_entry_enriched(je, theatre_posting_types(spark), theatre_cost_centres(spark))
    assert gold.journal_summary(enriched).count() == 0


def test_null_flag_dropped(spark):
    pts = theatre_posting_types(spark).withColumn(
        "is_active", F.when(F.col("posting_type_id") == 1, F.lit(None)).otherwise(F.col("is_active")))
    assert sorted(r[0] for r in silver.silver_posting_type(pts).select("posting_type_id").collect()) == [3]


def test_nan_amount(spark):
    rows = [(1, EDGE_DATE, 1, 1, float("nan"), "GBP"), (2, EDGE_DATE, 1, 1, 5.0, "GBP"),
            (3, EDGE_DATE, 1, 1, 1.005, "GBP")]
    je = facts(spark, rows)
    enriched = silver.journal_entry_enriched(je, theatre_posting_types(spark), theatre_cost_centres(spark))
    plain = gold.journal_summary(enriched).collect()[0]
    assert plain.entry_count == 3 and math.isnan(plain.total_amount) and math.isnan(plain.max_amount)
    assert plain.min_amount == 1.005
    exact = gold.journal_summary(enriched, exact_cents=True).collect()[0]
    assert exact.entry_count == 3
    assert exact.total_amount == 6.01 and exact.max_amount == 5.0 and exact.min_amount == 1.01
    assert math.isclose(exact.avg_amount, 6.01 / 2)


def test_cents_half_away_from_zero(spark):
    values = [1.005, -1.005, 2.675, 0.125, -0.015, 0.001, 1234567.895]
    df = spark.createDataFrame([(EDGE_DATE, v) for v in values], "journal_date date, amount double")
    got = {r.journal_date: r.total_amount for r in summarise(df, ["journal_date"], exact_cents=True).collect()}
    assert math.isclose(got[EDGE_DATE], 1.01 - 1.01 + 2.68 + 0.13 - 0.02 + 0.0 + 1234567.90)


def test_label_variants_fold_case_space_accents(spark):
    from ledgerlake.plans.quality import label_variants
    rows = [("Finance", "GBP", 1.0), ("finance", "GBP", 2.0), (" Finance  ", "gbp", 4.0),
            ("Opérations", "USD ", 8.0), ("Operations", "USD", 16.0), ("Sales", "EUR", 32.0),
            (None, "EUR", 64.0), ("Customer  Care", None, 128.0), ("Customer Care", "EUR", 256.0)]
    df = spark.createDataFrame(rows, "department string, currency_code string, amount double")
    got = {(r.label_kind, r.folded_label, r.label): (r.entry_rows, r.total_amount)
           for r in label_variants(df).collect()}
    assert got == {
        ("department", "finance", "Finance"): (1, 1.0),
        ("department", "finance", "finance"): (1, 2.0),
        ("department", "finance", " Finance  "): (1, 4.0),
        ("department", "operations", "Opérations"): (1, 8.0),
        ("department", "operations", "Operations"): (1, 16.0),
        ("department", "customer care", "Customer  Care"): (1, 128.0),
        ("department", "customer care", "Customer Care"): (1, 256.0),
        ("currency_code", "gbp", "GBP"): (2, 3.0),
        ("currency_code", "gbp", "gbp"): (1, 4.0),
        ("currency_code", "usd", "USD "): (1, 8.0),
        ("currency_code", "usd", "USD"): (1, 16.0),
    }


def test_department_month_movement_with_gap_and_null_department(spark):
    from ledgerlake.plans.gold import department_month_movement
    rows = [("Sales", "GBP", D(2024, 1, 5), 10.0), ("Sales", "GBP", D(2024, 1, 20), 5.0),
            ("Sales", "GBP", D(2024, 2, 1), 4.0), ("Sales", "GBP", D(2024, 4, 1), 7.0),
            (None, "GBP", D(2024, 1, 1), 1.0), (None, "GBP", D(2024, 2, 29), -1.0)]
    df = spark.createDataFrame(rows, "department string, currency_code string, journal_date date, amount double")
    got = {(r.department, r.journal_month): (r.entry_count, r.net_amount, r.previous_entry_count,
                                             r.previous_net_amount, r.entry_count_change, r.net_amount_change)
           for r in department_month_movement(df).collect()}
    assert got == {
        ("Sales", D(2024, 1, 1)): (2, 15.0, None, None, 2, 15.0),
        ("Sales", D(2024, 2, 1)): (1, 4.0, 2, 15.0, -1, -11.0),
        ("Sales", D(2024, 4, 1)): (1, 7.0, None, None, 1, 7.0),
        (None, D(2024, 1, 1)): (1, 1.0, None, None, 1, 1.0),
        (None, D(2024, 2, 1)): (1, -1.0, 1, 1.0, 0, -2.0),
    }


def test_label_variants_beyond_common_accents(spark):
    """Letters, combining accents and spaces that no list of accents covers."""
    from ledgerlake.plans.quality import label_variants
    labels = ["\u0141\u00f3d\u017a", "lodz", "Ope\u0301ra", "opera", "a\u00a0b", "A b", "alone", None]
    df = spark.createDataFrame([(x, "GBP", 1.0) for x in labels], "department string, currency_code string, amount double")
    got = {}
    for r in label_variants(df).collect():
        got.setdefault(r.folded_label, set()).add(r.label)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, [labels[:2], labels[2:4], labels[4:6]]))


def test_an_infinite_amount_shows_in_exact_totals(spark):
    from ledgerlake.operators.aggregates import summarise
    rows = [("a", float("inf")), ("a", 2.0), ("b", float("nan")), ("b", 3.0), ("c", None)]
    got = summarise(spark.createDataFrame(rows, "k string, amount double"), ["k"], exact_cents=True)
    inf = float("inf")
    assert sorted(map(tuple, got.collect())) == [
        ("a", 2, inf, inf, 2.0, inf), ("b", 2, 3.0, 3.0, 3.0, 3.0), ("c", 1, None, None, None, None)]
