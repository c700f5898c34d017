"""Daily series against plain versions over small, invented areas and over the odd tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import daily_series, runs
from tessera.sources.schemas import EPI_DEATHS

DAY = dt.date(2021, 1, 1)


def reconciled(rows):
    """Restore the totals and daily counts of one area's (total, new) reports one after another."""
    total, new = [list(x) for x in zip(*rows)]
    for i in range(1, len(rows)):
        if total[i] is None and None not in (total[i - 1], new[i]) and total[i - 1] + new[i] >= 0:
            total[i] = total[i - 1] + new[i]
    for i in reversed(range(len(rows) - 1)):
        if total[i] is None and None not in (total[i + 1], new[i + 1]) and total[i + 1] - new[i + 1] >= 0:
            total[i] = total[i + 1] - new[i + 1]
    out = []
    for i in range(len(rows)):
        before = total[i - 1] if i else None
        if new[i] is None and None not in (total[i], before):
            new[i] = total[i] - before
        out.append((total[i], new[i], None if None in (total[i], before, new[i]) else total[i] - before - new[i]))
    return out


def check_reconciled(reports):
    got = {(r.iso_code, r.report_date): tuple(r)[2:] for r in daily_series.reconcile_report_counts(reports).collect()}
    areas = {}
    for r in reports.orderBy("report_date").collect():
        areas.setdefault(r.iso_code, []).append(r)
    assert len(got) == sum(map(len, areas.values()))
    for iso, rows in areas.items():
        expected = zip(reconciled([(r.total_cases, r.new_cases) for r in rows]), reconciled([(r.total_deaths, r.new_deaths) for r in rows]))
        for r, (cases, deaths) in zip(rows, expected):
            assert got[iso, r.report_date] == cases + deaths, (iso, r.report_date)


def test_reconcile_invented_areas(spark):
    rng = random.Random(3)
    pick = lambda high: rng.choice([None, None, *range(-3, high)])
    rows = [(f"A{a}", DAY + dt.timedelta(i), *(x if x is None else float(x) for x in (pick(12), pick(5))), pick(12), pick(5))
            for a in range(80) for i in range(rng.randrange(1, 12))]
    schema = "iso_code string, report_date date, total_cases double, new_cases double, total_deaths int, new_deaths int"
    check_reconciled(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reconcile_given_tables(spark, data_root, folder):
    check_reconciled(runs.clean_daily_reports(spark, str(data_root / folder)))


def test_daily_cases_add_up_to_the_reports(spark, data_root):
    deaths = spark.read.schema(EPI_DEATHS).parquet(str(data_root / "odd" / "epi_deaths.parquet"))
    given = deaths.groupBy("iso_code", "date").agg(F.max("new_cases").alias("n")).groupBy("iso_code").agg(F.sum("n").alias("given"))
    spread = daily_series.daily_case_series(deaths).groupBy("iso_code").agg(F.sum("daily_cases").alias("spread"))
    rows = given.join(spread, "iso_code").collect()
    assert rows and all(r.spread == pytest.approx(r.given) for r in rows if r.given is not None)


def series(spark, areas):
    rows = [(iso, DAY + dt.timedelta(i), 1, c, d) for iso, days in areas.items() for i, (c, d) in enumerate(days)]
    return spark.createDataFrame(rows, "iso_code string, day date, days_covered int, daily_cases double, daily_deaths double")


def test_planted_lags_are_found(spark):
    rng = random.Random(5)
    areas = {}
    for lag in (0, 1, 9, 30, 56):
        cases = [rng.uniform(0, 100) for _ in range(200)]
        areas[f"L{lag:02}"] = [(c, 0.02 * cases[i - lag] if i >= lag else None) for i, c in enumerate(cases)]
    areas |= {"FLAT": [(5.0, 1.0)] * 100, "NONE": [(None, None)] * 3, "BRIEF": [(float(i), float(i)) for i in range(29)]}
    got = {r.iso_code: r for r in daily_series.case_death_lag(series(spark, areas)).collect()}
    assert {i: r.lag_days for i, r in got.items()} == {i: int(i[1:]) if i[0] == "L" else None for i in areas}
    assert got["L30"].pair_count == 170 and got["L30"].correlation == pytest.approx(1)


def test_waves_by_hand(spark):
    cases = [0.0] * 10 + [70.0] * 7 + [0.0] * 20 + [140.0] + [0.0] * 20
    got = daily_series.outbreak_waves(series(spark, {"A": [(c, None) for c in cases], "ZERO": [(0.0, None)] * 9})).orderBy("wave_number").collect()
    # The mean is 10.9 a day. Two days of 70 lift the seven-day mean above it, and so does the single day of 140.
    day = lambda n: DAY + dt.timedelta(n)
    assert [tuple(r) for r in got] == [("A", 1, day(11), day(16), day(21), 70.0, 420.0), ("A", 2, day(37), day(37), day(43), 20.0, 140.0)]
