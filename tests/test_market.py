"""The price index against a direct solution, exact medians of large groups, and rules of comparable sales by hand."""

import datetime as dt
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.analysis import exact_medians
from tessera.plans import market, runs

SALES = ("unique_id bigint, parcel_id string, property_split_address string, property_split_city string, land_use string, "
         "bedrooms int, sale_date_converted date, sale_price double, total_value double, legal_reference string")


def direct_index(rows):
    """Least squares with one equation for each pair of sales; rows are (home, date, id, price)."""
    quarter = lambda d: dt.date(d.year, (d.month - 1) // 3 * 3 + 1, 1)
    rows = sorted(rows)
    pairs = [(quarter(a[1]), quarter(b[1]), np.log(b[3] / a[3])) for a, b in zip(rows, rows[1:])
             if a[0] == b[0] and quarter(a[1]) != quarter(b[1])]
    names = sorted({q for p in pairs for q in p[:2]})
    matrix = np.zeros((len(pairs) + 1, len(names)))
    matrix[-1, 0] = 1
    for i, (a, b, _) in enumerate(pairs):
        matrix[i, names.index(a)], matrix[i, names.index(b)] = -1, 1
    level = np.linalg.lstsq(matrix, np.array([p[2] for p in pairs] + [0]), rcond=None)[0]
    return {q: (sum(q in p[:2] for p in pairs), 100 * np.exp(v)) for q, v in zip(names, level)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_index_equals_direct_solution(spark, data_root, folder):
    cleaned = runs.clean_sales(spark, str(data_root / folder))
    used = cleaned.filter("sale_price > 0 and parcel_id is not null and property_split_address is not null").collect()
    expected = direct_index([((r.parcel_id, r.property_split_address), r.sale_date_converted, r.unique_id, r.sale_price) for r in used])
    got = {r.quarter_start: (r.pair_count, r.price_index) for r in market.repeat_sales_price_index(cleaned).collect()}
    assert got.keys() == expected.keys()
    assert all(got[q][0] == n and got[q][1] == pytest.approx(v) for q, (n, v) in expected.items())


def test_unlinked_quarters_have_no_index():
    q = [dt.date(2020, m, 1) for m in (1, 4, 7, 10)]
    assert market.solve_levels([(q[0], q[2], 2, 2 * np.log(1.5)), (q[1], q[3], 1, 0.3)]) == [
        (q[0], 2, 100.0), (q[1], 1, None), (q[2], 2, pytest.approx(150)), (q[3], 1, None)]
    assert market.solve_levels([]) == []


def test_exact_medians_of_large_groups(spark):
    rng = np.random.default_rng(4)
    groups = {"big": rng.lognormal(size=80_001), "even": rng.lognormal(size=50_000), "ties": rng.integers(0, 4, 30_000) * 1.0, None: np.array([2.0, 5.0]),
              "one": np.array([7.0]), "same": np.full(20_000, 3.0)}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("none", None), ("one", None)]
    got = dict(map(tuple, exact_medians(spark.createDataFrame(rows, "k string, v double").repartition(5), ["k"], "v").collect()))
    assert got == {k: statistics.median(v.tolist()) for k, v in groups.items()}


def test_comparable_sales_by_hand(spark):
    day = lambda n: dt.date(2020, 1, n)
    sale = lambda i, d, price, beds=3, city="ALTON", use="DUPLEX": (i, "P", "1 A", city, use, beds, day(d), price, 1.0, "D")
    rows = [sale(i, 1, float(i)) for i in range(1, 8)] + [sale(20, 2, None), sale(21, 3, 100.0), sale(22, 3, -5.0), sale(23, 4, 1.0, None),
                                                          sale(24, 5, 9.0, None), sale(25, 6, 9.0, city=None), sale(26, 7, 9.0, use=None)]
    got = {r[0]: tuple(r)[1:] for r in market.comparable_sales(spark.createDataFrame(rows, SALES)).collect()}
    assert all(got[i] == (0, None) for i in (*range(1, 8), 23, 25, 26))
    assert got[20] == got[21] == got[22] == (5, 5.0)  # the sales of day 1 with the highest ids
    assert got[24] == (1, 1.0)


def test_deed_prices_add_up(spark, data_root):
    cleaned = runs.clean_sales(spark, str(data_root / "odd"))
    shares = market.allocate_deed_prices(cleaned).join(cleaned.select("unique_id", *market.DEED), "unique_id")
    deeds = shares.groupBy(*market.DEED).agg(F.sum("price_share").alias("share"), F.sum("allocated_price").alias("price")).collect()
    assert all(r.share == pytest.approx(1) and (r.sale_price is None or r.price == pytest.approx(r.sale_price)) for r in deeds)


def test_empty_sales(spark):
    empty = spark.createDataFrame([], SALES)
    assert market.repeat_sales_price_index(empty).count() == 0
    assert market.comparable_sales(empty).count() == 0
    assert market.assessment_ratio_study(market.usable_ratios(empty)).count() == 0
