"""Approximate reports against exact brute-force answers computed in pandas."""

import math

import pytest

from tessera.plans import runs
from tessera.sources.tables import read_table
from tessera.plans import housing


def rank_ok(values, v, p):
    """True when ``v`` is a group value whose rank range covers a rank near ceil(p * n)."""
    values = sorted(values)
    n = len(values)
    if v not in values:
        return False
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    target = math.ceil(p * n)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_new_case_percentiles(spark, sf):
    got = runs.approx_new_case_percentiles(spark, sf).toPandas()
    raw = read_table(spark, sf, "epi_deaths").toPandas()
    raw = raw[raw.continent.notna() & raw.new_cases.notna()]
    groups = raw.groupby("location").new_cases.apply(list).to_dict()
    assert set(got.location) == set(groups)
    for r in got.itertuples():
        values = groups[r.location]
        assert r.report_rows == len(values)
        assert rank_ok(values, r.cases_p50, 0.5)
        assert rank_ok(values, r.cases_p90, 0.9)


def test_price_quantiles(spark, sf):
    got = runs.approx_price_quantiles(spark, sf).toPandas()
    cleaned = housing.clean(read_table(spark, sf, "parcel_sales")).toPandas()
    cleaned = cleaned[cleaned.sale_price.notna()]
    groups = {k: list(g.sale_price) for k, g in cleaned.groupby("property_split_city", dropna=False)}
    assert len(got) == len(groups)
    for r in got.itertuples():
        key = r.city if isinstance(r.city, str) else float("nan")
        values = groups.get(key) or next(v for k, v in groups.items() if not isinstance(k, str))
        assert r.price_count == len(values)
        for p, v in [(0.25, r.price_q25), (0.5, r.price_median), (0.75, r.price_q75)]:
            assert rank_ok(values, v, p)


def test_distinct_parcels(spark, sf):
    got = runs.approx_distinct_parcels(spark, sf).toPandas()
    cleaned = housing.clean(read_table(spark, sf, "parcel_sales")).toPandas()
    exact = cleaned.groupby("property_split_city", dropna=False).agg(
        n=("unique_id", "size"), d=("parcel_id", "nunique"))
    assert len(got) == len(exact)
    for r in got.itertuples():
        row = exact.loc[r.city] if isinstance(r.city, str) else exact[exact.index.isna()].iloc[0]
        assert r.sale_count == row.n
        assert abs(r.distinct_parcels - row.d) <= 0.05 * row.d
