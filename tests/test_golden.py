"""Hand-built rows with results worked out by hand from each report's definition."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import epidemic, housing
from tessera.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS, PARCEL_SALES


def day(n, hour=0, minute=0):
    return dt.datetime(2021, 1, n, hour, minute)


@pytest.fixture(scope="module")
def deaths(spark):
    # Made-up areas for the test: two countries and one roll-up group.
    rows = [
        ("AAA", "North", "Aland", day(1), 1000.0, 0.0, 0.0, "0", "0"),
        ("AAA", "North", "Aland", day(2), 1000.0, 50.0, 50.0, "9", "9"),
        ("AAA", "North", "Aland", day(3), 1000.0, 100.0, 50.0, "10", "1"),
        ("BBB", "North", "Bland", day(1), None, 100.0, 100.0, "5", "5"),
        ("ALL", None, "World", day(1), 5000.0, 100.0, 100.0, "5", "5"),
    ]
    return spark.createDataFrame([r + (None, None, None) for r in rows], EPI_DEATHS)


@pytest.fixture(scope="module")
def vaccinations(spark):
    rows = [
        ("AAA", "North", "Aland", day(1), None, None),
        ("AAA", "North", "Aland", day(2), 10.0, 10.0),
        ("AAA", "North", "Aland", day(3), 20.0, 30.0),
        ("ALL", None, "World", day(1), 7.0, 7.0),
    ]
    full = [(i, c, l, d, None, None, None, None, tv, None, None, nv, None)
            for i, c, l, d, nv, tv in rows]
    return spark.createDataFrame(full, EPI_VACCINATIONS)


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sale records for the test.
    rows = [
        (1, "P1", "SINGLE FAMILY", "1 ELM ST, ALTON", dt.datetime(2015, 3, 1, 9, 30), 99999.0, "D1", "Y", "1 ELM ST, ALTON, TN", 1990),
        (2, "P1", "SINGLE FAMILY", None, dt.datetime(2015, 3, 1, 17), 99999.0, "D1", "Yes", None, 1990),
        (3, "P2", "GARDEN APARTMENT", None, dt.datetime(2016, 1, 1), 100000.0, "D3", "N", "5 ST. JOHN RD, BEXLY, TN", 2000),
        (4, "P2", "DUPLEX", "9 OAK ST, BEXLY", dt.datetime(2016, 6, 1), 100000.0, "D4", "No", "BEXLY, TN", 2000),
        (5, "P2", "RESTAURANT", "2 OAK ST, BEXLY", dt.datetime(2017, 1, 1), 999999.0, "D5", "No", "P.O. BOX 1, BEXLY, TN", 2000),
        (6, None, "CHURCH", "NO COMMA RD", dt.datetime(2017, 1, 1), 99999.5, "D6", "y", None, None),
        (7, None, None, None, dt.datetime(2017, 1, 1), None, "D7", None, None, None),
    ]
    full = [(u, p, lu, a, d, pr, lr, v, None, oa, 0.5, "T", None, None, 1000.0, yb, None, None, None)
            for u, p, lu, a, d, pr, lr, v, oa, yb in rows]
    return spark.createDataFrame(full, PARCEL_SALES)


def by(df, key, *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_death_percentage(deaths):
    got = [(r.location, r.death_percentage) for r in epidemic.death_percentage(deaths).collect()]
    assert [g[0] for g in got] == ["Aland"] * 3 + ["Bland"]
    assert got[0][1] is None and got[1][1] == pytest.approx(18) and got[2][1] == pytest.approx(10)
    assert got[3][1] == pytest.approx(5)


def test_peak_infection_sorts_null_last(deaths):
    got = [(r.location, r.highest_cases, r.infected_percentage)
           for r in epidemic.peak_infection(deaths).collect()]
    assert got[0][:2] == ("Aland", 100.0) and got[0][2] == pytest.approx(10)
    assert got[1] == ("Bland", 100.0, None)


def test_continent_peak_is_integer_maximum_not_text_or_total(deaths):
    assert [tuple(r) for r in epidemic.continent_peak_deaths(deaths).collect()] == [("North", 10)]


def test_global_totals_exclude_rollups(deaths):
    r = epidemic.global_totals(deaths).first()
    assert (r.total_cases, r.total_deaths) == (200.0, 15)
    assert r.death_percentage == pytest.approx(7.5)


def test_code_join_running_sum(deaths, vaccinations):
    got = [r.cumulative_vaccinations for r in epidemic.rolling_vaccinations(deaths, vaccinations).collect()]
    assert got == [30, 30, 60, 60, 90, 90]
    pct = [r.vaccinated_percentage for r in epidemic.vaccinated_percentage(deaths, vaccinations).collect()]
    assert pct == pytest.approx([3, 3, 6, 6, 9, 9])


def test_staged_rows_are_unfiltered(deaths, vaccinations):
    rows = epidemic.vaccinated_staged_rows(deaths, vaccinations).collect()
    assert len(rows) == 10
    assert [r.cumulative_vaccinations for r in rows if r.location == "World"] == [7]


def test_view_rows_keep_null_doses(deaths, vaccinations):
    got = [r.cumulative_vaccinations for r in epidemic.vaccinated_view_rows(deaths, vaccinations).collect()]
    assert sorted(got) == [30] * 3 + [60] * 3 + [90] * 3


def test_date_join_gives_true_running_total(deaths, vaccinations):
    got = sorted((r.cumulative_vaccinations, r.vaccinated_percentage)
                 for r in epidemic.vaccinated_percentage_by_date(deaths, vaccinations).collect())
    assert [g[0] for g in got] == [10, 30]
    assert [g[1] for g in got] == pytest.approx([1, 3])


def test_fill_takes_smallest_sibling_address(sales):
    filled = by(housing.fill_missing_address(housing.standardize_sale_date(sales)), "unique_id",
                "property_address")
    assert filled[2] == ("1 ELM ST, ALTON",)
    assert filled[3] == ("2 OAK ST, BEXLY",)
    assert filled[7] == (None,)


def test_address_splits(sales):
    out = by(housing.before_recoding(sales), "unique_id", "property_split_address",
             "property_split_city", "owner_split_address", "owner_split_city", "owner_split_state")
    assert out[1] == ("1 ELM ST", " ALTON", "1 ELM ST", " ALTON", " TN")
    assert out[6][:2] == ("NO COMMA RD", None)
    assert out[3][2:] == (" JOHN RD", " BEXLY", " TN")
    assert out[4][2:] == (None, "BEXLY", " TN")
    assert out[5][2:] == (None, None, None)


def test_vacancy_recoding(sales):
    out = by(housing.normalize_vacancy(sales), "unique_id", "sold_as_vacant")
    assert {k: v[0] for k, v in out.items()} == {1: "Yes", 2: "Yes", 3: "No", 4: "No", 5: "No",
                                                   6: "Yes", 7: None}


def test_cleaning_removes_the_duplicate_that_fill_creates(sales):
    cleaned = housing.clean(sales)
    assert sorted(r.unique_id for r in cleaned.collect()) == [1, 3, 4, 5, 6, 7]
    assert len(cleaned.columns) == 21  # 19 raw columns, 4 dropped, 6 added


def test_reports(sales):
    cleaned = housing.clean(sales)
    assert by(housing.land_class_counts(cleaned), "land_class", "land_class_count") == {
        "Residential Allocations": (3,), "Non-Residential Allocations": (3,)}
    assert housing.total_properties(cleaned).first()[0] == 5
    bands = [tuple(r) for r in housing.price_band_counts(cleaned).collect()]
    assert bands == [("0 - 99999", 1), ("100000 - 499999", 2), ("500000 - 999999", 1), ("Above 1M", 2)]
    assert by(housing.city_counts(cleaned), "city", "property_count") == {
        " ALTON": (1,), " BEXLY": (3,), None: (0,)}
    assert by(housing.vacancy_counts(cleaned), "sold_as_vacant", "sold_vacant_status") == {
        "Yes": (2,), "No": (3,), None: (0,)}
    assert housing.year_built_sales(cleaned).count() == 3
    classed = housing.add_land_class(cleaned)
    assert by(housing.acreage_by_land_class(classed), "land_class", "property_count", "acreage") == {
        "Residential": (4, 2.0), "Non-Residential": (2, 1.0)}


def test_text_to_int_edge_cases(spark):
    from tessera.functions.numbers import text_to_int
    texts = [" 12", "", "   ", "-3", "+4", "12.0", "1,234", "n/a", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_int("t")).collect()]
    assert got == [12, 0, 0, -3, 4, None, None, None, None, None]


def test_capped_pairs_of_repeated_reports(spark, deaths, vaccinations):
    # Every report three times: the first rows stay the first of all pairs, however few are asked for.
    d, v = deaths.union(deaths).union(deaths), vaccinations.union(vaccinations).union(vaccinations)
    whole = epidemic.rolling_vaccinations(d, v, 1000).collect()
    assert len(whole) == 3 * 3 * 6
    for n in (1, 2, 5, 7, 20):
        assert epidemic.rolling_vaccinations(d, v, n).collect() == whole[:n]
