"""Sorted reports come back in their stated order, NULLs placed as stated."""

import pytest

from tessera.plans import runs


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def ascending(values):
    """Non-decreasing, with NULLs first."""
    keyed = [(v is not None, v) for v in values]
    return all(a <= b for a, b in zip(keyed, keyed[1:]))


def descending_nulls_last(values):
    keyed = [(v is None, -v if v is not None else 0) for v in values]
    return all(a <= b for a, b in zip(keyed, keyed[1:]))


@pytest.mark.parametrize("name, cols", [
    ("country_rows", ["iso_code"]),
    ("vaccination_rows", ["location", "date"]),
    ("case_timeline", ["location", "date"]),
    ("death_percentage", ["location", "date"]),
    ("infected_percentage", ["location", "date"]),
    ("price_band_counts", ["sales_group"]),
    ("vacancy_profile", ["value_count"]),
    ("year_built_sales", ["year_built"]),
    ("price_by_year_built", ["year_built"]),
])
def test_ascending(spark, sf, name, cols):
    rows = getattr(runs, name)(spark, sf).select(*cols).collect()
    assert ascending([tuple(r) for r in rows])


@pytest.mark.parametrize("name, col", [
    ("peak_infection", "infected_percentage"),
    ("continent_peak_deaths", "highest_deaths"),
    ("country_death_peaks", "highest_deaths"),
    ("death_count_per_population", "deaths_per_population_percentage"),
    ("land_class_counts", "land_class_count"),
])
def test_descending(spark, sf, name, col):
    assert descending_nulls_last([r[0] for r in getattr(runs, name)(spark, sf).select(col).collect()])


def test_top_parcels_are_ranked(spark, sf):
    rows = runs.top_parcels_by_sales(spark, sf).orderBy("sales_rank").collect()
    assert [r.sales_rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.sale_count, r.parcel_id) for r in rows]
    assert keys == sorted(keys)


def test_capped_rows_are_the_first_in_order(spark, sf):
    rows = runs.vaccinated_percentage(spark, sf).collect()
    order = ["location", "date", "continent", "population", "total_deaths", "new_vaccinations",
             "total_vaccinations", "cumulative_vaccinations"]
    assert len(rows) == 100
    assert ascending([tuple(r[c] for c in order) for r in rows])
