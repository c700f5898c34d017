"""Laws of the cleaning steps on random small sale tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.plans import housing
from tessera.sources.schemas import PARCEL_SALES
from tests.compare import rows_of_spark, same_rows

# Made-up values; few distinct ones, so parcels, duplicates and fills collide often.
PARCELS = ["P1", "P2", "P3", None]
ADDRESSES = ["1 A ST, X", "2 B ST, Y", "0 A ST,X", "9 NO COMMA", None]
TIMES = [dt.datetime(2015, 1, 1, 9), dt.datetime(2015, 1, 1, 17), dt.datetime(2016, 5, 2)]
PRICES = [0.0, 99999.5, 150000.0, 1000000.0, None]
DEEDS = ["D1", "D2"]
FLAGS = ["Y", "N", "Yes", "No", "no", " No", "YES ", "y", None]
OWNERS = ["1 A ST, X, TN", "P.O. BOX 1, X, TN", "X, TN", None]

record = st.tuples(st.sampled_from(PARCELS), st.sampled_from(ADDRESSES), st.sampled_from(TIMES),
                   st.sampled_from(PRICES), st.sampled_from(DEEDS), st.sampled_from(FLAGS),
                   st.sampled_from(OWNERS), st.integers(0, 2))


def table(spark, records):
    rows = []
    for i, (p, a, t, pr, d, f, o, copies) in enumerate(records):
        row = (10_000_000_000 + i, p, "SINGLE FAMILY", a, t, pr, d, f, None, o,
               1.0, "T", None, None, None, 1990, None, None, None)
        rows.extend([row] * (1 + copies))
    return spark.createDataFrame(rows, PARCEL_SALES)


SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_fill_keeps_rows_and_is_idempotent(spark, records):
    sales = housing.standardize_sale_date(table(spark, records))
    once = housing.fill_missing_address(sales)
    assert once.count() == sales.count()
    kept = sales.filter("property_address IS NOT NULL").select("unique_id", "property_address")
    assert same_rows(rows_of_spark(kept),
                     rows_of_spark(once.join(kept.select("unique_id").distinct(), "unique_id")
                                   .select("unique_id", "property_address")))
    assert same_rows(rows_of_spark(housing.fill_missing_address(once)), rows_of_spark(once))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_recoding_and_dedup_are_idempotent(spark, records):
    recoded = housing.before_dedup(table(spark, records))
    assert same_rows(rows_of_spark(housing.normalize_vacancy(recoded)), rows_of_spark(recoded))
    once = housing.deduplicate_sales(recoded)
    assert same_rows(rows_of_spark(housing.deduplicate_sales(once)), rows_of_spark(once))
    removed = housing.duplicate_sale_rows(recoded)
    assert once.count() + removed.count() == recoded.count()


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_clean_laws(spark, records):
    sales = table(spark, records)
    cleaned = housing.clean(sales)
    ids = [r.unique_id for r in cleaned.collect()]
    assert len(ids) == len(set(ids))
    n = cleaned.count()
    assert sum(r.sales_count for r in housing.price_band_counts(cleaned).collect()) == n
    assert sum(r.land_class_count for r in housing.land_class_counts(cleaned).collect()) == n
    assert same_rows(rows_of_spark(housing.clean(sales.repartition(3))), rows_of_spark(cleaned))
