"""The domain-free operators: table changes, names, sorting, text dates, staging and empty input."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import text_to_double, text_to_int
from tessera.functions.dates import text_to_date
from tessera.operators import mutations
from tessera.operators.analysis import order_by_position
from tessera.plans import epidemic, housing
from tessera.sources.schemas import EPI_DEATHS
from tessera.sources.tables import normalize_names, stage


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(1, "a", 10.0), (2, None, None), (3, "c", 30.0)],
                                 "id long, name string, value double")


def test_normalize_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["[UniqueID ]", "ParcelID", "Sale Price"])
    assert normalize_names(df).columns == ["unique_id", "parcel_id", "sale_price"]
    clash = spark.createDataFrame([(1, 2)], ["UniqueID", "[UniqueID ]"])
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_add_and_update_keep_types(small):
    added = mutations.add_column(small, "flag", "string")
    assert added.schema["flag"].dataType == T.StringType()
    assert added.filter(F.col("flag").isNotNull()).count() == 0
    updated = mutations.update_column(small, "value", F.col("value") * 2.5, where=F.col("id") > 1)
    assert [r.value for r in updated.orderBy("id").collect()] == [10.0, None, 75.0]
    assert updated.schema["value"].dataType == T.DoubleType()


def test_update_from_keeps_row_count(spark, small):
    donors = spark.createDataFrame([(2, "b")], "id long, donor string")
    out = mutations.update_from(small, donors, "id", "name", "donor", where=F.col("name").isNull())
    assert [r.name for r in out.orderBy("id").collect()] == ["a", "b", "c"]
    assert out.columns == small.columns


def test_delete_keeps_rows_where_predicate_is_null(small):
    out = mutations.delete_where(small, F.col("value") > 15)
    assert sorted(r.id for r in out.collect()) == [1, 2]


def test_drop_columns_checks_names(small):
    assert mutations.drop_columns(small, ["name"]).columns == ["id", "value"]
    with pytest.raises(ValueError):
        mutations.drop_columns(small, ["nope"])


def test_order_by_position(small):
    assert [r.id for r in order_by_position(small, -1).collect()] == [3, 2, 1]
    assert [r.name for r in order_by_position(small, 2).collect()] == [None, "a", "c"]


def test_text_to_date(spark):
    df = spark.createDataFrame([("2013-04-09",), ("April 9, 2013",), ("4/9/2013",), ("soon",)], "t string")
    got = [r[0] for r in df.select(text_to_date("t")).collect()]
    assert got == [dt.date(2013, 4, 9)] * 3 + [None]


def test_staging_rounds_half_away_from_zero(spark, tmp_path):
    rows = spark.createDataFrame([(2.5,), (-2.5,), (0.4,)], "x double")
    schema = T.StructType([T.StructField("x", T.DecimalType(18, 0))])
    stored = stage(rows, "rounding_check", schema, str(tmp_path / "staged"))
    assert sorted(r.x for r in stored.collect()) == [Decimal(-3), Decimal(0), Decimal(3)]
    again = stage(rows, "rounding_check", schema, str(tmp_path / "staged"))
    assert again.count() == 3


def test_global_totals_on_empty_input(spark):
    out = epidemic.global_totals(spark.createDataFrame([], EPI_DEATHS)).collect()
    assert len(out) == 1 and tuple(out[0]) == (None, None, None)


def test_counts_with_a_line_break_are_no_numbers(spark):
    rows = spark.createDataFrame([("12\n",), (" 12 ",), ("",)], "t string").select(text_to_int("t"), text_to_double("t")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (12, 12.0), (0, 0.0)]


def test_fill_candidates_of_one_parcel_are_spread_over_tasks(spark):
    """Made-up sales of one parcel; equal rows pair separately, a record never with itself."""
    address = F.when(F.col("id") % 100 == 0, None).otherwise(F.concat((F.col("id") % 3).cast("string"), F.lit(" A ST")))
    rows = spark.range(2000).select(F.col("id").alias("unique_id"), F.lit("P1").alias("parcel_id"), address.alias("property_address"))
    rows = rows.union(rows.where("unique_id in (0, 1)"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = housing.address_fill_candidates(rows)
        parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        got = {r.donor_address: r["count"] for r in found.groupBy("donor_address").count().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    records = [(r.unique_id, r.property_address) for r in rows.collect()]
    expected = Counter(b for i, a in records if a is None for j, b in records if i != j)
    assert got == expected
    assert max(parts) < sum(parts) / 2
