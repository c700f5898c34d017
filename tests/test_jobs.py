"""Whole jobs: named outputs, typed staging, and reruns that replace rather than append."""

from pyspark.sql import types as T

from tessera.plans import jobs, runs


def test_epidemic_job_rerun_replaces_outputs(spark, data_root):
    sf = str(data_root / "sf0.001")
    first = {name: df.count() for name, df in jobs.epidemic_reports(spark, sf).items()}
    second = {name: df.count() for name, df in jobs.epidemic_reports(spark, sf).items()}
    assert first == second
    assert spark.table("death_percentage").count() == first["death_percentage"]
    assert spark.table(jobs.VIEW_NAME).count() == first["vaccinated_view"]


def test_staging_table_is_typed_and_restaged(spark, data_root):
    sf = str(data_root / "sf0.001")
    runs.vaccinated_staged(spark, sf)
    again = runs.vaccinated_staged(spark, sf)
    assert again.count() == min(100, again.count()) and spark.table(jobs.STAGING_TABLE).count() == again.count()
    types = {f.name: f.dataType for f in spark.table(jobs.STAGING_TABLE).schema}
    assert types["population"] == T.DecimalType(18, 0)
    assert types["date"] == T.TimestampNTZType()


def test_sales_job_stores_cleaned_and_classed_tables(spark, data_root):
    sf = str(data_root / "sf0.001")
    # Count the first run's outputs before the rerun replaces their files.
    first = {name: df.count() for name, df in jobs.sales_end_to_end(spark, sf).items()}
    again = jobs.sales_end_to_end(spark, sf)
    assert first["clean_sales"] == again["clean_sales"].count() == spark.table("clean_sales").count()
    assert "land_class" in spark.table("sales_land_class").columns
    for name in ["land_class_counts", "total_properties", "price_band_counts", "city_counts",
                 "vacancy_counts", "year_built_sales", "acreage_by_land_class"]:
        assert spark.table(name).count() == again[name].count() == first[name]
