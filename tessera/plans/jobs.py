"""Whole jobs: read the raw tables, run a workload, and store its named results.

Results go below the session's shared work folder (see ``tessera.session``);
each run writes new folders and re-points the named tables at them, so
rerunning a job after a stop gives the same tables rather than appending to
them, and removes nothing an earlier run wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import percentage
from tessera.plans import daily_series, epidemic, housing, market
from tessera.session import output_path
from tessera.sources.tables import publish_view, read_table, stage, write_named_table

# Typed staging table for the running-vaccination snapshot.
STAGING_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("new_vaccinations", T.DecimalType(18, 0)),
    T.StructField("cumulative_vaccinations", T.DecimalType(18, 0)),
])
STAGING_TABLE = "percent_population_vaccinated"
VIEW_NAME = "percent_population_vaccinated_view"


def write_reports(reports: dict[str, DataFrame], out, parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent reports as named tables, submitting up to ``parallel`` Spark jobs at once.

    The reports share no intermediate results, so their jobs can run side by
    side and fill the cluster while any one of them is in a narrow stage.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(write_named_table, df, name, out(name))
                   for name, df in reports.items()}
        return {name: f.result() for name, f in futures.items()}


def stage_vaccinated(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame,
                     root: str, name: str = STAGING_TABLE) -> DataFrame:
    """Stage the first 100 unfiltered running-vaccination rows in a typed table, read back with a share."""
    rows = epidemic.vaccinated_staged_rows(deaths, vaccinations)
    stored = stage(rows, name, STAGING_SCHEMA, root)
    return stored.withColumn("vaccinated_percentage",
                             percentage(F.col("cumulative_vaccinations"), F.col("population")))


def publish_vaccinated_view(deaths: DataFrame, vaccinations: DataFrame,
                            name: str = VIEW_NAME) -> DataFrame:
    """Publish the first 100 continent-filtered running-vaccination rows as a view and read it back."""
    return publish_view(epidemic.vaccinated_view_rows(deaths, vaccinations), name)


def epidemic_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Run every epidemic report, write each as a named table, stage the snapshot and publish the view."""
    deaths = read_table(spark, data_dir, "epi_deaths")
    vaccinations = read_table(spark, data_dir, "epi_vaccinations")
    out = lambda name: output_path(spark, "epidemic", name)
    reports = {
        "country_rows": epidemic.country_rows(deaths),
        "vaccination_rows": epidemic.vaccination_rows(vaccinations),
        "case_timeline": epidemic.case_timeline(deaths),
        "death_percentage": epidemic.death_percentage(deaths),
        "infected_percentage": epidemic.infected_percentage(deaths),
        "peak_infection": epidemic.peak_infection(deaths),
        "continent_peak_deaths": epidemic.continent_peak_deaths(deaths),
        "global_totals": epidemic.global_totals(deaths),
        "rolling_vaccinations": epidemic.rolling_vaccinations(deaths, vaccinations),
        "vaccinated_percentage": epidemic.vaccinated_percentage(deaths, vaccinations),
    }
    results = write_reports(reports, out)
    results["vaccinated_staged"] = stage_vaccinated(spark, deaths, vaccinations, out("staging"))
    results["vaccinated_view"] = publish_vaccinated_view(deaths, vaccinations)
    return results


def clean_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both daily tables into one row per area and day, written to a new folder and read back."""
    reports = daily_series.merged_reports(read_table(spark, data_dir, "epi_deaths"),
                                          read_table(spark, data_dir, "epi_vaccinations"))
    return write_named_table(reports, "clean_daily_reports", output_path(spark, "epidemic", "clean_daily_reports"))


def reconcile_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the running and daily counts of the merged reports agree, written to a new folder and read back."""
    reports = daily_series.merged_reports(read_table(spark, data_dir, "epi_deaths"),
                                          read_table(spark, data_dir, "epi_vaccinations"))
    return write_named_table(daily_series.reconcile_report_counts(reports), "reconciled_report_counts",
                             output_path(spark, "epidemic", "reconciled_report_counts"))


def clean_sales(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the raw sale records and write the cleaned table to a new folder below ``root``, read back."""
    sales = read_table(spark, data_dir, "parcel_sales")
    return write_named_table(housing.clean(sales), "clean_sales",
                             root or output_path(spark, "sales", "clean"))


def sales_reports(cleaned: DataFrame, spark: SparkSession) -> dict[str, DataFrame]:
    """From a cleaned table: store it with its land class, and write the seven reports."""
    out = lambda name: output_path(spark, "sales", name)
    reports = {
        "land_class_counts": housing.land_class_counts(cleaned),
        "total_properties": housing.total_properties(cleaned),
        "price_band_counts": housing.price_band_counts(cleaned),
        "city_counts": housing.city_counts(cleaned),
        "vacancy_counts": housing.vacancy_counts(cleaned),
        "year_built_sales": housing.year_built_sales(cleaned),
    }
    results = write_reports(reports, out)
    classed = store_land_class(cleaned, spark)
    results["add_land_class"] = classed
    results["acreage_by_land_class"] = write_named_table(housing.acreage_by_land_class(classed),
                                                         "acreage_by_land_class",
                                                         out("acreage_by_land_class"))
    return results


def store_land_class(cleaned: DataFrame, spark: SparkSession) -> DataFrame:
    """Store the cleaned sales with their land class as table ``sales_land_class``, read back."""
    return write_named_table(housing.add_land_class(cleaned), "sales_land_class",
                             output_path(spark, "sales", "sales_land_class"))


def property_register(cleaned: DataFrame) -> DataFrame:
    """Build the register of homes from cleaned sales, written to a new folder and read back."""
    return write_named_table(market.property_register(cleaned), "property_register",
                             output_path(cleaned.sparkSession, "sales", "property_register"))


def quarantine(df: DataFrame, name: str) -> DataFrame:
    """Write quarantined rows as their own table, read back; the input is left as it is."""
    return write_named_table(df, name, output_path(df.sparkSession, "quarantine", name))


def sales_end_to_end(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Raw sale records to a stored cleaned table and its reports, cleaning once."""
    cleaned = clean_sales(spark, data_dir)
    results = sales_reports(cleaned, spark)
    results["clean_sales"] = cleaned
    return results
