"""Declared schemas of the three raw tables.

Reading with a declared schema (rather than inferring it) keeps a job stable
when a file arrives with a column missing or typed differently.
"""

from pyspark.sql import types as T

EPI_DEATHS = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("total_cases", T.DoubleType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("total_deaths", T.StringType()),
    T.StructField("new_deaths", T.StringType()),
    T.StructField("reproduction_rate", T.DoubleType()),
    T.StructField("icu_patients", T.DoubleType()),
    T.StructField("hosp_patients", T.DoubleType()),
])

EPI_VACCINATIONS = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("new_tests", T.DoubleType()),
    T.StructField("total_tests", T.DoubleType()),
    T.StructField("positive_rate", T.DoubleType()),
    T.StructField("tests_units", T.StringType()),
    T.StructField("total_vaccinations", T.DoubleType()),
    T.StructField("people_vaccinated", T.DoubleType()),
    T.StructField("people_fully_vaccinated", T.DoubleType()),
    T.StructField("new_vaccinations", T.DoubleType()),
    T.StructField("stringency_index", T.DoubleType()),
])

PARCEL_SALES = T.StructType([
    T.StructField("unique_id", T.LongType()),
    T.StructField("parcel_id", T.StringType()),
    T.StructField("land_use", T.StringType()),
    T.StructField("property_address", T.StringType()),
    T.StructField("sale_date", T.TimestampNTZType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("legal_reference", T.StringType()),
    T.StructField("sold_as_vacant", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("owner_address", T.StringType()),
    T.StructField("acreage", T.DoubleType()),
    T.StructField("tax_district", T.StringType()),
    T.StructField("land_value", T.DoubleType()),
    T.StructField("building_value", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("full_bath", T.IntegerType()),
    T.StructField("half_bath", T.IntegerType()),
])

TABLES = {
    "epi_deaths": EPI_DEATHS,
    "epi_vaccinations": EPI_VACCINATIONS,
    "parcel_sales": PARCEL_SALES,
}
