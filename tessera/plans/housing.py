"""Property-sale cleaning and reporting.

The raw ``sales`` table holds one row per recorded sale; cleaning runs the
steps below in order, each on the previous step's output, and the reports
read the cleaned table. The order matters: dates are truncated and addresses
filled before duplicates are looked for, so two records of one sale on one
day become duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import midnight
from tessera.operators.analysis import band, classify, value_counts
from tessera.operators.mutations import drop_columns
from tessera.operators.cleaning import (fill_from, fill_from_group, keep_first, recode,
                                        removed_by_keep_first, split_first, split_from_right)

# Columns that make two sale records the same sale.
DUPLICATE_KEYS = ["parcel_id", "property_address", "sale_price", "sale_date", "legal_reference"]
# Raw columns dropped once their cleaned forms exist.
RAW_COLUMNS = ["property_address", "owner_address", "tax_district", "sale_date"]
# Sold-as-vacant flag codes and the words they stand for.
VACANCY_CODES = {"Y": "Yes", "N": "No"}

# Land-use rule set A (report of residential allocations): case-insensitive text tests.
RULES_A = {"starts": ["Residential", "Apartment"], "ends": ["Family", "plex"],
           "contains": ["Condo", "home", "line", "res"]}
# Land-use rule set B (stored land class): as A, but Residential and Apartment may appear anywhere.
RULES_B = {"ends": ["Family", "plex"],
           "contains": ["Residential", "Apartment", "Condo", "home", "line", "res"]}
# Sale-price bands as (label, lowest, highest), bounds inclusive; anything else is ABOVE_BAND.
PRICE_BANDS = [("0 - 99999", 0, 99999), ("100000 - 499999", 100000, 499999),
               ("500000 - 999999", 500000, 999999)]
ABOVE_BAND = "Above 1M"


def land_class_a(c="land_use"):
    return classify(F.col(c), RULES_A, "Residential Allocations", "Non-Residential Allocations")


def land_class_b(c="land_use"):
    return classify(F.col(c), RULES_B, "Residential", "Non-Residential")


def price_band(c="sale_price"):
    return band(F.col(c), PRICE_BANDS, ABOVE_BAND)


# Cleaning steps -------------------------------------------------------------

def standardize_sale_date(sales: DataFrame) -> DataFrame:
    """Set each sale date to midnight and add its calendar date as ``sale_date_converted``."""
    return sales.withColumns({"sale_date": midnight("sale_date"),
                              "sale_date_converted": F.to_date("sale_date")})


def fill_missing_address(sales: DataFrame) -> DataFrame:
    """Fill a missing property address with the smallest address among the parcel's other records."""
    return fill_from_group(sales, "parcel_id", "property_address")


def split_property_address(sales: DataFrame) -> DataFrame:
    """Split the property address at its first comma into street and city."""
    street, city = split_first(F.col("property_address"), ",")
    return sales.withColumns({"property_split_address": street, "property_split_city": city})


def split_owner_address(sales: DataFrame) -> DataFrame:
    """Split the owner address into street, city and state, counted from the right."""
    return split_from_right(sales, "owner_address", {"owner_split_address": 3,
                                                     "owner_split_city": 2,
                                                     "owner_split_state": 1})


def normalize_vacancy(sales: DataFrame) -> DataFrame:
    """Recode the sold-as-vacant flags Y and N to Yes and No."""
    return sales.withColumn("sold_as_vacant", recode("sold_as_vacant", VACANCY_CODES))


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the lowest record id of each group of records of one sale."""
    return keep_first(sales, DUPLICATE_KEYS, "unique_id")


def drop_raw_columns(sales: DataFrame) -> DataFrame:
    """Drop the raw address, tax district and sale timestamp columns."""
    return drop_columns(sales, RAW_COLUMNS)


def before_dedup_with_addresses(sales: DataFrame, smallest_addresses: DataFrame) -> DataFrame:
    """As ``before_dedup``, taking each parcel's smallest known address from ``smallest_addresses``.

    ``smallest_addresses`` has ``parcel_id`` and ``_fill``; an incremental job
    keeps it across batches instead of recomputing it from every record.
    """
    filled = fill_from(standardize_sale_date(sales), smallest_addresses, "parcel_id", "property_address")
    return filled.transform(split_property_address).transform(split_owner_address).transform(normalize_vacancy)


def before_recoding(sales: DataFrame) -> DataFrame:
    """The cleaning steps up to and including the owner-address split."""
    return (sales.transform(standardize_sale_date).transform(fill_missing_address)
            .transform(split_property_address).transform(split_owner_address))


def before_dedup(sales: DataFrame) -> DataFrame:
    """The cleaning steps up to and including the vacancy recoding."""
    return before_recoding(sales).transform(normalize_vacancy)


def clean(sales: DataFrame) -> DataFrame:
    """The whole cleaning, in order."""
    return before_dedup(sales).transform(deduplicate_sales).transform(drop_raw_columns)


# Audits of the cleaning -----------------------------------------------------

def address_fill_candidates(sales: DataFrame, chunk: int = 10_000) -> DataFrame:
    """Each address-less record paired with every other record of its parcel.

    The output itself is every such pair, so it grows with the product of a
    parcel's address-less records and its records. Pairs of one parcel differ
    only in the donor's address, so they are counted per address and then
    written out, in pieces of ``chunk`` rows that are dealt over all tasks.
    """
    records = sales.filter(F.col("parcel_id").isNotNull() & F.col("unique_id").isNotNull())
    needs = (records.filter(F.col("property_address").isNull())
             .groupBy("parcel_id", "unique_id").agg(F.count(F.lit(1)).alias("_needs")))
    donors = records.groupBy("parcel_id", "property_address").agg(F.count(F.lit(1)).alias("_donors"))
    every = (donors.join(needs.groupBy("parcel_id").agg(F.sum("_needs").alias("_needs")), "parcel_id")
             .select("parcel_id", "property_address", (F.col("_donors") * F.col("_needs")).alias("_pairs")))
    own = (records.join(needs, ["parcel_id", "unique_id"])
           .select("parcel_id", "property_address", (-F.col("_needs")).alias("_pairs")))
    counted = (every.unionByName(own).groupBy("parcel_id", "property_address")
               .agg(F.sum("_pairs").alias("_pairs")).filter(F.col("_pairs") > 0))
    pieces = counted.withColumn("_start", F.explode(F.sequence(F.lit(0), F.col("_pairs") - 1, F.lit(chunk))))
    tasks = 4 * sales.sparkSession.sparkContext.defaultParallelism
    rows = pieces.repartition(tasks).withColumn(
        "_pair", F.explode(F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_pairs") - F.col("_start")))))
    return rows.select("parcel_id", F.lit(None).cast("string").alias("property_address"),
                       F.col("parcel_id").alias("donor_parcel_id"), F.col("property_address").alias("donor_address"),
                       F.col("property_address").alias("filled_address"))


def filled_address_rows(dated: DataFrame) -> DataFrame:
    """Records whose missing address can be filled, with the value and the number of donors."""
    donors = (dated.filter(F.col("property_address").isNotNull() & F.col("parcel_id").isNotNull())
              .groupBy("parcel_id").agg(F.min("property_address").alias("filled_address"),
                                        F.count(F.lit(1)).alias("donor_rows")))
    needs = dated.filter(F.col("property_address").isNull() & F.col("parcel_id").isNotNull())
    return needs.join(donors, "parcel_id").select("unique_id", "parcel_id", "filled_address",
                                                  "donor_rows")


def duplicate_sale_rows(recoded: DataFrame) -> DataFrame:
    """Records that de-duplication removes, each with the record id that survives."""
    return removed_by_keep_first(recoded, DUPLICATE_KEYS, "unique_id",
                                 ["unique_id", "parcel_id", "legal_reference"], "kept_unique_id")


def vacancy_profile(recoding_input: DataFrame) -> DataFrame:
    """Frequency of each raw sold-as-vacant value, rarest first."""
    return value_counts(recoding_input, "sold_as_vacant", "sold_as_vacant",
                        "value_count").orderBy("value_count")


def land_use_profile(sales: DataFrame) -> DataFrame:
    """Frequency of each raw land-use value with the class each rule set gives it."""
    return (sales.groupBy("land_use").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumns({"class_a": land_class_a(), "class_b": land_class_b()}))


def sale_price_anomalies(sales: DataFrame) -> DataFrame:
    """Records whose price is missing, not positive, fractional or above 20 million."""
    p = F.col("sale_price")
    reason = (F.when(p.isNull(), "missing").when(p <= 0, "not positive")
              .when(p != F.floor(p), "fractional").when(p > 20_000_000, "above 20M"))
    return (sales.select("unique_id", "parcel_id", "legal_reference", "sale_price",
                         reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


# Reports over the cleaned table ---------------------------------------------

def land_class_counts(cleaned: DataFrame) -> DataFrame:
    """Sales per rule-set-A land class, largest first."""
    return (cleaned.groupBy(land_class_a().alias("land_class"))
            .agg(F.count(F.lit(1)).alias("land_class_count"))
            .orderBy(F.desc("land_class_count")))


def total_properties(cleaned: DataFrame) -> DataFrame:
    """Number of cleaned sale records with a land use."""
    return cleaned.agg(F.count("land_use").alias("total_property_count"))


def price_band_counts(cleaned: DataFrame) -> DataFrame:
    """Sales per price band, ordered by band label."""
    return (cleaned.groupBy(price_band().alias("sales_group"))
            .agg(F.count(F.lit(1)).alias("sales_count")).orderBy("sales_group"))


def city_counts(cleaned: DataFrame) -> DataFrame:
    """Sales per property city (count of non-NULL city values)."""
    return value_counts(cleaned, "property_split_city", "city", "property_count")


def vacancy_counts(cleaned: DataFrame) -> DataFrame:
    """Sales per recoded sold-as-vacant flag (count of non-NULL flags)."""
    return value_counts(cleaned, "sold_as_vacant", "sold_as_vacant", "sold_vacant_status")


def year_built_sales(cleaned: DataFrame) -> DataFrame:
    """Distinct (build year, appraised value, year sold, price) combinations, by build year."""
    return (cleaned.filter(F.col("year_built").isNotNull())
            .select("year_built", "total_value", F.year("sale_date_converted").alias("year_sold"),
                    "sale_price")
            .distinct().orderBy("year_built"))


def add_land_class(cleaned: DataFrame) -> DataFrame:
    """Every cleaned sale with its rule-set-B land class."""
    return cleaned.withColumn("land_class", land_class_b())


def acreage_by_land_class(classed: DataFrame) -> DataFrame:
    """Sales and total acreage per stored land class."""
    return classed.groupBy("land_class").agg(F.count(F.lit(1)).alias("property_count"),
                                             F.sum("acreage").alias("acreage"))


def sales_by_city_year(cleaned: DataFrame) -> DataFrame:
    """Sales, priced sales, total and average price per property city and year sold."""
    return (cleaned.groupBy(F.col("property_split_city").alias("city"),
                            F.year("sale_date_converted").alias("year_sold"))
            .agg(F.count(F.lit(1)).alias("sale_count"), F.count("sale_price").alias("priced_count"),
                 F.sum("sale_price").alias("total_price"))
            .withColumn("average_price",
                        F.try_divide(F.col("total_price"), F.nullif(F.col("priced_count"), F.lit(0)))))


def price_by_year_built(cleaned: DataFrame) -> DataFrame:
    """Average sale price and appraised value per build year."""
    return (cleaned.filter(F.col("year_built").isNotNull()).groupBy("year_built")
            .agg(F.count(F.lit(1)).alias("sale_count"), F.avg("sale_price").alias("average_sale_price"),
                 F.avg("total_value").alias("average_total_value"))
            .orderBy("year_built"))


def owner_state_counts(cleaned: DataFrame) -> DataFrame:
    """Sales per owner mailing state, NULL included."""
    return cleaned.groupBy("owner_split_state").agg(F.count(F.lit(1)).alias("sale_count"))


def price_band_by_land_class(classed: DataFrame) -> DataFrame:
    """Sales and acreage per (land class, price band)."""
    return (classed.groupBy("land_class", price_band().alias("sales_group"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("acreage").alias("total_acreage")))


def vacancy_by_land_class(classed: DataFrame) -> DataFrame:
    """Sales and average price per (land class, recoded vacancy flag)."""
    return (classed.groupBy("land_class", "sold_as_vacant")
            .agg(F.count(F.lit(1)).alias("sale_count"), F.avg("sale_price").alias("average_sale_price")))


def top_parcels_by_sales(cleaned: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` parcels with the most cleaned sale records, ties by parcel id."""
    per_parcel = (cleaned.filter(F.col("parcel_id").isNotNull()).groupBy("parcel_id")
                  .agg(F.count(F.lit(1)).alias("sale_count"),
                       F.min("sale_date_converted").alias("first_sale_date"),
                       F.max("sale_date_converted").alias("last_sale_date")))
    top = per_parcel.orderBy(F.desc("sale_count"), "parcel_id").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("sale_count"), "parcel_id"))
    return top.select(rank.alias("sales_rank"), "parcel_id", "sale_count", "first_sale_date",
                      "last_sale_date")


def repeat_sale_pairs(cleaned: DataFrame) -> DataFrame:
    """Consecutive sales of each parcel, with the price change and the days between them.

    Sales are ordered by (date, record id) within a parcel. To keep a parcel
    with a large share of all sales from landing in one task, predecessors are
    found in two levels: within each (parcel, day) by a window, and for a
    day's first sale from the last sale of the parcel's previous sale day,
    taken from a per-day summary that has at most one row per calendar day.
    """
    s = cleaned.filter(F.col("parcel_id").isNotNull()).select(
        "parcel_id", "unique_id", F.col("sale_date_converted").alias("d"), F.col("sale_price").alias("p"))
    within = Window.partitionBy("parcel_id", "d").orderBy("unique_id")
    s = s.withColumns({"_prev_id": F.lag("unique_id").over(within), "_prev_p": F.lag("p").over(within)})
    days = s.groupBy("parcel_id", "d").agg(F.max_by(F.struct("unique_id", "p"), "unique_id").alias("last"))
    by_day = Window.partitionBy("parcel_id").orderBy("d")
    days = days.select("parcel_id", "d", F.lag("d").over(by_day).alias("_pd"),
                       F.lag("last").over(by_day).alias("_plast"))
    s = s.join(days, ["parcel_id", "d"])
    first_of_day = F.col("_prev_id").isNull()
    earlier_id = F.when(first_of_day, F.col("_plast.unique_id")).otherwise(F.col("_prev_id"))
    earlier_date = F.when(first_of_day, F.col("_pd")).otherwise(F.col("d"))
    earlier_price = F.when(first_of_day, F.col("_plast.p")).otherwise(F.col("_prev_p"))
    out = s.select("parcel_id", earlier_id.alias("earlier_unique_id"),
                   F.col("unique_id").alias("later_unique_id"), earlier_date.alias("earlier_date"),
                   F.col("d").alias("later_date"), earlier_price.alias("earlier_price"),
                   F.col("p").alias("later_price"))
    return (out.filter(F.col("earlier_unique_id").isNotNull())
            .withColumns({"price_change": F.col("later_price") - F.col("earlier_price"),
                          "days_between": F.datediff("later_date", "earlier_date")}))


def approx_price_quantiles(cleaned: DataFrame) -> DataFrame:
    """Approximate quartiles of sale price per property city (mergeable sketches, no sort)."""
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], 10000)
    return (cleaned.filter(F.col("sale_price").isNotNull())
            .groupBy(F.col("property_split_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("price_count"), q.alias("q"))
            .select("city", "price_count", F.col("q")[0].alias("price_q25"),
                    F.col("q")[1].alias("price_median"), F.col("q")[2].alias("price_q75")))


def approx_distinct_parcels(cleaned: DataFrame) -> DataFrame:
    """Sales and approximate distinct parcels per property city (HyperLogLog++)."""
    return (cleaned.groupBy(F.col("property_split_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("sale_count"),
                 F.approx_count_distinct("parcel_id", 0.01).alias("distinct_parcels")))


def owner_occupied_share(cleaned: DataFrame) -> DataFrame:
    """Share of sales whose owner's mailing street is the property's street, per city and year sold.

    Streets compare with spaces trimmed and letter case ignored; the share is
    over sales whose owner street is known.
    """
    owner = F.upper(F.trim(F.col("owner_split_address")))
    prop = F.upper(F.trim(F.col("property_split_address")))
    known = F.col("owner_split_address").isNotNull()
    counts = (cleaned.groupBy(F.col("property_split_city").alias("city"),
                              F.year("sale_date_converted").alias("year_sold"))
              .agg(F.count(F.lit(1)).alias("sale_count"),
                   F.count(F.when(known, F.lit(1))).alias("owner_street_known"),
                   F.count(F.when(known & (owner == prop), F.lit(1))).alias("owner_occupied")))
    return counts.withColumn("owner_occupied_percentage",
                             F.try_divide(F.col("owner_occupied").cast("double"),
                                          F.nullif(F.col("owner_street_known"), F.lit(0)).cast("double"))
                             * 100)
