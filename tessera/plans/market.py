"""What the cleaned sales tell about homes and prices: a register, comparable sales, an index and a study of appraisals.

Every function takes cleaned sales (``housing.clean``). Sales are first reduced
to one row per group and day wherever an order in time matters, so a group with a
large share of all sales is spread over many tasks and only its calendar meets in one.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.analysis import exact_medians

# A home: condominium units share a parcel and differ in their address.
HOME = ["parcel_id", "property_split_address"]
# A deed names one price for all the properties it covers.
DEED = ["legal_reference", "sale_date_converted", "sale_price"]
# Facts of the register, each taken from the latest sale that states it.
FACTS = ["property_split_city", "land_use", "owner_name", "acreage", "total_value", "year_built", "bedrooms"]


def property_register(cleaned: DataFrame) -> DataFrame:
    """One row per home with its latest known facts, its number of sales and its last price."""
    when = F.struct("sale_date_converted", "unique_id")
    latest = lambda c, known: F.max_by(c, F.when(known, when))
    priced = F.col("sale_price") > 0
    return (cleaned.filter(F.col("parcel_id").isNotNull()).groupBy(*HOME)
            .agg(*[latest(c, F.col(c).isNotNull()).alias(c) for c in FACTS],
                 F.count(F.lit(1)).alias("sale_count"), F.min("sale_date_converted").alias("first_sale_date"),
                 F.max("sale_date_converted").alias("last_sale_date"), latest("sale_price", priced).alias("last_price"),
                 latest("sale_date_converted", priced).alias("last_price_date")))


def allocate_deed_prices(cleaned: DataFrame) -> DataFrame:
    """Each sale's share of its deed's price: by appraised value where all properties of the deed have one, else equal."""
    value = F.col("total_value")
    deeds = (cleaned.groupBy(*[F.col(c).alias(f"_{c}") for c in DEED])
             .agg(F.count(F.lit(1)).alias("property_count"), F.sum(F.when(value > 0, value)).alias("_sum"),
                  F.count(F.when(value > 0, 1)).alias("_valued")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DEED]
    share = F.when(F.col("_valued") == F.col("property_count"), value / F.col("_sum")).otherwise(1 / F.col("property_count"))
    return (cleaned.select("unique_id", "total_value", *DEED).join(deeds, same)
            .select("unique_id", "property_count", share.alias("price_share"), (F.col("sale_price") * share).alias("allocated_price")))


# Comparable sales -----------------------------------------------------------

def _latest_first(sales: Column, n: int) -> Column:
    """The ``n`` latest of an array of (day, unique_id, price)."""
    return F.slice(F.sort_array(sales, asc=False), 1, n)


def comparable_sales(cleaned: DataFrame, n: int = 5) -> DataFrame:
    """The median price of the ``n`` latest earlier sales in the same city of the same land use and bedrooms.

    Each group keeps at most ``n`` sales a day. Every day with a price gets the
    ``n`` latest sales up to it from as many days, and every other day takes
    over those of the last priced day before it.
    """
    group = ["_city", "_use", "_beds"]
    rows = cleaned.select("unique_id", F.col("sale_date_converted").alias("_day"), F.col("sale_price").alias("_price"),
                          F.col("property_split_city").alias("_city"), F.col("land_use").alias("_use"),
                          F.coalesce(F.col("bedrooms").cast("string"), F.lit("")).alias("_beds"))
    placed = rows.filter(F.col("_city").isNotNull() & F.col("_use").isNotNull())
    rank = F.row_number().over(Window.partitionBy(*group, "_day").orderBy(F.desc("unique_id")))
    daily = (placed.filter(F.col("_price") > 0).withColumn("_rank", rank).filter(F.col("_rank") <= n)
             .groupBy(*group, "_day").agg(F.collect_list(F.struct("_day", "unique_id", "_price")).alias("_top")))
    by_day = Window.partitionBy(*group).orderBy("_day")
    recent = F.flatten(F.collect_list("_top").over(by_day.rowsBetween(1 - n, 0)))
    daily = daily.select(*group, "_day", _latest_first(recent, n).alias("_recent"))
    days = placed.select(*group, "_day").distinct().join(daily, [*group, "_day"], "left")
    before = F.last("_recent", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    prices = F.sort_array(F.coalesce(before["_price"], F.array().cast("array<double>")))
    days = days.select(*group, "_day", prices.alias("_prices"))
    found = rows.join(days, [*group, "_day"], "left")
    size = F.coalesce(F.size("_prices"), F.lit(0))
    middle = lambda i: F.element_at("_prices", F.floor(i).cast("int"))
    median = (middle((size + 1) / 2) + middle(size / 2 + 1)) / 2
    return found.select("unique_id", F.greatest(size, F.lit(0)).alias("comparable_count"),
                        F.when(size > 0, median).alias("comparable_price"))


# Price index ----------------------------------------------------------------

def quarter_pairs(cleaned: DataFrame) -> DataFrame:
    """Per two quarters between which homes were resold: the resales and the sum of their log price ratios."""
    used = cleaned.filter((F.col("sale_price") > 0) & F.col("parcel_id").isNotNull() & F.col("property_split_address").isNotNull())
    # Sales of one day share a quarter, so only a day's first and last price can stand in a pair.
    days = used.groupBy(*HOME, F.col("sale_date_converted").alias("day")).agg(
        F.min_by("sale_price", "unique_id").alias("first"), F.max_by("sale_price", "unique_id").alias("last"))
    before = Window.partitionBy(*HOME).orderBy("day")
    pairs = days.select(F.trunc(F.lag("day").over(before), "quarter").alias("earlier"), F.trunc("day", "quarter").alias("later"),
                        F.log(F.col("first") / F.lag("last").over(before)).alias("ratio"))
    return pairs.filter(F.col("earlier") < F.col("later")).groupBy("earlier", "later").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("ratio").alias("ratios"))


def solve_levels(pairs: list[tuple[dt.date, dt.date, int, float]]) -> list[tuple[dt.date, int, float | None]]:
    """(quarter, pairs, index) by least squares over (earlier, later, pairs, sum of log ratios); the earliest is 100.

    Quarters that no chain of pairs links to the earliest have no index.
    """
    count, linked = defaultdict(int), defaultdict(set)
    for a, b, n, _ in pairs:
        count[a] += n
        count[b] += n
        linked[a].add(b)
        linked[b].add(a)
    if not count:
        return []
    first = min(count)
    reached, ahead = {first}, [first]
    while ahead:
        new = linked[ahead.pop()] - reached
        reached |= new
        ahead += new
    free = {q: i for i, q in enumerate(sorted(reached - {first}))}
    system, right = np.zeros((len(free), len(free))), np.zeros(len(free))
    for a, b, n, ratios in pairs:
        for here, other, sign in ((a, b, -1), (b, a, 1)):
            if here in free:
                system[free[here], free[here]] += n
                right[free[here]] += sign * ratios
                if other in free:
                    system[free[here], free[other]] -= n
    level = np.linalg.solve(system, right)
    index = lambda q: 100.0 if q == first else 100 * math.exp(level[free[q]]) if q in free else None
    return [(q, count[q], index(q)) for q in sorted(count)]


def repeat_sales_price_index(cleaned: DataFrame) -> DataFrame:
    """Quarterly price index from homes sold more than once.

    Spark sums the pairs of sales per two quarters; those few sums are solved on the driver.
    """
    pairs = [tuple(r) for r in quarter_pairs(cleaned).collect()]  # at most one row per two quarters of the calendar
    return cleaned.sparkSession.createDataFrame(solve_levels(pairs), "quarter_start date, pair_count bigint, price_index double")


# Appraisals -----------------------------------------------------------------

def usable_ratios(cleaned: DataFrame) -> DataFrame:
    """Appraised value over price of sales whose deed covers nothing else, per city."""
    single = (cleaned.groupBy("legal_reference")
              .agg(F.count(F.lit(1)).alias("_n"), F.max("property_split_city").alias("city"),
                   F.max("sale_price").alias("price"), F.max("total_value").alias("value")))
    return (single.filter((F.col("_n") == 1) & (F.col("price") > 0) & (F.col("value") > 0))
            .select("city", "price", "value", (F.col("value") / F.col("price")).alias("ratio")))


def assessment_ratio_study(ratios: DataFrame) -> DataFrame:
    """How close appraised values come to prices in each city, and how evenly; ``ratios`` is read three times."""
    medians = exact_medians(ratios, ["city"], "ratio", "median_ratio").withColumnRenamed("city", "_city")
    spread = F.abs(F.col("ratio") - F.col("median_ratio"))
    cities = (ratios.join(medians, F.col("city").eqNullSafe(F.col("_city"))).groupBy("city", "median_ratio")
              .agg(F.count(F.lit(1)).alias("sale_count"), (F.sum("value") / F.sum("price")).alias("weighted_mean_ratio"),
                   F.avg(spread).alias("_spread"), F.avg("ratio").alias("_mean")))
    return cities.select("city", "sale_count", "median_ratio", "weighted_mean_ratio",
                         (100 * F.col("_spread") / F.col("median_ratio")).alias("coefficient_of_dispersion"),
                         (F.col("_mean") / F.col("weighted_mean_ratio")).alias("price_related_differential"))
