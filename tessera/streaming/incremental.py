"""Incremental jobs that keep a derived table equal to a full recomputation as rows arrive.

Sale cleaning and the date-joined running vaccination totals are not sums
that a state store can keep: a late record can fill an earlier record's
address, make it a duplicate, or shift every later running total of its
area. These jobs therefore merge each micro-batch into the derived table by
recomputing only the sales or locations that the batch concerns, from every
row received for them. Their new rows carry the batch's number, and the last
batch that wrote a sale or location counts.

The streaming checkpoint records which files each batch read, and a batch
writes only folders of its own (see ``batches``), so a restart reruns an
unfinished batch with the same rows and the same earlier results: nothing is
lost and nothing is counted twice. After every batch the derived table equals
the batch job over all rows received so far.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.cleaning import group_minimum
from tessera.plans import housing
from tessera.plans.epidemic import vaccinated_percentage_by_date
from tessera.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS, PARCEL_SALES
from tessera.streaming.batches import BATCH, finished_batches, newest, read_batches, without_replaced, write_batch

SALE = "_sale"
# These tables hold every row received, so their rows are seldom written again.
_read = functools.partial(read_batches, fanout=16)
_write = functools.partial(write_batch, fanout=16)


def sale_key() -> Column:
    """A hash of what every record of one sale shares, whether or not its address is filled.

    Duplicates agree on parcel, price, sale day and deed (and on the address,
    which the fill may supply), so the records of one duplicate group share
    this key. Two sales whose hashes collide are recomputed together, which
    changes nothing. Zero prices are normalised so that -0.0 and 0.0, which
    compare equal, hash alike.
    """
    price = F.when(F.col("sale_price") == 0, F.lit(0.0)).otherwise(F.col("sale_price"))
    return F.xxhash64("parcel_id", price, F.to_date("sale_date"), "legal_reference", F.col("parcel_id").isNull())


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           once: bool) -> None:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()


def read_sales_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream sale records arriving as Parquet files in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(PARCEL_SALES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


# Sales ----------------------------------------------------------------------

RECEIVED_SALES = T.StructType([*PARCEL_SALES.fields, T.StructField(SALE, T.LongType())])
ADDRESSES = "parcel_id string, _fill string"
WAITING = f"parcel_id string, {SALE} bigint"
FILLS = "parcel_id string, _old string, _fill string"
RECOMPUTED = f"{SALE} bigint, {BATCH} bigint"
CITY_COUNTS = "city string, sales bigint, property_count bigint"


def _cleaned_schema(spark: SparkSession) -> T.StructType:
    none = housing.clean(spark.createDataFrame([], RECEIVED_SALES))
    return T.StructType([*none.schema.fields, T.StructField(BATCH, T.LongType())])


def _smallest(addresses: DataFrame) -> DataFrame:
    return addresses.groupBy("parcel_id").agg(F.min("_fill").alias("_fill"))


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("city").agg(*[F.sum(c).alias(c) for c in ("sales", "property_count")])


def _counted(cleaned: DataFrame, sign: int) -> DataFrame:
    """Sales per city, to add (1) or to take off (-1)."""
    city = F.col("property_split_city")
    return cleaned.groupBy(city.alias("city")).agg(
        (F.count(F.lit(1)) * sign).alias("sales"), (F.count(city) * sign).alias("property_count"))


def run_sale_cleaning(spark: SparkSession, source_dir: str, work: str, once: bool = True,
                      city_counts: bool = False, files_per_batch: int = 1) -> DataFrame:
    """Merge arriving sale records into a cleaned table below ``work``, and return that table.

    Besides the received records, the job keeps each parcel's smallest address,
    which the fill gives to its address-less records. A batch recomputes the
    sales that its own records repeat, and those with address-less records of
    parcels whose smallest address it changes. Its other records are the only
    ones of their sales: they are cleaned without looking for duplicates, so
    whole records are shuffled only for the few sales that are recomputed. With
    ``city_counts`` the job also keeps, per property city, how many sales each
    batch added and took off.
    """
    received, addresses, waiting, fills, recomputed, cleaned, counts = (
        f"{work}/{name}" for name in ("received", "addresses", "waiting", "fills", "recomputed", "cleaned", "city_counts"))
    schema = _cleaned_schema(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        batch = batch.withColumn(SALE, sale_key())
        _write(batch, received, batch_id)
        _write(group_minimum(batch, "parcel_id", "property_address"), addresses, batch_id, _smallest)
        earlier = _read(spark, received, RECEIVED_SALES, batch_id)

        # Address-less records are few. Once they and what fills them are written, Spark knows so and need not shuffle the rest.
        needs = F.col("property_address").isNull() & F.col("parcel_id").isNotNull()
        _write(batch.filter(needs).select("parcel_id", SALE), waiting, batch_id)
        parcels = _read(spark, waiting, WAITING, batch_id + 1).select("parcel_id")
        before = _read(spark, addresses, ADDRESSES, batch_id).select("parcel_id", F.col("_fill").alias("_old"), "_fill")
        added = (batch.filter(F.col("property_address").isNotNull())
                 .select("parcel_id", F.lit(None).cast("string").alias("_old"), F.col("property_address").alias("_fill")))
        (before.union(added).join(parcels, "parcel_id", "left_semi").groupBy("parcel_id")
         .agg(F.min("_old").alias("_old"), F.min("_fill").alias("_fill"))
         .write.mode("overwrite").parquet(f"{fills}/batch-{batch_id}"))
        known = spark.read.schema(FILLS).parquet(f"{fills}/batch-{batch_id}")
        changed = known.filter(F.col("_old").isNull() | (F.col("_fill") < F.col("_old")))
        reopened = _read(spark, waiting, WAITING, batch_id).join(changed, "parcel_id", "left_semi").select(SALE)

        keys = earlier.select(SALE, F.lit(0).alias("_new")).union(batch.select(SALE, F.lit(1).alias("_new")))
        repeated = (keys.groupBy(SALE).agg(F.count(F.lit(1)).alias("_records"), F.max("_new").alias("_new"))
                    .filter((F.col("_records") > 1) & (F.col("_new") == 1)).select(SALE))
        _write(reopened.union(repeated).distinct().withColumn(BATCH, number), recomputed, batch_id)
        concerned = _read(spark, recomputed, RECOMPUTED, batch_id + 1).filter(F.col(BATCH) == batch_id).select(SALE)

        # Cleaning passes unknown columns through, so each record keeps its sale's key.
        names = RECEIVED_SALES.names
        several = earlier.select(*names).union(batch.select(*names)).join(concerned, SALE, "left_semi").select(*names)
        single = batch.join(concerned, SALE, "left_anti").select(*names)
        fresh = (housing.deduplicate_sales(housing.before_dedup_with_addresses(several, known))
                 .unionByName(housing.before_dedup_with_addresses(single, known)).transform(housing.drop_raw_columns))
        _write(fresh.withColumn(BATCH, number), cleaned, batch_id, lambda r: without_replaced(
            r, _read(spark, recomputed, RECOMPUTED, batch_id + 1), SALE))
        if city_counts:
            now = _read(spark, cleaned, schema, batch_id + 1).filter(F.col(BATCH) == batch_id)
            replaced = newest(_read(spark, cleaned, schema, batch_id).join(concerned, SALE, "left_semi"), [SALE])
            _write(_add_counts(_counted(now, 1).union(_counted(replaced, -1))), counts, batch_id, _add_counts)

    checkpoint = f"{work}/checkpoint"
    _start(read_sales_stream(spark, source_dir, files_per_batch), handle, checkpoint, once)
    done = finished_batches(spark, checkpoint)
    current = without_replaced(_read(spark, cleaned, schema, done), _read(spark, recomputed, RECOMPUTED, done), SALE)
    return current.drop(SALE, BATCH)


def latest_city_counts(spark: SparkSession, work: str) -> DataFrame:
    """Sales per property city, from what the batches added and took off."""
    added = _read(spark, f"{work}/city_counts", CITY_COUNTS, finished_batches(spark, f"{work}/checkpoint"))
    return _add_counts(added).filter(F.col("sales") > 0).select("city", "property_count")


# Vaccinations ---------------------------------------------------------------

DEATHS_COLUMNS = ["iso_code", "continent", "location", "date", "population", "total_deaths"]
VACCINATIONS_COLUMNS = ["iso_code", "continent", "location", "date", "new_vaccinations", "total_vaccinations"]
CODES = "iso_code string, location string"
PLACES = f"location string, {BATCH} bigint"


def run_rolling_vaccinations(spark: SparkSession, deaths_dir: str, vaccinations_dir: str,
                             work: str, once: bool = True, files_per_batch: int = 1) -> DataFrame:
    """Keep the date-joined running vaccination totals current as both report streams arrive.

    A location's total runs over all its area codes, and ``<work>/codes`` says
    which they are. A late report of either kind recomputes the locations that
    use its code, revising the running totals of their later dates, and
    ``<work>/places`` lists these locations by batch.
    """
    d = (spark.readStream.schema(EPI_DEATHS).option("maxFilesPerTrigger", files_per_batch)
         .parquet(deaths_dir).select(*DEATHS_COLUMNS).withColumn("_src", F.lit("d")))
    v = (spark.readStream.schema(EPI_VACCINATIONS).option("maxFilesPerTrigger", files_per_batch)
         .parquet(vaccinations_dir).select(*VACCINATIONS_COLUMNS).withColumn("_src", F.lit("v")))
    both = d.unionByName(v, allowMissingColumns=True)
    received, codes, recomputed, result = (f"{work}/{name}" for name in ("received", "codes", "places", "result"))
    none = [spark.createDataFrame([], s) for s in (EPI_DEATHS, EPI_VACCINATIONS)]
    schema = T.StructType([*vaccinated_percentage_by_date(*none).schema.fields, T.StructField(BATCH, T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        _write(batch, received, batch_id)
        used = batch.filter(F.col("_src") == "d").select("iso_code", "location").distinct()
        _write(used, codes, batch_id, DataFrame.distinct)
        known = _read(spark, codes, CODES, batch_id + 1).distinct()
        used_now = known.join(batch.select("iso_code"), "iso_code", "left_semi").select("location").distinct()
        _write(used_now.withColumn(BATCH, number), recomputed, batch_id)
        places = _read(spark, recomputed, PLACES, batch_id + 1).filter(F.col(BATCH) == batch_id).select("location")
        their_codes = known.join(places, "location", "left_semi").select("iso_code")
        rows = _read(spark, received, batch.schema, batch_id + 1)
        deaths = rows.filter(F.col("_src") == "d").join(places, "location", "left_semi")
        vaccinations = rows.filter(F.col("_src") == "v").join(their_codes, "iso_code", "left_semi")
        fresh = vaccinated_percentage_by_date(deaths.select(*DEATHS_COLUMNS), vaccinations.select(*VACCINATIONS_COLUMNS))
        _write(fresh.withColumn(BATCH, number), result, batch_id, lambda r: without_replaced(
            r, _read(spark, recomputed, PLACES, batch_id + 1), "location"))

    checkpoint = f"{work}/checkpoint"
    _start(both, handle, checkpoint, once)
    done = finished_batches(spark, checkpoint)
    return without_replaced(_read(spark, result, schema, done), _read(spark, recomputed, PLACES, done), "location").drop(BATCH)
