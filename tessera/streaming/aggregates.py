"""Running aggregates kept current as daily reports stream in.

Both jobs keep their per-key totals in Structured Streaming state, stored in
the query's checkpoint, so a restart resumes from the last committed batch
with no row lost or counted twice. No watermark is set: a report that arrives
after its day or week has passed still amends that row. The state holds one
row per key (per date, or per area and week), not per report.

Each micro-batch emits only the keys whose totals changed (update mode) and
writes them to a folder of its own, with those of some earlier batches (see
``batches``), so that the folders to read stay few. A key's current totals are
those of the last batch that holds it. A batch never touches what others
wrote, and one that is rerun after a stop replaces only its own folder, so a
stop at any moment neither loses nor doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import percentage, text_to_int
from tessera.sources.schemas import EPI_DEATHS
from tessera.streaming.batches import BATCH, finished_batches, newest, read_batches, write_batch


def read_reports(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the deaths reports arriving as Parquet files in ``source_dir``, oldest file first."""
    return (spark.readStream.schema(EPI_DEATHS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(totals: DataFrame, keys: list[str], checkpoint: str, output_path: str, once: bool) -> DataFrame:
    """Run the stream and return each key's totals from the last batch that changed them."""
    totals = totals.withColumn(BATCH, F.lit(0).cast("bigint"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        write_batch(batch, output_path, batch_id, lambda rows: newest(rows, keys))

    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    spark = totals.sparkSession
    return newest(read_batches(spark, output_path, totals.schema, finished_batches(spark, checkpoint)), keys).drop(BATCH)


def global_daily_totals_stream(reports: DataFrame) -> DataFrame:
    """Streaming worldwide new cases, new deaths and their ratio per report date."""
    totals = (reports.filter(F.col("continent").isNotNull())
              .groupBy("date")
              .agg(F.sum("new_cases").alias("total_new_cases"),
                   F.sum(text_to_int("new_deaths")).cast("bigint").alias("total_new_deaths")))
    return totals.select("date", "total_new_cases", "total_new_deaths",
                         percentage(F.col("total_new_deaths"), F.col("total_new_cases"))
                         .alias("death_percentage"))


def weekly_location_totals_stream(reports: DataFrame) -> DataFrame:
    """Streaming weekly sums per area, by event-time week starting on Monday."""
    # 1970-01-01 was a Thursday, so a four-day offset starts the windows on Mondays.
    week = F.window(F.col("date"), "7 days", "7 days", "4 days")
    totals = (reports.groupBy("iso_code", week.alias("week"))
              .agg(F.count(F.lit(1)).alias("report_rows"), F.sum("new_cases").alias("new_cases_sum"),
                   F.sum(text_to_int("new_deaths")).cast("bigint").alias("new_deaths_sum")))
    return totals.select("iso_code", F.to_date("week.start").alias("week_start"), "report_rows",
                         "new_cases_sum", "new_deaths_sum")


def run_global_daily_totals(spark: SparkSession, source_dir: str, checkpoint: str, output_path: str,
                            once: bool = True, files_per_batch: int = 1) -> DataFrame:
    """Keep the worldwide daily totals at ``output_path`` current; with ``once``, process what has arrived."""
    totals = global_daily_totals_stream(read_reports(spark, source_dir, files_per_batch))
    return _run(totals, ["date"], checkpoint, output_path, once)


def run_weekly_location_totals(spark: SparkSession, source_dir: str, checkpoint: str, output_path: str,
                               once: bool = True, files_per_batch: int = 1) -> DataFrame:
    """Keep the weekly per-area totals at ``output_path`` current; with ``once``, process what has arrived."""
    totals = weekly_location_totals_stream(read_reports(spark, source_dir, files_per_batch))
    return _run(totals, ["iso_code", "week_start"], checkpoint, output_path, once)
