"""One sound row per area and day from the daily epidemic tables, and what even series allow to be measured.

Raw reports repeat, come revised or out of order, skip days and leave counts
out. ``merged_reports`` and ``daily_case_series`` put that right; the other
functions read their results. Windows run over one row per area and day, so
the largest task holds one area's calendar, however often its reports repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import percentage, text_to_int

AREA_COLUMNS = ["continent", "location"]
DEATHS_COLUMNS = ["population", "total_cases", "new_cases", "total_deaths", "new_deaths", "reproduction_rate",
                  "icu_patients", "hosp_patients"]
VACCINATIONS_COLUMNS = ["new_tests", "total_tests", "positive_rate", "tests_units", "total_vaccinations",
                        "people_vaccinated", "people_fully_vaccinated", "new_vaccinations", "stringency_index"]
# The longest delay between cases and deaths that is looked for, in days, and the fewest days that show one.
LONGEST_LAG, FEWEST_PAIRS = 56, 30


def merged_reports(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per area and day found in either table, each column holding its largest value of that day.

    The tables are stacked and aggregated at once, so an area-day missing from
    one of them needs no outer join, and copies shrink before the shuffle.
    """
    d = deaths.withColumns({c: text_to_int(c) for c in ("total_deaths", "new_deaths")})
    key = [F.col("iso_code"), F.to_date("date").alias("report_date")]
    rows = d.select(*key, *AREA_COLUMNS, *DEATHS_COLUMNS).unionByName(
        vaccinations.select(*key, *AREA_COLUMNS, *VACCINATIONS_COLUMNS), allowMissingColumns=True)
    return rows.groupBy("iso_code", "report_date").agg(
        *[F.max(c).alias(c) for c in AREA_COLUMNS + DEATHS_COLUMNS + VACCINATIONS_COLUMNS])


def daily_case_series(deaths: DataFrame) -> DataFrame:
    """Cases and deaths of every calendar day of an area; a report is spread over the days since the one before."""
    reports = (deaths.groupBy("iso_code", F.to_date("date").alias("report_date"))
               .agg(F.max("new_cases").alias("cases"), F.max(text_to_int("new_deaths")).alias("deaths")))
    before = F.lag("report_date").over(Window.partitionBy("iso_code").orderBy("report_date"))
    covered = F.coalesce(F.datediff("report_date", before), F.lit(1))
    days = F.explode(F.sequence(F.date_sub("report_date", F.col("days_covered") - 1), "report_date"))
    return (reports.withColumn("days_covered", covered)
            .select("iso_code", days.alias("day"), "days_covered",
                    (F.col("cases") / F.col("days_covered")).alias("daily_cases"),
                    (F.col("deaths") / F.col("days_covered")).alias("daily_deaths")))


def country_series(deaths: DataFrame) -> DataFrame:
    """The daily series of countries: areas that carry a continent on some row."""
    known = deaths.filter(F.col("continent").isNotNull()).select("iso_code").distinct()
    return daily_case_series(deaths).join(known, "iso_code", "left_semi")


# Running and daily counts ---------------------------------------------------

def _fill_totals(rows: DataFrame, total: str, step: Column, order: Column) -> DataFrame:
    """Fill missing ``total`` values, in ``order``, with the one before plus ``step``.

    Every known total begins a run. Within it the steps are summed, and what
    follows a missing step or a sum below zero stays empty.
    """
    area = Window.partitionBy("iso_code").orderBy(order)
    rows = rows.withColumn("_step", step).withColumn("_run", F.count(total).over(area))
    run = Window.partitionBy("iso_code", "_run").orderBy(order)
    missing = F.col(total).isNull()
    rows = rows.withColumns({"_sum": F.sum(F.coalesce(total, "_step")).over(run),
                             "_gaps": F.count(F.when(missing & F.col("_step").isNull(), 1)).over(run)})
    rows = rows.withColumn("_least", F.min(F.when(missing, F.col("_sum"))).over(run))
    good = (F.col("_run") > 0) & (F.col("_gaps") == 0) & (F.col("_least") >= 0)
    return rows.withColumn(total, F.when(missing & good, F.col("_sum")).otherwise(F.col(total))).drop(
        "_step", "_run", "_sum", "_gaps", "_least")


def _reconcile(rows: DataFrame, total: str, new: str, difference: str) -> DataFrame:
    area = Window.partitionBy("iso_code").orderBy("report_date")
    rows = _fill_totals(rows, total, F.col(new), F.col("report_date").asc())
    rows = _fill_totals(rows, total, -F.lead(new).over(area), F.col("report_date").desc())
    change = F.col(total) - F.lag(total).over(area)
    rows = rows.withColumn(new, F.coalesce(F.col(new), change))
    return rows.withColumn(difference, change - F.col(new))


def reconcile_report_counts(reports: DataFrame) -> DataFrame:
    """Restore missing running and daily counts from each other, and show what still does not add up."""
    rows = reports.select("iso_code", "report_date", "total_cases", "new_cases",
                          F.col("total_deaths").cast("bigint"), F.col("new_deaths").cast("bigint"))
    rows = _reconcile(rows, "total_cases", "new_cases", "case_difference")
    rows = _reconcile(rows, "total_deaths", "new_deaths", "death_difference")
    return rows.select("iso_code", "report_date", "total_cases", "new_cases", "case_difference",
                       "total_deaths", "new_deaths", "death_difference")


# Comparisons ----------------------------------------------------------------

def fatality_by_vaccination_coverage(reports: DataFrame) -> DataFrame:
    """Deaths as a share of cases per quarter and tenth of the population vaccinated by then."""
    so_far = Window.partitionBy("iso_code").orderBy("report_date")
    vaccinated = F.coalesce(F.last("people_vaccinated", ignorenulls=True).over(so_far), F.lit(0.0))
    rows = (reports.withColumn("_vaccinated", vaccinated)
            .filter(F.col("continent").isNotNull() & (F.col("population") > 0)))
    tenth = F.floor(F.col("_vaccinated") / F.col("population") * 100 / 10) * 10
    groups = (rows.groupBy(F.trunc("report_date", "quarter").alias("quarter_start"),
                           F.greatest(F.lit(0), F.least(F.lit(90), tenth)).cast("int").alias("coverage_from"))
              .agg(F.count_distinct("iso_code").alias("country_count"), F.sum("new_cases").alias("new_cases_sum"),
                   F.sum("new_deaths").cast("bigint").alias("new_deaths_sum")))
    return groups.withColumn("case_fatality_percentage",
                             percentage(F.col("new_deaths_sum"), F.col("new_cases_sum")))


def outbreak_waves(series: DataFrame) -> DataFrame:
    """Unbroken runs of days whose seven-day mean of cases stays above the country's overall mean."""
    country = Window.partitionBy("iso_code")
    by_day = country.orderBy("day")
    level = F.avg("daily_cases").over(country)
    rows = series.withColumns({"_level": level, "_smooth": F.avg("daily_cases").over(by_day.rowsBetween(-6, 0))})
    high = F.coalesce((F.col("_level") > 0) & (F.col("_smooth") > 1.000001 * F.col("_level")), F.lit(False))
    rows = rows.withColumn("_high", high)
    begins = F.col("_high") & ~F.coalesce(F.lag("_high").over(by_day), F.lit(False))
    rows = rows.withColumn("_begins", begins.cast("int"))
    rows = rows.withColumn("wave_number", F.sum("_begins").over(by_day).cast("int")).filter("_high")
    peak = F.max("_smooth").over(Window.partitionBy("iso_code", "wave_number"))
    return (rows.withColumn("_peak", peak).groupBy("iso_code", "wave_number")
            .agg(F.min("day").alias("start_day"),
                 F.min(F.when(F.col("_smooth") >= 0.999999 * F.col("_peak"), F.col("day"))).alias("peak_day"),
                 F.max("day").alias("end_day"), F.max("_smooth").alias("peak_cases"),
                 F.sum("daily_cases").alias("wave_cases")))


def case_death_lag(series: DataFrame) -> DataFrame:
    """The delay in days at which each country's deaths follow its cases most closely.

    Each day is paired with the deaths of itself and the following days inside
    its task; only sums per country and delay are shuffled.
    """
    ahead = Window.partitionBy("iso_code").orderBy("day").rowsBetween(0, LONGEST_LAG)
    pairs = (series.withColumn("_ahead", F.collect_list(F.struct("daily_deaths")).over(ahead))
             .select("iso_code", F.col("daily_cases").alias("x"), F.posexplode("_ahead").alias("lag_days", "later"))
             .select("iso_code", "lag_days", "x", F.col("later.daily_deaths").alias("y")))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    lags = pairs.groupBy("iso_code", "lag_days").agg(
        F.count(x).alias("pair_count"), F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("correlation"),
        ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("_vary"))
    usable = (F.col("pair_count") >= FEWEST_PAIRS) & F.col("_vary")
    lags = lags.withColumn("correlation", F.when(usable, F.col("correlation")))
    best = F.max("correlation").over(Window.partitionBy("iso_code"))
    near = F.when(F.col("correlation") >= F.col("_best") - 1e-9, F.struct("lag_days", "correlation", "pair_count"))
    return (lags.withColumn("_best", best).groupBy("iso_code").agg(F.min(near).alias("_lag"))
            .select("iso_code", "_lag.lag_days", "_lag.correlation", "_lag.pair_count"))
