"""Epidemic time-series reports over the daily deaths and vaccinations tables.

``deaths`` holds one row per reporting area and day (countries, plus roll-up
groups whose continent is NULL), with cumulative and daily case and death
counts; the death counts are stored as text. ``vaccinations`` holds the
testing and vaccination counts for the same areas and days. Every function
takes DataFrames and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import day_number, month_start, week_start
from tessera.functions.numbers import percentage, text_to_double, text_to_int
from tessera.operators.analysis import order_by_position, running_total

# Output columns of the running-vaccination reports, in order; also their sort order.
ROLLING = ["continent", "location", "date", "population", "total_deaths",
           "new_vaccinations", "total_vaccinations", "cumulative_vaccinations"]
ROLLING_ORDER = ["location", "date", "continent", "population", "total_deaths",
                 "new_vaccinations", "total_vaccinations", "cumulative_vaccinations"]


def countries(deaths: DataFrame) -> DataFrame:
    """Country-level rows: roll-up groups carry a NULL continent."""
    return deaths.filter(F.col("continent").isNotNull())


def with_death_counts(deaths: DataFrame) -> DataFrame:
    """The death counts read as integers (blank text is 0, malformed text NULL)."""
    return deaths.withColumns({"total_deaths": text_to_int("total_deaths"),
                               "new_deaths": text_to_int("new_deaths")})


# Browsing -------------------------------------------------------------------

def country_rows(deaths: DataFrame) -> DataFrame:
    """Every country-level report with all its columns, ordered by area code."""
    return order_by_position(countries(deaths), 1)


def vaccination_rows(vaccinations: DataFrame) -> DataFrame:
    """Every testing and vaccination report, ordered by location and date."""
    return order_by_position(vaccinations, 3, 4)


def case_timeline(deaths: DataFrame) -> DataFrame:
    """Core case and death measures per country and day."""
    return (countries(deaths)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy("location", "date"))


def parse_death_counts(deaths: DataFrame) -> DataFrame:
    """All reports with the death counts turned into integers."""
    return with_death_counts(deaths)


# Rates per row --------------------------------------------------------------

def death_percentage(deaths: DataFrame) -> DataFrame:
    """Cumulative deaths as a share of cumulative cases, per country and day."""
    return (countries(deaths)
            .select("location", "date", "total_cases", "total_deaths",
                    percentage(text_to_double("total_deaths"), F.col("total_cases"))
                    .alias("death_percentage"))
            .orderBy("location", "date"))


def infected_percentage(deaths: DataFrame) -> DataFrame:
    """Cumulative cases as a share of population, per country and day."""
    return (countries(deaths)
            .select("location", "date", "population", "total_cases",
                    percentage(F.col("total_cases"), F.col("population")).alias("infected_percentage"))
            .orderBy("location", "date"))


# Peaks and totals -----------------------------------------------------------

def _share(numerator, denominator):
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0.0)))


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Highest case count and highest infected share per (location, population), highest share first."""
    return (countries(deaths)
            .groupBy("location", "population")
            .agg(F.max("total_cases").alias("highest_cases"),
                 (F.max(_share(F.col("total_cases"), F.col("population"))) * 100)
                 .alias("infected_percentage"))
            .orderBy(F.desc_nulls_last("infected_percentage")))


def continent_peak_deaths(deaths: DataFrame) -> DataFrame:
    """Largest single-country cumulative death count in each continent, descending."""
    return (countries(deaths)
            .groupBy("continent")
            .agg(F.max(text_to_int("total_deaths")).alias("highest_deaths"))
            .orderBy(F.desc_nulls_last("highest_deaths")))


def country_death_peaks(deaths: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, descending."""
    return (countries(deaths)
            .groupBy("location")
            .agg(F.max(text_to_int("total_deaths")).alias("highest_deaths"))
            .orderBy(F.desc_nulls_last("highest_deaths")))


def death_count_per_population(deaths: DataFrame) -> DataFrame:
    """Highest death count and highest deaths-to-population share per (location, population)."""
    d = text_to_int("total_deaths")
    return (countries(deaths)
            .groupBy("location", "population")
            .agg(F.max(d).alias("highest_deaths"),
                 (F.max(_share(d, F.col("population"))) * 100).alias("deaths_per_population_percentage"))
            .orderBy(F.desc_nulls_last("deaths_per_population_percentage")))


def continent_death_totals(deaths: DataFrame) -> DataFrame:
    """Per continent, the sum of each member country's highest cumulative death count."""
    per_country = (countries(deaths)
                   .groupBy("continent", "location")
                   .agg(F.max(text_to_int("total_deaths")).alias("highest")))
    return (per_country.groupBy("continent")
            .agg(F.count(F.lit(1)).alias("countries"),
                 F.sum("highest").cast("bigint").alias("total_deaths")))


def global_totals(deaths: DataFrame) -> DataFrame:
    """One worldwide row: summed daily cases and deaths over all countries, and their ratio."""
    totals = (countries(deaths)
              .agg(F.sum("new_cases").alias("total_cases"),
                   F.sum(text_to_int("new_deaths")).cast("bigint").alias("total_deaths")))
    return totals.withColumn("death_percentage",
                             percentage(F.col("total_deaths"), F.col("total_cases")))


def global_daily_totals(deaths: DataFrame) -> DataFrame:
    """Worldwide new cases, new deaths and their ratio for each report date."""
    daily = (countries(deaths)
             .groupBy("date")
             .agg(F.sum("new_cases").alias("total_new_cases"),
                  F.sum(text_to_int("new_deaths")).cast("bigint").alias("total_new_deaths")))
    return daily.withColumn("death_percentage",
                            percentage(F.col("total_new_deaths"), F.col("total_new_cases")))


def peak_daily_cases(deaths: DataFrame) -> DataFrame:
    """Largest single report of new cases per country and the first date it occurred."""
    # The smallest (-new_cases, date) is the peak value on its earliest date.
    key = F.when(F.col("new_cases").isNotNull(),
                 F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("date")))
    best = countries(deaths).groupBy("location").agg(F.min(key).alias("best"))
    return best.select("location", (-F.col("best.neg")).alias("peak_new_cases"),
                       F.col("best.date").alias("peak_date"))


def country_latest_status(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Latest reported cases, deaths, rates and vaccinations per country."""
    per_day = (countries(deaths)
               .groupBy("location", "date")
               .agg(F.max("total_cases").alias("total_cases"),
                    F.max(text_to_int("total_deaths")).alias("total_deaths"),
                    F.max("population").alias("population")))
    latest = (per_day.groupBy("location")
              .agg(F.max(F.struct("date", "total_cases", "total_deaths", "population")).alias("s"))
              .select("location", F.col("s.date").alias("latest_date"), "s.total_cases",
                      "s.total_deaths", "s.population"))
    vacc = (vaccinations.filter(F.col("total_vaccinations").isNotNull())
            .groupBy("location", "date").agg(F.max("total_vaccinations").alias("tv"))
            .groupBy("location").agg(F.max_by("tv", "date").alias("latest_total_vaccinations")))
    return (latest.join(vacc, "location", "left")
            .select("location", "latest_date", "total_cases", "total_deaths", "population",
                    percentage(F.col("total_deaths"), F.col("total_cases")).alias("death_percentage"),
                    percentage(F.col("total_cases"), F.col("population")).alias("infected_percentage"),
                    "latest_total_vaccinations"))


# Calendar windows -----------------------------------------------------------

def seven_day_average_cases(deaths: DataFrame) -> DataFrame:
    """Seven-calendar-day average of new cases and new deaths per country and report date."""
    per_day = (countries(deaths)
               .groupBy("location", "date")
               .agg(F.sum("new_cases").alias("cases"),
                    F.sum(text_to_int("new_deaths")).alias("deaths"))
               .withColumn("_day", day_number("date")))
    w = Window.partitionBy("location").orderBy("_day").rangeBetween(-6, 0)
    return per_day.select("location", "date",
                          (F.sum("cases").over(w) / 7).alias("cases_7day_average"),
                          (F.sum("deaths").over(w) / 7).alias("deaths_7day_average"))


def weekly_location_totals(deaths: DataFrame) -> DataFrame:
    """Weekly sums of new cases and deaths per reporting area, roll-up groups included."""
    return (deaths.groupBy("iso_code", week_start("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("report_rows"),
                 F.sum("new_cases").alias("new_cases_sum"),
                 F.sum(text_to_int("new_deaths")).cast("bigint").alias("new_deaths_sum")))


def case_fatality_by_month(deaths: DataFrame) -> DataFrame:
    """Monthly deaths as a share of cases for each continent."""
    monthly = (countries(deaths)
               .groupBy("continent", month_start("date").alias("month"))
               .agg(F.sum("new_cases").alias("new_cases_sum"),
                    F.sum(text_to_int("new_deaths")).cast("bigint").alias("new_deaths_sum")))
    return monthly.withColumn("case_fatality_percentage",
                              percentage(F.col("new_deaths_sum"), F.col("new_cases_sum")))


def weekly_case_growth(deaths: DataFrame) -> DataFrame:
    """Week-over-week growth of new cases per country."""
    weekly = (countries(deaths)
              .groupBy("location", week_start("date").alias("week_start"))
              .agg(F.sum("new_cases").alias("week_cases")))
    w = Window.partitionBy("location").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_cases = F.lag("week_cases").over(w)
    return (weekly.select("location", "week_start", "week_cases",
                          F.when(prev_week == F.date_sub("week_start", 7), prev_cases)
                          .alias("previous_week_cases"))
            .withColumn("growth_ratio",
                        F.try_divide(F.col("week_cases"),
                                     F.nullif(F.col("previous_week_cases"), F.lit(0.0)))))


def approx_new_case_percentiles(deaths: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of reported new cases per country.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregation is partial per task and never sorts a country's rows.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9], 10000)
    return (countries(deaths).filter(F.col("new_cases").isNotNull())
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("report_rows"), q.alias("q"))
            .select("location", "report_rows", F.col("q")[0].alias("cases_p50"),
                    F.col("q")[1].alias("cases_p90")))


def testing_positivity_by_month(vaccinations: DataFrame) -> DataFrame:
    """Tests and test positivity per continent and calendar month.

    weighted_positive_rate weights each report's positive rate by its tests,
    over reports that carry both; mean_positive_rate is the plain mean.
    """
    both = F.col("new_tests").isNotNull() & F.col("positive_rate").isNotNull()
    monthly = (vaccinations.filter(F.col("continent").isNotNull())
               .groupBy("continent", month_start("date").alias("month"))
               .agg(F.sum("new_tests").alias("tests_sum"),
                    F.count("positive_rate").alias("rate_reports"),
                    F.avg("positive_rate").alias("mean_positive_rate"),
                    F.sum(F.when(both, F.col("new_tests") * F.col("positive_rate"))).alias("_pos"),
                    F.sum(F.when(both, F.col("new_tests"))).alias("_tests")))
    return monthly.select("continent", "month", "tests_sum", "rate_reports", "mean_positive_rate",
                          F.try_divide(F.col("_pos"), F.nullif(F.col("_tests"), F.lit(0.0)))
                          .alias("weighted_positive_rate"))


def hospital_load_peaks(deaths: DataFrame) -> DataFrame:
    """Peak intensive-care and hospital patients per country, absolute and per million people."""
    icu_first = F.when(F.col("icu_patients").isNotNull(),
                       F.struct((-F.col("icu_patients")).alias("neg"), F.col("date").alias("date")))
    per_million = lambda c: F.max(_share(F.col(c), F.col("population"))) * 1_000_000
    peaks = (countries(deaths).groupBy("location")
             .agg(F.max("icu_patients").alias("peak_icu_patients"),
                  F.min(icu_first).alias("_icu"),
                  F.max("hosp_patients").alias("peak_hosp_patients"),
                  per_million("icu_patients").alias("icu_per_million"),
                  per_million("hosp_patients").alias("hosp_per_million")))
    return peaks.select("location", "peak_icu_patients", F.col("_icu.date").alias("peak_icu_date"),
                        "peak_hosp_patients", "icu_per_million", "hosp_per_million")


# Data-quality reports -------------------------------------------------------

def daily_report_duplicates(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Area-days held by more than one row of either table, and how many distinct rows they hold."""
    def one(df: DataFrame, name: str) -> DataFrame:
        # Collapse identical rows first, so a large group of copies is counted map-side.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (copies.groupBy("iso_code", "date")
                .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
                .filter(F.col("row_count") > 1)
                .select(F.lit(name).alias("source_table"), "iso_code", "date", "row_count",
                        "distinct_rows"))
    return one(deaths, "epi_deaths").unionByName(one(vaccinations, "epi_vaccinations"))


def report_gaps(deaths: DataFrame) -> DataFrame:
    """First and last report date per area and the number of calendar days without a report."""
    days = deaths.select("iso_code", "date").distinct()
    return (days.groupBy("iso_code")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("report_days"))
            .withColumn("missing_days",
                        (F.datediff(F.to_date("last_date"), F.to_date("first_date")) + 1
                         - F.col("report_days")).cast("bigint")))


def negative_case_corrections(deaths: DataFrame) -> DataFrame:
    """Reports whose new cases or new deaths are negative corrections."""
    nd = text_to_int("new_deaths")
    return (deaths.select("iso_code", "date", "new_cases", nd.alias("new_deaths_value"))
            .filter((F.col("new_cases") < 0) | (F.col("new_deaths_value") < 0)))


def unparsable_death_counts(deaths: DataFrame) -> DataFrame:
    """One row per death-count text that is neither blank nor an integer within range."""
    cells = F.explode(F.array(
        F.struct(F.lit("total_deaths").alias("column_name"), F.col("total_deaths").alias("raw_text")),
        F.struct(F.lit("new_deaths").alias("column_name"), F.col("new_deaths").alias("raw_text"))))
    return (deaths.select("iso_code", "date", cells.alias("c"))
            .select("iso_code", "date", "c.column_name", "c.raw_text")
            .filter(F.col("raw_text").isNotNull() & text_to_int("raw_text").isNull()))


def population_revisions(deaths: DataFrame) -> DataFrame:
    """Locations whose rows carry more than one distinct non-NULL population."""
    values = deaths.filter(F.col("population").isNotNull()).select("location", "population").distinct()
    return (values.groupBy("location")
            .agg(F.count(F.lit(1)).alias("population_values"),
                 F.min("population").alias("lowest_population"),
                 F.max("population").alias("highest_population"))
            .filter(F.col("population_values") > 1))


def vaccination_coverage_by_continent(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Share of each continent's population with at least one dose, from each country's latest report."""
    v = vaccinations.filter(F.col("continent").isNotNull())
    members = v.select("continent", "location").distinct()
    latest = (v.filter(F.col("people_vaccinated").isNotNull())
              .groupBy("location", "date").agg(F.max("people_vaccinated").alias("pv"))
              .groupBy("location").agg(F.max_by("pv", "date").alias("pv")))
    pop = (deaths.groupBy("location").agg(F.max("population").alias("pop")))
    per = members.join(latest, "location", "left").join(pop, "location", "left")
    both = F.col("pv").isNotNull() & F.col("pop").isNotNull()
    totals = (per.groupBy("continent")
              .agg(F.count(F.lit(1)).alias("countries"),
                   F.sum(F.when(both, F.col("pop"))).alias("population_total"),
                   F.sum(F.when(both, F.col("pv"))).alias("people_vaccinated_total")))
    return totals.withColumn("coverage_percentage",
                             percentage(F.col("people_vaccinated_total"), F.col("population_total")))


# Running vaccination totals -------------------------------------------------

def _first_within(counts: DataFrame, order: list[str], n: int) -> DataFrame:
    """Rows of ``counts`` (one per distinct ``order`` key, with ``_pairs`` >= 1) holding the first ``n`` pairs.

    Each key holds at least one pair, so the first ``n`` keys suffice; their
    running pair counts are taken over at most ``n`` rows.
    """
    first = counts.orderBy(*order).limit(n)
    before = F.sum("_pairs").over(Window.orderBy(*order)
                                  .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_pairs")
    return first.withColumn("_before", before).filter(F.col("_before") < n).drop("_before")


def _first_of_each(rows: DataFrame, keys: list[str], order: list[str], n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def _first_code_pairs(deaths: DataFrame, vaccinations: DataFrame, n: int,
                      keep_countries: bool, keep_vaccinated: bool) -> DataFrame:
    """The first ``n`` rows of the area-code pairing of both tables, with a running sum.

    Pairing every deaths row with every vaccinations row of its area code is
    quadratic per area, so the full pairing is never built. The running sum
    only depends on (location, date); it is computed from per-code vaccination
    sums joined to the deaths rows. The first ``n`` output rows come from the
    first locations (in name order) whose pair counts reach ``n``, and within
    them from the first days whose pair counts reach ``n``. Each selection is
    a top-``n`` over a table with one row per location, or per day of at most
    ``n`` locations, so every sort, gather and broadcast is bounded by ``n``.
    """
    d = countries(deaths) if keep_countries else deaths
    v = vaccinations.filter(F.col("new_vaccinations").isNotNull()) if keep_vaccinated else vaccinations
    per_code = v.groupBy("iso_code").agg(F.count(F.lit(1)).alias("_pairs"),
                                         F.sum("new_vaccinations").alias("_vsum"))
    keyed = d.select("iso_code", "location", "date").join(per_code, "iso_code")
    per_location = keyed.groupBy("location").agg(F.sum("_pairs").alias("_pairs"))
    locations = F.broadcast(_first_within(per_location, ["location"], n).select("location"))
    groups = (keyed.join(locations, "location")
              .groupBy("location", "date")
              .agg(F.sum("_pairs").alias("_pairs"), F.sum("_vsum").alias("_day_sum")))
    cumulative = F.sum("_day_sum").over(Window.partitionBy("location").orderBy("date"))
    groups = groups.withColumn("cumulative_vaccinations", cumulative)
    first = _first_within(groups, ["location", "date"], n).select(
        "location", "date", "cumulative_vaccinations")
    # Of rows that repeat, none after the first n on either side can reach the result.
    reports = _first_of_each(
        d.select("iso_code", "continent", "location", "date", "population", "total_deaths").join(F.broadcast(first), ["location", "date"]),
        ["iso_code", "location", "date"], ["continent", "population", "total_deaths"], n)
    doses = _first_of_each(v.select("iso_code", "new_vaccinations", "total_vaccinations"), ["iso_code"],
                           ["new_vaccinations", "total_vaccinations"], n)
    pairs = reports.join(doses, "iso_code")
    return pairs.select(*ROLLING).orderBy(*ROLLING_ORDER).limit(n)


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame, n: int = 50000) -> DataFrame:
    """Running vaccination count per country from the area-code join; first ``n`` rows."""
    return _first_code_pairs(deaths, vaccinations, n, keep_countries=True, keep_vaccinated=True)


def vaccinated_percentage(deaths: DataFrame, vaccinations: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` running-vaccination rows with the count as a share of population."""
    first = _first_code_pairs(deaths, vaccinations, n, keep_countries=True, keep_vaccinated=True)
    return first.withColumn("vaccinated_percentage",
                            percentage(F.col("cumulative_vaccinations"), F.col("population")))


def vaccinated_view_rows(deaths: DataFrame, vaccinations: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` continent-filtered running-vaccination rows (NULL doses kept, adding nothing)."""
    return _first_code_pairs(deaths, vaccinations, n, keep_countries=True, keep_vaccinated=False)


def vaccinated_staged_rows(deaths: DataFrame, vaccinations: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` unfiltered running-vaccination rows, before staging."""
    return _first_code_pairs(deaths, vaccinations, n, keep_countries=False, keep_vaccinated=False)


def vaccinated_percentage_by_date(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """True running vaccination total per country, pairing reports on area code and date.

    What each day adds follows from two small tables, the reports counted per
    area and day and the doses summed likewise, so the full rows are paired once.
    """
    d = countries(deaths).select("iso_code", "continent", "location", "date", "population",
                                 "total_deaths")
    v = (vaccinations.filter(F.col("new_vaccinations").isNotNull())
         .select("iso_code", "date", "new_vaccinations", "total_vaccinations"))
    pairs = d.join(v, ["iso_code", "date"])
    counts = d.groupBy("iso_code", "location", "date").agg(F.count(F.lit(1)).alias("reports"))
    doses = v.groupBy("iso_code", "date").agg(F.sum("new_vaccinations").alias("doses"))
    sums = (counts.join(doses, ["iso_code", "date"]).groupBy("location", "date")
            .agg(F.sum(F.col("reports") * F.col("doses")).alias("new_vaccinations")))
    totals = running_total(pairs, ["location"], "date", "new_vaccinations", "cumulative_vaccinations", sums)
    return totals.select(*ROLLING, percentage(F.col("cumulative_vaccinations"), F.col("population"))
                         .alias("vaccinated_percentage"))
