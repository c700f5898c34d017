"""One function per query: ``(spark, data_dir) -> DataFrame`` over the raw tables in ``data_dir``.

Each reads the tables it needs with their declared schemas and returns the
query's DataFrame lazily; the caller decides how to run or store it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import daily_series, epidemic, housing, jobs, market, modeling, owners
from tessera.session import output_path, stored
from tessera.sources.tables import read_table


def _deaths(spark, d):
    return read_table(spark, d, "epi_deaths")


def _vaccinations(spark, d):
    return read_table(spark, d, "epi_vaccinations")


def _sales(spark, d):
    return read_table(spark, d, "parcel_sales")


def _cleaned(spark, d):
    return housing.clean(_sales(spark, d))


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.country_rows(_deaths(spark, data_dir))


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.case_timeline(_deaths(spark, data_dir))


def death_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.death_percentage(_deaths(spark, data_dir))


def infected_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.infected_percentage(_deaths(spark, data_dir))


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_infection(_deaths(spark, data_dir))


def continent_peak_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.continent_peak_deaths(_deaths(spark, data_dir))


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.global_totals(_deaths(spark, data_dir))


def parse_death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.parse_death_counts(_deaths(spark, data_dir))


def global_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.global_daily_totals(_deaths(spark, data_dir))


def country_death_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.country_death_peaks(_deaths(spark, data_dir))


def death_count_per_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.death_count_per_population(_deaths(spark, data_dir))


def continent_death_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.continent_death_totals(_deaths(spark, data_dir))


def seven_day_average_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.seven_day_average_cases(_deaths(spark, data_dir))


def peak_daily_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_daily_cases(_deaths(spark, data_dir))


def weekly_location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.weekly_location_totals(_deaths(spark, data_dir))


def case_fatality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.case_fatality_by_month(_deaths(spark, data_dir))


def weekly_case_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.weekly_case_growth(_deaths(spark, data_dir))


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.report_gaps(_deaths(spark, data_dir))


def negative_case_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.negative_case_corrections(_deaths(spark, data_dir))


def population_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.population_revisions(_deaths(spark, data_dir))


def approx_new_case_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.approx_new_case_percentiles(_deaths(spark, data_dir))


def vaccination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccination_rows(_vaccinations(spark, data_dir))


def rolling_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.rolling_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def vaccinated_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccinated_percentage(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def vaccinated_percentage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccinated_percentage_by_date(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def country_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.country_latest_status(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def vaccination_coverage_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccination_coverage_by_continent(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def daily_report_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.daily_report_duplicates(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def unparsable_death_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine(epidemic.unparsable_death_counts(_deaths(spark, data_dir)),
                           "unparsable_death_counts")


def vaccinated_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.stage_vaccinated(spark, _deaths(spark, data_dir), _vaccinations(spark, data_dir),
                                 output_path(spark, "epidemic", "staging"))


def vaccinated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.publish_vaccinated_view(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def epidemic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.epidemic_reports(spark, data_dir)["vaccinated_view"]


def sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir)


def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.standardize_sale_date(_sales(spark, data_dir))


def fill_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.fill_missing_address(housing.standardize_sale_date(_sales(spark, data_dir)))


def filled_address_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.filled_address_rows(housing.standardize_sale_date(_sales(spark, data_dir)))


def split_property_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.split_property_address(housing.fill_missing_address(
        housing.standardize_sale_date(_sales(spark, data_dir))))


def split_owner_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.before_recoding(_sales(spark, data_dir))


def vacancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.vacancy_profile(housing.before_recoding(_sales(spark, data_dir)))


def normalize_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.before_dedup(_sales(spark, data_dir))


def deduplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.deduplicate_sales(housing.before_dedup(_sales(spark, data_dir)))


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.duplicate_sale_rows(housing.before_dedup(_sales(spark, data_dir)))


def drop_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaned(spark, data_dir)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_sales(spark, data_dir)


def address_fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.address_fill_candidates(_sales(spark, data_dir))


def land_use_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.land_use_profile(_sales(spark, data_dir))


def sale_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.quarantine(housing.sale_price_anomalies(_sales(spark, data_dir)), "sale_price_anomalies")


def land_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.land_class_counts(_cleaned(spark, data_dir))


def total_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.total_properties(_cleaned(spark, data_dir))


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.price_band_counts(_cleaned(spark, data_dir))


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.city_counts(_cleaned(spark, data_dir))


def vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.vacancy_counts(_cleaned(spark, data_dir))


def year_built_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.year_built_sales(_cleaned(spark, data_dir))


def add_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.store_land_class(_cleaned(spark, data_dir), spark)


def sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.sales_by_city_year(_cleaned(spark, data_dir))


def price_by_year_built(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.price_by_year_built(_cleaned(spark, data_dir))


def owner_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.owner_state_counts(_cleaned(spark, data_dir))


def top_parcels_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.top_parcels_by_sales(_cleaned(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.repeat_sale_pairs(_cleaned(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.approx_price_quantiles(_cleaned(spark, data_dir))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.approx_distinct_parcels(_cleaned(spark, data_dir))


def acreage_by_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.acreage_by_land_class(housing.add_land_class(_cleaned(spark, data_dir)))


def price_band_by_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.price_band_by_land_class(housing.add_land_class(_cleaned(spark, data_dir)))


def vacancy_by_land_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.vacancy_by_land_class(housing.add_land_class(_cleaned(spark, data_dir)))


def sales_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_reports(jobs.clean_sales(spark, data_dir), spark)["acreage_by_land_class"]


def sales_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_end_to_end(spark, data_dir)["acreage_by_land_class"]


def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.case_forecast(_deaths(spark, data_dir))


def epidemic_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.epidemic_curve_fit(_deaths(spark, data_dir))


def country_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.country_curve_clusters(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.sale_price_model(_cleaned(spark, data_dir))


def testing_positivity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.testing_positivity_by_month(_vaccinations(spark, data_dir))


def hospital_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.hospital_load_peaks(_deaths(spark, data_dir))


def owner_occupied_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.owner_occupied_share(_cleaned(spark, data_dir))


def clean_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.clean_daily_reports(spark, data_dir)


def daily_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series.daily_case_series(_deaths(spark, data_dir))


def reconcile_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.reconcile_report_counts(spark, data_dir)


def fatality_by_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = daily_series.merged_reports(_deaths(spark, data_dir), _vaccinations(spark, data_dir))
    return daily_series.fatality_by_vaccination_coverage(reports)


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series.outbreak_waves(daily_series.country_series(_deaths(spark, data_dir)))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series.case_death_lag(daily_series.country_series(_deaths(spark, data_dir)))


def property_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.property_register(_cleaned(spark, data_dir))


def allocate_deed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.allocate_deed_prices(stored(_cleaned(spark, data_dir), "cleaned"))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.comparable_sales(stored(_cleaned(spark, data_dir), "cleaned"))


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.repeat_sales_price_index(_cleaned(spark, data_dir))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.assessment_ratio_study(stored(market.usable_ratios(_cleaned(spark, data_dir)), "ratios"))


def owner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return owners.owner_networks(_sales(spark, data_dir))


def owner_home_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return owners.owner_home_match(_sales(spark, data_dir))
