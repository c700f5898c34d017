"""Streaming jobs end equal to their batch reports, also across a stop and restart."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tessera.plans import epidemic, housing
from tessera.sources.schemas import EPI_DEATHS, EPI_VACCINATIONS, PARCEL_SALES
from tessera.streaming import aggregates, batches, incremental
from tests.compare import rows_of_spark, same_rows


def write_files(spark, rows, schema, folder, sizes):
    """Write ``rows`` as consecutive files of the given sizes, one write per file."""
    start = 0
    for n in sizes:
        spark.createDataFrame(rows[start:start + n], schema).coalesce(1).write.mode("append").parquet(folder)
        start += n


def death_rows():
    # Made-up reports; the last ones arrive late, for dates already seen.
    base = dt.datetime(2021, 3, 1)
    rows = []
    for i in range(30):
        for code, cont in [("AAA", "North"), ("BBB", "South"), ("GRP_X", None)]:
            rows.append((code, cont, f"loc_{code}", base + dt.timedelta(days=i), 1000.0 + i // 20,
                         float(i * 10), float(i), str(i), "" if i % 7 == 0 else f" {i % 5}", None, None, None))
    rows.append(("AAA", "North", "loc_AAA", base, 1000.0, 5.0, -3.0, "1", "-2", None, None, None))
    rows.append(("BBB", "South", "loc_BBB", base + dt.timedelta(days=2), None, 1.0, 7.0, "n/a", "1,2", None, None, None))
    return rows


def test_daily_totals_survive_restart(spark, tmp_path):
    rows = death_rows()
    src, ckpt, out = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    write_files(spark, rows[:40], EPI_DEATHS, src, [20, 20])
    aggregates.run_global_daily_totals(spark, src, ckpt, out)
    write_files(spark, rows[40:], EPI_DEATHS, src, [30, len(rows) - 70])
    got = aggregates.run_global_daily_totals(spark, src, ckpt, out)
    expected = epidemic.global_daily_totals(spark.createDataFrame(rows, EPI_DEATHS))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_daily_totals_survive_a_stop_inside_a_batch(spark, tmp_path, monkeypatch):
    rows = death_rows()
    src, ckpt, out = str(tmp_path / "src"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    write_files(spark, rows, EPI_DEATHS, src, [40, 30, len(rows) - 70])
    parquet, calls = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        parquet(self, path, *args, **kwargs)
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Exception, match="stopped by the test"):
            aggregates.run_global_daily_totals(spark, src, ckpt, out)
    got = aggregates.run_global_daily_totals(spark, src, ckpt, out)
    expected = epidemic.global_daily_totals(spark.createDataFrame(rows, EPI_DEATHS))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def test_weekly_totals_amend_closed_weeks(spark, tmp_path):
    rows = death_rows()
    src = str(tmp_path / "src")
    write_files(spark, rows, EPI_DEATHS, src, [45, 45, len(rows) - 90])
    got = aggregates.run_weekly_location_totals(spark, src, str(tmp_path / "ckpt"), str(tmp_path / "out"))
    expected = epidemic.weekly_location_totals(spark.createDataFrame(rows, EPI_DEATHS))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))


def sale_rows():
    # Made-up sale records: later batches fill earlier addresses and create duplicates.
    t = dt.datetime
    r = [
        (1, "P1", "SINGLE FAMILY", None, t(2015, 3, 1, 9), 100.0, "D1", "Y", None, "1 A ST, X, TN"),
        (2, "P2", "DUPLEX", "2 B ST, Y", t(2016, 1, 1), 200.0, "D2", "N", None, None),
        (3, None, "CHURCH", "3 C ST, Z", t(2016, 1, 1), 300.0, "D3", "Yes", None, None),
        (4, "P1", "SINGLE FAMILY", "1 A ST, X", t(2015, 3, 1, 17), 100.0, "D1", "Y", None, None),
        (5, "P2", "DUPLEX", None, t(2016, 1, 1, 8), 200.0, "D2", "N", None, None),
        (3, None, "CHURCH", "3 C ST, Z", t(2016, 1, 1), 300.0, "D3", "Yes", None, None),
        (6, "P1", "SINGLE FAMILY", "0 A ST, X", t(2017, 1, 1), 150.0, "D6", "No", None, None),
        (7, None, "CHURCH", "3 C ST, Z", t(2016, 1, 1, 5), 300.0, "D3", "Yes", None, None),
    ]
    return [(u, p, lu, a, d, pr, lr, v, on, oa, None, None, None, None, None, None, None, None, None)
            for u, p, lu, a, d, pr, lr, v, on, oa in r]


@pytest.mark.parametrize("sizes", [[8], [3, 3, 2], [1] * 8])
def test_incremental_cleaning_equals_full_cleaning(spark, tmp_path, sizes):
    rows = sale_rows()
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_files(spark, rows, PARCEL_SALES, src, sizes)
    got = incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    expected = housing.clean(spark.createDataFrame(rows, PARCEL_SALES))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    counts = incremental.latest_city_counts(spark, work)
    assert same_rows(rows_of_spark(counts), rows_of_spark(housing.city_counts(expected)))


def test_cleaning_writes_each_record_once_in_few_batches(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    # Made-up sales of different parcels, and one record that repeats the first.
    one = sale_rows()[1]
    rows = [(i, f"P{i}", *one[2:]) for i in range(7)] + [(7, "P0", *one[2:])]
    write_files(spark, rows, PARCEL_SALES, src, [2] * 4)
    assert incremental.run_sale_cleaning(spark, src, work).count() == 7
    for table, written in (("received", 8), ("cleaned", 8)):
        assert spark.read.parquet(*[f"{work}/{table}/batch-{i}" for i in range(4)]).count() == written


def test_cleaning_restart_counts_nothing_twice(spark, tmp_path):
    rows = sale_rows()
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_files(spark, rows[:4], PARCEL_SALES, src, [2, 2])
    incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    write_files(spark, rows[4:], PARCEL_SALES, src, [2, 2])
    got = incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    expected = housing.clean(spark.createDataFrame(rows, PARCEL_SALES))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    counts = incremental.latest_city_counts(spark, work)
    assert same_rows(rows_of_spark(counts), rows_of_spark(housing.city_counts(expected)))


@pytest.mark.parametrize("stop_at", [0, 1, 2, 3, 4, 5, 6])
@pytest.mark.parametrize("inside", [False, True])
def test_cleaning_survives_a_stop_at_any_write(spark, tmp_path, monkeypatch, stop_at, inside):
    rows = sale_rows()
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    write_files(spark, rows[:5], PARCEL_SALES, src, [5])
    incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    write_files(spark, rows[5:], PARCEL_SALES, src, [3])
    parquet, calls = DataFrameWriter.parquet, []

    def stopping(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == stop_at + 1:
            if inside:  # the folder is there, but not its rows
                parquet(self._df.limit(0).write.mode("overwrite"), path)
            raise RuntimeError("stopped by the test")
        parquet(self, path, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(Exception, match="stopped by the test"):
            incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    got = incremental.run_sale_cleaning(spark, src, work, city_counts=True)
    expected = housing.clean(spark.createDataFrame(rows, PARCEL_SALES))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    assert same_rows(rows_of_spark(incremental.latest_city_counts(spark, work)), rows_of_spark(housing.city_counts(expected)))


def test_streams_without_any_file_give_empty_tables(spark, tmp_path):
    src, work = tmp_path / "src", str(tmp_path / "work")
    src.mkdir()
    assert incremental.run_sale_cleaning(spark, str(src), work, city_counts=True).count() == 0
    assert incremental.latest_city_counts(spark, work).count() == 0
    assert aggregates.run_global_daily_totals(spark, str(src), str(tmp_path / "ckpt"), str(tmp_path / "out")).count() == 0


def test_batches_lie_in_few_folders(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = spark.range(0).schema
    for i in range(11):
        batches.write_batch(spark.range(10 * i, 10 * i + 2), path, i)
        rows = batches.read_batches(spark, path, schema, i + 1)
        assert sorted(r.id for r in rows.collect()) == [10 * b + x for b in range(i + 1) for x in (0, 1)]
    assert batches.folders(11) == [10, 9, 7]
    assert max(len(batches.folders(n)) for n in range(100_000)) <= 17


def test_a_larger_fanout_holds_every_batch_once(spark, tmp_path):
    path = str(tmp_path / "table")
    for i in range(11):
        batches.write_batch(spark.range(i, i + 1), path, i, fanout=3)
        rows = batches.read_batches(spark, path, "id bigint", i + 1, fanout=3)
        assert sorted(r.id for r in rows.collect()) == list(range(i + 1))
    assert batches.folders(11, 3) == [10, 9, 8]


def test_rolling_vaccinations_revise_later_dates(spark, tmp_path):
    deaths = [r for r in death_rows() if r[1] is not None]
    base = dt.datetime(2021, 3, 1)
    vacc = [(code, "North", f"loc_{code}", base + dt.timedelta(days=i), None, None, None, None,
             float(i * 3), None, None, float(i % 4) if i % 3 else None, None)
            for i in range(30) for code in ["AAA", "BBB"]]
    # Late reports for early dates arrive last.
    vacc += [("AAA", "North", "loc_AAA", base + dt.timedelta(days=1), None, None, None, None, 1.0, None, None, 50.0, None)]
    dsrc, vsrc, work = str(tmp_path / "d"), str(tmp_path / "v"), str(tmp_path / "w")
    write_files(spark, deaths, EPI_DEATHS, dsrc, [20, 20, len(deaths) - 40])
    write_files(spark, vacc, EPI_VACCINATIONS, vsrc, [20, 20, len(vacc) - 40])
    got = incremental.run_rolling_vaccinations(spark, dsrc, vsrc, work)
    expected = epidemic.vaccinated_percentage_by_date(spark.createDataFrame(deaths, EPI_DEATHS),
                                                      spark.createDataFrame(vacc, EPI_VACCINATIONS))
    assert same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    assert got.filter(F.col("cumulative_vaccinations") >= 50).count() > 0
    batches_run = batches.finished_batches(spark, f"{work}/checkpoint")
    received = spark.read.parquet(*[f"{work}/received/batch-{i}" for i in range(batches_run)])
    assert batches_run > 1 and received.count() == len(deaths) + len(vacc)  # no report is written again


def test_rolling_vaccinations_of_a_location_with_two_codes(spark, tmp_path):
    day = [dt.datetime(2021, 3, 1 + i) for i in range(4)]
    # Made-up reports: one place was renamed from AAA to CCC; CCC also serves a second place.
    deaths = [(code, "North", place, day[i], 100.0, 1.0, 1.0, "1", "1", None, None, None)
              for i, code, place in [(0, "AAA", "Here"), (1, "CCC", "Here"), (2, "CCC", "There"), (3, "AAA", "Here")]]
    vacc = [(code, "North", "any", day[i], None, None, None, None, 1.0, None, None, doses, None)
            for i, code, doses in [(3, "AAA", 8.0), (2, "CCC", 4.0), (1, "CCC", 2.0), (0, "AAA", 1.0)]]
    dsrc, vsrc = str(tmp_path / "d"), str(tmp_path / "v")
    write_files(spark, deaths, EPI_DEATHS, dsrc, [2, 2])
    write_files(spark, vacc, EPI_VACCINATIONS, vsrc, [1, 1, 1, 1])
    got = incremental.run_rolling_vaccinations(spark, dsrc, vsrc, str(tmp_path / "w")).collect()
    assert sorted((r.location, r.date, r.cumulative_vaccinations) for r in got) == [
        ("Here", day[0], 1.0), ("Here", day[1], 3.0), ("Here", day[3], 11.0), ("There", day[2], 4.0)]
