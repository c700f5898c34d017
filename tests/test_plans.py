"""Physical plans stay on the JVM, never pair rows without a key, and prune the scans."""

import contextlib
import io
import re

import pytest

from tessera.plans import runs

BATCH_QUERIES = [name for name in dir(runs)
                 if not name.startswith("_") and callable(getattr(runs, name))
                 and getattr(runs, name).__module__ == runs.__name__
                 and name not in ("sale_price_model", "country_curve_clusters")]
# Reports whose feature is a fixed number of first rows, or one global row.
SINGLE_PARTITION_OK = {"rolling_vaccinations", "vaccinated_percentage", "vaccinated_staged",
                       "vaccinated_view", "epidemic_reports", "top_parcels_by_sales",
                       "global_totals", "total_properties"}


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plan_shape(spark, sf, name):
    plan = formatted_plan(getattr(runs, name)(spark, sf))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if name != "epidemic_curve_fit":
        assert "FlatMapGroupsInPandas" not in plan
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan


def test_country_filter_and_columns_reach_the_scan(spark, sf):
    plan = formatted_plan(runs.death_percentage(spark, sf))
    assert "PushedFilters: [IsNotNull(continent)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "reproduction_rate" not in schema and "new_deaths" not in schema


def test_dedup_cuts_groups_before_the_shuffle(spark, sf):
    plan = formatted_plan(runs.deduplicate_sales(spark, sf))
    ops = re.findall(r"^\(\d+\) (\w+)", plan, re.M)
    first_limit = ops.index("WindowGroupLimit")
    assert "Exchange" in ops[first_limit:]


def test_dated_totals_pair_the_full_rows_once(spark, sf):
    plan = formatted_plan(runs.vaccinated_percentage_by_date(spark, sf))
    assert len(re.findall(r"ReadSchema: struct<[^>]*total_vaccinations", plan)) == 1
    assert len(re.findall(r"ReadSchema: struct<[^>]*total_deaths", plan)) == 1
