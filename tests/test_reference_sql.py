"""Every report with reference SQL returns the same columns and rows as DuckDB."""

import pytest

from tessera.plans import reference_sql, runs
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows

NAMES = reference_sql.names()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    path = data_root / request.param
    return str(path), duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    result = getattr(runs, name)(spark, path)
    cols, expected = rows_of_duck(con, reference_sql.reference_sql(name))
    assert result.columns == cols
    assert same_rows(rows_of_spark(result), expected)
