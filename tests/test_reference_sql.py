"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

import pytest

from tests.conftest import tables
from tests.frames import diff, duck_rows, spark_rows
from tests.jobs import job
from tickertide.plans.reference import reference_names, reference_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, duck_views, name, scale):
    folder = tables(scale)
    cols, got = spark_rows(job(name)(spark, folder))
    ref_cols, want = duck_rows(duck_views(folder), reference_sql(name))
    assert cols == ref_cols
    assert diff(got, want) == []
