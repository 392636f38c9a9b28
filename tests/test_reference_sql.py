"""Every batch query against its reference SQL, run by DuckDB over the same tables."""

import pytest
import support

from clickwatch.plans import jobs
from clickwatch.sql import reference_sql

BATCH = sorted(n for n in reference_sql() if hasattr(jobs, n))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH)
def test_query_matches_reference_sql(spark, dataset, name):
    base = support.sf_dir(dataset)
    con = support.duck(base)
    n = support.compare_with_sql(getattr(jobs, name)(spark, base), con, reference_sql()[name],
                                 rel=1e-9, abs_=1e-9, label=f"{dataset}/{name}")
    if dataset == "sf0.01" and name not in {"heavy_clicker_ctr_range", "single_clicker_mean_ctr"}:
        assert n > 0
