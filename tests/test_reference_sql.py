"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from gatewise.plans import analysis, models, monitoring, preparation, profiling, tuning, uploads
from gatewise.plans.reference_sql import all_reference_sql
from helpers import duck, run_sql, same_rows

MODULES = [monitoring, profiling, preparation, analysis, tuning, models, uploads]
SQL = all_reference_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = job(name)(spark, base)
    got = df.collect()
    want = run_sql(duck(base), SQL[name], df.columns)
    assert same_rows(got, want), name
