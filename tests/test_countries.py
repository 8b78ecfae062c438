"""Country jobs compared with their reference SQL on the sf0.01 and odd tables."""

import pytest

from table_checks import AT, AT_SQL, assert_same_rows, data_dir
from feedlake.plans import countries, countries_sql

SETS = ["sf0.01", "odd"]

CASES = [
    (countries.country_history, countries_sql.COUNTRY_HISTORY_SQL),
    (countries.country_snapshot_diff, countries_sql.COUNTRY_SNAPSHOT_DIFF_SQL),
    (countries.region_population_rollup, countries_sql.REGION_POPULATION_ROLLUP_SQL),
    (countries.timezone_coverage, countries_sql.TIMEZONE_COVERAGE_SQL),
]


@pytest.mark.parametrize("tables", SETS)
def test_clean_countries(spark, tables):
    src = data_dir(tables)
    out = countries.clean_countries_job(spark, src, at=AT)
    assert_same_rows(out, countries_sql.CLEAN_COUNTRIES_SQL.replace("{at}", AT_SQL), src)


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_country_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)
