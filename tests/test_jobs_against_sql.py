"""Check that each job with an exactly defined result returns the same rows as its plain SQL query."""

import pytest

from playtrail.jobs import JOBS
from playtrail.plain_sql import has_plain_sql
from tests.comparing import assert_matches_sql

pytestmark = pytest.mark.slow

EXACT_JOBS = [name for name in JOBS if has_plain_sql(name)]


def comparing(spark, data_dir):
    return lambda name: assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def on_samples(ahead, spark, samples):
    return ahead("test_on_sample_tables", comparing(spark, str(samples / "sf0.001")))


@pytest.fixture(scope="module")
def on_messy(ahead, shuffling_spark, messy_dir):
    return ahead(
        "test_on_messy_tables_with_salted_joins", comparing(shuffling_spark, messy_dir)
    )


@pytest.fixture(scope="module")
def on_empty(ahead, spark, empty_dir):
    def check_job(name):
        result_df = JOBS[name](spark, empty_dir)
        if has_plain_sql(name):
            assert_matches_sql(result_df, name, empty_dir)
        else:
            assert result_df.collect() == []

    return ahead("test_on_empty_tables", check_job)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_sample_tables(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_on_messy_tables_with_salted_joins(on_messy, name):
    assert on_messy[name].result() > 0


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(on_empty, name):
    on_empty[name].result()
