"""Every table job equals its reference SQL on the small and the odd tables."""

import pytest

from roadcast.plans import tables as T
from roadcast.streaming import replay as R
from roadcast.plans.tables_sql import REFERENCE_SQL
from tests.compare import assert_same, duck
from tests.conftest import data_root

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, dataset):
    tables_dir = data_root() / dataset
    if not tables_dir.exists():
        pytest.skip(f"{tables_dir} missing")
    job = getattr(T, name, None) or getattr(R, name)
    df = job(spark, str(tables_dir))
    assert_same(df, duck(tables_dir), REFERENCE_SQL[name])
