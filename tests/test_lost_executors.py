"""Check that job results are unchanged when shuffle output and cached data are lost mid-run."""

import pytest

from tests.compare import assert_matches_sql, get_reference_sql
from tests.losses import repeated_losses
from tidetable.plans.catalog import JOBS


@pytest.mark.usefixtures("small_slices")
@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
def test_lost_partitions_are_recomputed(spark, odd_tables, job):
    with repeated_losses(spark):
        assert_matches_sql(
            JOBS[job](spark, odd_tables), odd_tables, get_reference_sql(job)
        )
