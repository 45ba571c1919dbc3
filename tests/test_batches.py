"""Stamps reach Python in small batches, whatever unit the session's own limit is in."""

import pytest

from photoz.session import BATCH_BYTES, bound_batches

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("before, after", [("64m", f"{BATCH_BYTES}b"), ("1m", "1m"), (None, f"{BATCH_BYTES}b")])
def test_batches_are_bounded(spark, before, after):
    spark.conf.set(SETTING, before) if before else spark.conf.unset(SETTING)
    bound_batches(spark)
    assert spark.conf.get(SETTING) == after
    spark.conf.unset(SETTING)
