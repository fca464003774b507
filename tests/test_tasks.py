"""Tests for concurrent Spark jobs."""

from contextlib import ExitStack

import pytest

from sparekeep.operators.tasks import alongside
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize, releasing_shuffles, scratch_scope


def test_background_job_shares_scratch_scope(spark):
    with scratch_scope(), alongside(
        spark, lambda: materialize(spark.range(9))
    ) as future:
        assert future.result().count() == 9
        scratch_file = Location(spark, future.result().inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_exception_in_with_block_cancels_background_job(spark):
    slow_df = spark.range(10**11).filter("xxhash64(id) = 0")
    with pytest.raises(KeyError), alongside(
        spark, lambda: materialize(slow_df)
    ) as future:
        raise KeyError
    assert "cancelled" in str(future.exception())


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    session = spark.newSession()
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session.conf.set(conf_key, "false")
    first_scope = ExitStack()
    second_scope = ExitStack()
    first_scope.enter_context(releasing_shuffles(session))
    second_scope.enter_context(releasing_shuffles(session))
    first_scope.close()
    assert session.conf.get(conf_key) == "true"
    second_scope.close()
    assert session.conf.get(conf_key) == "false"
