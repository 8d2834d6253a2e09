"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from reviewlens.session import CHECKPOINT_DIR_KEY, fresh_dir, work_dir


def test_work_dir_is_the_session_checkpoint_dir(spark):
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    folder = work_dir(spark)
    assert folder
    if configured:
        assert folder == configured.rstrip("/")
    assert spark.conf.get(CHECKPOINT_DIR_KEY) == folder or spark.conf.get(CHECKPOINT_DIR_KEY).rstrip("/") == folder


def test_fresh_dirs_are_new_and_below_the_work_dir(spark):
    first, second = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert first != second
    assert first.startswith(work_dir(spark) + "/job/")
