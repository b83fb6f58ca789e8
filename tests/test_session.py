"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tickstream.session import checkpoint_root, new_work_dir


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/tickstream/job-") and b.startswith(f"{root}/tickstream/job-")


def test_setting_is_read_not_overwritten(spark):
    before = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_root(spark)
    assert spark.conf.get("spark.checkpoint.dir", None) == before
