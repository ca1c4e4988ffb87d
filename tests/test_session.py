"""Session helpers: shared working folders."""

from sftprep.session import checkpoint_root, work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))


def test_checkpoint_root_keeps_the_configured_folder(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark) == spark.sparkContext.getCheckpointDir()
