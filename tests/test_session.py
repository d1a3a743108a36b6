"""The shared working folder of a session."""

from __future__ import annotations

from eventlens import session


def test_work_dirs_are_new_and_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    a, b = session.work_dir(spark, "job"), session.work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
