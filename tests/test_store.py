"""The stored table: workspace folder, partition reads and per-load undated folders."""

import os

import pytest
from adkpi.session import run_dir, workspace_dir


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    base = workspace_dir(spark)
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(base) and b.startswith(base)


def contents(store):
    return sorted(map(str, store.read().collect()))
