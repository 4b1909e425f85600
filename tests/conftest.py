"""Shared fixtures: a local Spark session and the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from pledgeworks.session import build_session

    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and \
            not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def quick_trees(spark):
    """Trees tuned on 2 resamples instead of all, with stage tables of their own that no other run reads."""
    from pledgeworks.plans import modelling
    from pledgeworks.session import RUN_SETTING

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling.tune_tree, "__defaults__", (2, *modelling.tune_tree.__defaults__[1:]))
        spark.conf.set(RUN_SETTING, "quick-trees")
        yield
        spark.conf.unset(RUN_SETTING)
