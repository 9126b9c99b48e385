"""Shared fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``;
``odd`` next to them holds tables with nulls, repeats and repeated keys.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (root, os.environ.get("PYTHONPATH", "")) if p)
    session = (
        SparkSession.builder.master("local[8]")
        .appName("scrapewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from scrapewatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="scrapewatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(_data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(_data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(_data_root() / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="scrapewatch-run-")
