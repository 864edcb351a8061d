"""Session helpers."""

from __future__ import annotations

import os
import tempfile
import zipfile

from fundflow.operators.partitioning import pin
from fundflow.session import RECOMMENDED, ship_package


def test_ship_package_zips_the_library(spark):
    folder = tempfile.mkdtemp(prefix="fundflow-ship-")
    archive = ship_package(spark, folder)
    assert os.path.dirname(archive) == folder
    names = zipfile.ZipFile(archive).namelist()
    assert "fundflow/__init__.py" in names and any(n.endswith(".sql") for n in names)


def test_pin_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    pinned = pin(df)
    assert sorted(pinned.collect()) == sorted(df.collect())


def test_recommended_settings_enable_adaptive_skew_handling():
    assert RECOMMENDED["spark.sql.adaptive.enabled"] == "true"
    assert RECOMMENDED["spark.sql.adaptive.skewJoin.enabled"] == "true"
