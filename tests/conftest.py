"""Shared fixtures: the Spark session and the shop datasets that every job is tested against."""

import os
from functools import cache

import pytest

from shelflens.session import build_session
from tests.support.checks import LARGE_SCALE_CONF, settings
from tests.support.made_up import awkward_shop, lone_product_shop, write_shop_tables
from tests.support.plain import PlainShop

_SYNTHETIC_SHOPS = {"awkward": awkward_shop, "lone": lone_product_shop, "empty": dict}

# Names of synthetic shops or folders in TEST_DATA_DIR. A ":huge" suffix forces the query plans for large tables.
SHOPS = os.environ.get("TEST_SHOPS", "sf0.01,awkward:huge").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once, with the JVM tuned for many short jobs."""
    session = build_session(
        "local[4, 2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseSerialGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def open_shop(tmp_path_factory):
    @cache
    def load_shop(name: str) -> PlainShop:
        if name in _SYNTHETIC_SHOPS:
            return PlainShop(
                write_shop_tables(
                    tmp_path_factory.mktemp(name), **_SYNTHETIC_SHOPS[name]()
                )
            )
        return PlainShop(os.path.join(os.environ["TEST_DATA_DIR"], name))

    return load_shop


@pytest.fixture(params=SHOPS)
def shop(request, spark, open_shop):
    name, _, scale_suffix = request.param.partition(":")
    with settings(spark, LARGE_SCALE_CONF if scale_suffix else {}):
        yield open_shop(name)


@pytest.fixture
def awkward(open_shop):
    return open_shop("awkward")


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def either_size(request, spark):
    """Run a test with both the small-table and large-table query plans."""
    with settings(spark, request.param):
        yield
