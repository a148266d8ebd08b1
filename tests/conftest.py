"""Shared fixtures: a local Spark session and the input datasets for the queries."""

import os

import pytest
from pyspark.sql import SparkSession

from tallyloom.session import DEFAULTS
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULTS | local_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def cities(spark):
    return spark.sql(
        "VALUES ('1', 'Alder'), ('2', 'Birch') AS cities(city_code, location)"
    )


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request, spark):
    """Yield each dataset's directory. Edge cases use the large-scale code paths and a time zone with DST."""
    edge_case_conf = LARGE_SCALE_CONF | {
        "spark.sql.session.timeZone": "America/Los_Angeles"
    }
    with settings(spark, edge_case_conf if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_tables")
