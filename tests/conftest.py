"""Shared fixtures: a local Spark session, the sample tables, and a small synthetic retail chain with dirty data."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.features.table import feature_table
from shelfcast.session import create_session_builder
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        create_session_builder("shelfcast tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Input folder with the sample tables at the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_output(spark, sample_dir, tmp_path_factory) -> str:
    """Output folder with the dataset and feature table built from the sample tables."""
    folder = str(tmp_path_factory.mktemp("sample_output"))
    feature_table(spark, sample_dir, folder)
    return folder


@pytest.fixture(scope="session")
def chain_dir(tmp_path_factory) -> str:
    """Input folder with the tables of the synthetic retail chain."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("chain"), made_up.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def chain_output(spark, chain_dir, tmp_path_factory) -> str:
    """Output folder with the dataset and feature table built from the synthetic retail chain."""
    folder = str(tmp_path_factory.mktemp("chain_output"))
    feature_table(spark, chain_dir, folder)
    return folder


@pytest.fixture(scope="session")
def chain_dataset(spark, chain_output) -> DataFrame:
    return spark.read.parquet(f"{chain_output}/retail_dataset")


@pytest.fixture(scope="session")
def chain_features(spark, chain_output) -> DataFrame:
    return spark.read.parquet(f"{chain_output}/feature_table")


@pytest.fixture
def configure(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
