import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from ledgerlens.session import SESSION_CONF
from ledgerlens.sources.schemas import TABLE_NAMES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
    )
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_for():
    connections = {}

    def get(scale: str):
        if scale not in connections:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for name in TABLE_NAMES:
                path = os.path.join(data_dir(scale), f"{name}.parquet")
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            connections[scale] = con
        return connections[scale]

    return get
