import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cellscope import schemas


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cellscope-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cellscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def conn_rows(spark):
    """Build a typed session log from partial rows (missing columns are NULL)."""

    def build(rows):
        full = [tuple(r.get(c) for c in schemas.CONN_LOG_COLUMNS) for r in rows]
        return spark.createDataFrame(full, schemas.CONN_LOG)

    return build
