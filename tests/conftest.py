import os
from pathlib import Path

import pytest

import lakegate
from lakegate.session import build_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, to verify that results don't depend on the session time zone."""
    session = build_session(
        "lakegate-tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.executorEnv.PYTHONPATH": str(Path(lakegate.__file__).parent.parent),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, test_data, tmp_path_factory) -> str:
    """Return the input folder, parametrized over sample, edge-case and empty tables."""
    if request.param == "sample":
        return str(test_data / "sf0.01")
    from tests.awkward_tables import write_tables

    return write_tables(
        tmp_path_factory.mktemp(request.param), with_rows=request.param == "awkward"
    )
