import os
from pathlib import Path

import pytest

from ordermill.session import get_session


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("ordermill-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATASETS", "sf0.01,odd").split(",")
)
def data_dir(request, data_root) -> str:
    """Parametrize over the standard dataset and, if present, its variant with extra nulls and duplicates."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("there is no odd copy of the tables")
    return str(dataset_dir)
