import os
from pathlib import Path

import pytest

from aeromart.session import build_session
from aeromart.sources.warehouse import Warehouse
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    # Limit Spark UI history, or thousands of small queries would exhaust the default heap.
    ui_keys = ["sql.ui.retainedExecutions", "ui.retainedJobs", "ui.retainedStages"]
    settings = {
        "spark.sql.shuffle.partitions": "8",
        **{f"spark.{key}": "20" for key in ui_keys},
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def any_data(request):
    """Parametrize a test over the sample, edge-case and empty input directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
