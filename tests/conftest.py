"""Shared pytest fixtures for the Spark session and test datasets."""

import inspect
import os
from functools import partial

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_source
from tillhouse.session import build_session, run_concurrently
from tillhouse.sources.order_system import OrderSystem
from tillhouse.warehouse.extract import Inputs
from tillhouse.warehouse.load import run_load


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def shop():
    """Path to the smallest generated export of the order system."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Path to an edge-case export with ties, orphan keys, nulls, hot keys and unusual text."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Path to an export whose tables have no rows."""
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_warehouse(spark, awkward, tmp_path_factory):
    """Path to a warehouse loaded from the edge-case export, for read-only tests."""
    inputs = Inputs(OrderSystem(spark, awkward))
    return run_load(inputs, str(tmp_path_factory.mktemp("warehouse"))).root


@pytest.fixture
def any_source(shop, awkward, empty):
    """Export paths by name. A test that requests this fixture runs once per export."""
    return {"shop": shop, "awkward": awkward, "empty": empty}


def pytest_pyfunc_call(pyfuncitem):
    """Run a test's ``any_source`` cases concurrently, as jobs this small leave most cores idle."""
    test_fn = pyfuncitem.obj
    arguments = {
        name: pyfuncitem.funcargs[name]
        for name in inspect.signature(test_fn).parameters
    }
    if "any_source" not in arguments:
        return None

    def run_test(name, source):
        overrides = {"any_source": source}
        if "tmp_path" in arguments:
            overrides["tmp_path"] = arguments["tmp_path"] / name
        try:
            test_fn(**arguments | overrides)
        except Exception as error:
            error.add_note(f"on the {name} export")
            raise

    tasks = {
        name: partial(run_test, name, source)
        for name, source in arguments["any_source"].items()
    }
    run_concurrently(arguments["spark"], tasks)
    return True
