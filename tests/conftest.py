import os

import pytest

from filingforge.operators.lookup import ROWS_PER_SLICE_SETTING
from filingforge.reports import available_reports
from filingforge.schemas import INPUT_SCHEMAS
from filingforge.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_table_settings():
    """Force large-table code paths on small inputs: disable broadcasts, salt keys and split groups into slices."""
    return {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        ROWS_PER_SLICE_SETTING: "4",
    }


@pytest.fixture
def as_if_large(spark, large_table_settings):
    for name, value in large_table_settings.items():
        spark.conf.set(name, value)
    yield
    for name in large_table_settings:
        spark.conf.unset(name)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a report on the given rows and selects the whitespace-separated ``columns``."""

    def run_report(name, columns, listings=(), facts=(), companies=(), **extra_tables):
        tables = {
            "raw_documents": listings,
            "raw_financial_facts": facts,
            "raw_companies": companies,
            "doc_types": [],
        }
        input_dir = write_tables(tmp_path / name, **tables | extra_tables)
        return available_reports()[name](spark, input_dir).select(*columns.split())

    return run_report


def get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=11)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in INPUT_SCHEMAS}
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    """Return each input directory in turn: the sample tables, then the edge-case tables with large-table settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
