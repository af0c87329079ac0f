import pytest

from loanmart.sources.datamart import Datamart
from tests.awkward_data import generate_edge_case_tables
from tests.support import get_sample_dir, start_test_session, write_data_dir


@pytest.fixture(scope="session")
def spark():
    return start_test_session()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Return the raw table directories for the sample, edge-case and empty datasets."""
    return {
        "sample": get_sample_dir(),
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def mart(spark, tmp_path):
    return Datamart(spark, str(tmp_path / "mart"))


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    """Return a Spark session, parametrized over ANSI mode enabled and disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session
