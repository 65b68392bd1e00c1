import pytest

from gondola.session import local_session
from gondola.sources.lakehouse import Lakehouse
from tests import awkward_rows
from tests.support import sample_data_dir, write_snapshot


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC session with task retries and no AQE coalescing, so small inputs span several partitions."""
    session = local_session(
        4,
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "3g",
            # Tests run many short jobs, which do not benefit from a large young generation or the optimising JIT.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xmn256m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m"
            ),
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lakehouse(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture(scope="session")
def sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_snapshot(
        tmp_path_factory.mktemp("awkward"), **awkward_rows.generate_tables()
    )


@pytest.fixture(params=["sample", "awkward"])
def sf_dir(request):
    """Parametrize a test over the sample and edge-case snapshot directories."""
    return request.getfixturevalue(request.param)
