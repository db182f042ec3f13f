import tempfile

import pytest

from terrace.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(4, "terrace-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="terrace-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "no broadcast"])
def broadcast_limit(spark, request):
    """Run a test with and without broadcast joins."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, request.param)
    yield request.param
    for name in names:
        spark.conf.unset(name)
