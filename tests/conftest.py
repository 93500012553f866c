import tempfile

import pytest

from sessionlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false",
             "spark.ui.showConsoleProgress": "false"}
    session = build_session("local[8]", "sessionlake-tests", extra)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sessionlake-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
