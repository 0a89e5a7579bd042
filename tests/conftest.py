import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))

TABLES = ("web_sessions", "word_counts", "name_archives")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from visitml.session import local_session

    shared = tempfile.mkdtemp(prefix="visitml-tests-")
    session = local_session(cores=4, shuffle_partitions=4, app="visitml-tests",
                            extra={"spark.checkpoint.dir": f"{shared}/shared",
                                   "spark.sql.warehouse.dir": f"{shared}/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def oracle(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
