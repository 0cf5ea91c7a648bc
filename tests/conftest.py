import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import odd_rows
from tests.support import read_records, write_tables
from typefill.execution.joins import BROADCAST_LIMIT, ROWS_PER_SALT_BUCKET
from typefill.session import get_session
from typefill.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, for which the optimising JIT compiler never pays off.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone. This one has a half-hour offset
            # and a DST transition within the feed's date range.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(test_data, tmp_path_factory) -> str:
    """Write the sf0.001 tables with edge-case rows appended and return their directory."""
    source_dir = str(test_data / "sf0.001")
    records = {
        name: read_records(source_dir, name) + odd_rows.TABLES[name] for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **records)


@pytest.fixture
def as_if_huge(spark):
    """Simulate large inputs by disabling broadcast joins and lowering the salting threshold."""
    settings = {
        BROADCAST_LIMIT[0]: "0",
        ROWS_PER_SALT_BUCKET[0]: "5",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Return a function listing each shuffle's input columns for written or explained DataFrames."""
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    def get_shuffle_columns():
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]

    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    return get_shuffle_columns
