import os
import re
from pathlib import Path

import pytest

from tallyhouse.operators import lookups
from tallyhouse.operators.sizing import SMALL_GROUP_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of generated sample tables, covering a few hundred companies."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def tiny_tasks(spark, monkeypatch):
    """Lower the task size and broadcast thresholds so small inputs take large-table code paths."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    spark.conf.set(SMALL_GROUP_SETTING, "3")
    yield
    spark.conf.unset(SMALL_GROUP_SETTING)


@pytest.fixture
def staged(monkeypatch) -> dict:
    """Capture the last DataFrame staged for each warehouse table, including its query plan."""
    staged_dfs, original_stage = {}, Warehouse.stage

    def stage_spy(warehouse, name, rows, *args, **kwargs):
        staged_dfs[name] = rows
        return original_stage(warehouse, name, rows, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "stage", stage_spy)
    return staged_dfs


@pytest.fixture
def shuffled_rows(capsys):
    """Return a helper that runs a DataFrame and counts rows per shuffle (3 significant digits)."""

    def get_shuffle_row_counts(df) -> list[float]:
        df.collect()
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([^)]+)", capsys.readouterr().out
        )
        return list(map(float, counts))

    return get_shuffle_row_counts
