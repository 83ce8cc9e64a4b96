"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from riskloom.session import start_session
from riskloom.sources.schemas import SCHEMAS

pytest.register_assert_rewrite("tests.support")

# Disable Hypothesis timing checks: the JVM competes for CPU, which makes timings unreliable.
hypothesis.settings.register_profile(
    "beside_spark",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside_spark")

NON_NULL_COLUMNS = {"sk_id_curr", "sk_id_prev", "sk_id_bureau", "target"}
UNIQUE_KEY_TABLES = {
    "applications",
    "new_applications",
    "bureau",
    "previous_application",
}
RAW_INPUT_TABLES = {"form_requests", "bureau_csv_lines"}

# Synthetic category values that exercise quoting, escaping and sort order.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "it's",
    'a "b", c',
    "a\\b",
    "${spark.app.name}",
    "l1\nl2",
    "😀",
    "ｚ",
]


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("riskloom-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy sf0.01, injecting nulls, duplicates, edge-case strings, all-null and constant columns."""
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        if name not in RAW_INPUT_TABLES:
            table = _inject_edge_cases(table, name, rng)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _inject_edge_cases(
    table: pa.Table, name: str, rng: np.random.Generator
) -> pa.Table:
    num_rows, columns = table.num_rows, {}
    for field, values in zip(table.schema, table.columns):
        if field.type == pa.string():
            replacements = pa.array(rng.choice(EDGE_CASE_STRINGS, num_rows).tolist())
            values = pc.if_else(rng.random(num_rows) < 0.01, replacements, values)
        if field.name not in NON_NULL_COLUMNS:
            values = pc.if_else(
                rng.random(num_rows) < 0.03, pa.scalar(None, field.type), values
            )
        columns[field.name] = values
    if name == "applications":
        columns["landarea_mode"] = pa.nulls(num_rows, pa.float64())
        columns["housetype_mode"] = pa.nulls(num_rows, pa.string())
        columns["elevators_medi"] = pa.array(
            np.full(num_rows, 0.1), mask=rng.random(num_rows) < 0.5
        )
    row_indices = np.arange(num_rows)
    if name not in UNIQUE_KEY_TABLES:
        row_indices = np.append(row_indices, rng.choice(row_indices, num_rows // 20))
    return pa.table(columns).take(rng.permutation(row_indices))
