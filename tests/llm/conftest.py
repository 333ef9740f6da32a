import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from curbwatch.llm.queries import VOCABULARY_FILE
from tests.llm.corpus import Row


@pytest.fixture(scope="session")
def sample_dir(data_dir: str) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str) -> list[Row]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


@pytest.fixture(scope="session")
def vocabulary_path() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture
def tiny_batches(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches so that groups span batch boundaries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
