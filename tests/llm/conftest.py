import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def chance():
    return random.Random(7)
