"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored_documents(medium_data) -> list[dict]:
    return pq.read_table(f"{medium_data}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def stored_labels(medium_data) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_data}/labels.parquet").to_pylist()
    }
