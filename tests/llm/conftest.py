from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_folder
from tests.llm.support import Rows


@pytest.fixture(scope="session")
def corpus() -> Path:
    return data_folder() / "sf0.01"


@pytest.fixture(scope="session")
def corpus_rows(corpus: Path) -> Rows:
    return list(
        zip(
            *pq.read_table(corpus / "documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
