import os

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def corpus(small) -> list[tuple]:
    """Return a small, realistic corpus as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{small}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def mixed(corpus) -> list[tuple]:
    """Return the realistic corpus plus the edge-case documents."""
    return corpus + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
