from __future__ import annotations

import os

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with the tokenizer files.", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts(tiny_dir) -> dict[int, str | None]:
    """Sample and edge-case texts, keyed by document ID."""
    sample = {
        row["doc_id"]: row["text"] for row in made_up.read_rows(tiny_dir, "documents")
    }
    return sample | {
        -1 - index: text for index, text in enumerate(made_up.EDGE_CASE_TEXTS)
    }


@pytest.fixture(scope="session")
def corpus_dir(texts, tmp_path_factory) -> str:
    """A data directory whose documents table contains ``texts``."""
    return made_up.write_documents(tmp_path_factory.mktemp("corpus"), texts)
