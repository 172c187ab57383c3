from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]
