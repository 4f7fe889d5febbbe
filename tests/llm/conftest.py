"""Fixtures for the corpus operators."""

import pytest
import tokenizers

from riskloom.llm.queries import TOKENIZER_FILE
from riskloom.llm.tokenizer import Tokenizer, tokenizer_path


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark, tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that gets token IDs directly from the `tokenizers` library."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
