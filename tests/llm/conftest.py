import os

import pytest
from tokenizers import Tokenizer

from marginlens.llm import recipe, vocabulary


@pytest.fixture(scope="session")
def tokenizer_file():
    """Return a function that resolves a tokenizer file name to its path."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary.path_of


@pytest.fixture(scope="session")
def tokenizer_path(tokenizer_file):
    return tokenizer_file(recipe.TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference encoder that maps a full text to token IDs using `tokenizers`."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
