"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from aulario.llm.byte_pairs import Encoder, read_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a function that encodes a full text to token IDs using the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
