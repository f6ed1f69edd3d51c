"""Shared tokenizer fixtures. Set the TOKENIZER_DIR environment variable to the tokenizer's directory."""

import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from tillroll.llm.tokenizing import DEFAULT_TOKENIZER_FILE, END_ID, Encoder


@pytest.fixture(scope="session")
def encoder(spark):
    return Encoder.load(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes a full text directly with the tokenizers library and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return cache(
        lambda text: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        ]
    )
