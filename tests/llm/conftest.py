"""Additional fixtures for the training data operator tests."""

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
