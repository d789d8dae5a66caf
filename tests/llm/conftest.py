import pytest

from memberflow.llm.queries import BYTE_LEVEL_TOKENIZER, SENTENCE_PIECE_MODEL
from memberflow.llm.vocabularies import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return str(vocabulary_path(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="session")
def piece_model_path():
    return str(vocabulary_path(SENTENCE_PIECE_MODEL))
