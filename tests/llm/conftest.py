import pytest
from tokenizers import Tokenizer

from rateflow.llm.bpe import ByteBpe, load_byte_bpe, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary_file() -> str:
    try:
        return vocabulary_path()
    except KeyError:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")


@pytest.fixture(scope="session")
def vocabulary(vocabulary_file: str) -> ByteBpe:
    return load_byte_bpe(vocabulary_file)


@pytest.fixture(scope="session")
def tokenizer(vocabulary_file: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file)
