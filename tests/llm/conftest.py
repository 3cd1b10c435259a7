import os

import pytest
from tokenizers import Tokenizer

from fondsmith.llm import Vocabulary
from fondsmith.llm.queries import TRAINING_VOCABULARY


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(TRAINING_VOCABULARY)


@pytest.fixture(scope="session")
def plain_tokenizer() -> Tokenizer:
    """Load a reference Hugging Face tokenizer that encodes whole texts with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TRAINING_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="session")
def ids_of(plain_tokenizer):
    """Return a function that encodes a document as token IDs followed by the EOS token ID."""
    cache = {}

    def encode(text: str | None) -> list[int]:
        if text not in cache:
            cache[text] = [
                *plain_tokenizer.encode(text or "", add_special_tokens=False).ids,
                0,
            ]
        return cache[text]

    return encode
