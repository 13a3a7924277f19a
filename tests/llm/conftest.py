"""Fixtures for the sample corpus, the shared tokenizer and reference token IDs from the ``tokenizers`` library."""

import pytest
from tokenizers import Tokenizer

from isopleth.llm.tokens import DEFAULT_TOKENIZER, SharedTokenizer, vocabulary_path
from tests.support import table


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in table(sample_dir, "documents")]


@pytest.fixture(scope="session")
def tokenizer(spark) -> SharedTokenizer:
    return SharedTokenizer(spark)


@pytest.fixture(scope="session")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_path(DEFAULT_TOKENIZER)))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]
