import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.jobs import EOS_TOKEN_ID, TOKENIZER
from tablewright.llm.tokens import tokenizer_path
from tests.llm.support import TEXTS_SCHEMA, edge_case_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(frame) -> DataFrame:
    return with_clashing_columns(frame(TEXTS_SCHEMA, *edge_case_documents()))


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that calls ``tokenizers`` on the full text and appends EOS."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
