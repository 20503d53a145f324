import pytest
from tokenizers import Tokenizer

from feedmill.llm.queries import BYTE_BPE, PIECE_MODEL
from feedmill.llm.tokenizer_files import tokenizer_file


@pytest.fixture(scope="session")
def bpe_file():
    return tokenizer_file(BYTE_BPE)


@pytest.fixture(scope="session")
def piece_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="session")
def plain_ids(bpe_file):
    """Return a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(str(bpe_file))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(params=["as it is", "as if large"])
def any_size(request, spark, configure):
    """Run a test twice: with default settings, then with shuffle joins and tiny Arrow batches."""
    if request.param == "as if large":
        request.getfixturevalue("as_if_large")
        configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
        spark.conf.set("feedmill.llm.broadcastBytes", -1)
    yield
    spark.conf.unset("feedmill.llm.broadcastBytes")
