import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from curblake.llm.queries import EOS_ID, WORD_VOCABULARY, training_vocabulary
from curblake.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def vocabulary():
    return training_vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS ID."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_ID,
    ]
