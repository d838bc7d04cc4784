import pytest

from acervo.llm.queries import CORPUS_TABLES
from acervo.storage.scratch import stage
from tests.awkward import write_test_tables
from tests.llm import texts


@pytest.fixture(scope="session")
def odd(spark):
    """Return edge-case documents with extra columns that collide with the operators' column names."""
    documents_df = texts.with_conflicting_columns(
        texts.make_text_df(spark, texts.odd_documents())
    )
    return stage(documents_df, "odd-documents").rows


@pytest.fixture(scope="session")
def datasets(datasets, tmp_path_factory):
    """Return the input directories of the supplied datasets and of empty corpus tables."""
    return type(datasets)(
        empty=write_test_tables(tmp_path_factory.mktemp("corpus"), {}, CORPUS_TABLES)
    )
