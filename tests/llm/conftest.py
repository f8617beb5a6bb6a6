"""Corpus dataset fixtures."""

import pytest

from tests.llm.support import write_empty_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the corpus table directories for the realistic, edge-case and empty datasets."""
    edge_case_dir, empty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("odd_corpus", "empty_corpus")
    )
    write_edge_case_corpus(edge_case_dir)
    write_empty_corpus(empty_dir)
    return {
        "realistic": f"{data_root}/sf0.01",
        "odd": edge_case_dir,
        "empty": empty_dir,
    }
