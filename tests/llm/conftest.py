"""Fixtures for a workspace with the sample documents plus edge cases."""

import shutil

import pytest

from tests.frames import read_stored_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_table


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    workspace_dir = tmp_path_factory.mktemp("corpus")
    rows = read_stored_rows(sample_dir, "documents")
    # This is a fake secret, used only for testing.
    text_with_secret = f'the token = "{"0f3a9" * 8}" and more'
    for index, text in enumerate(
        [*EDGE_CASE_TEXTS, None, "", rows[1]["text"], text_with_secret]
    ):
        source = [None, "", "Zed", "\U0001f600", "￿"][index % 5]
        rows.append({"doc_id": -3 + 2**40 * index, "text": text, "source": source})
    shutil.copy(f"{sample_dir}/benchmark.parquet", workspace_dir)
    return write_table(
        workspace_dir,
        "documents",
        **{col: [row.get(col) for row in rows] for col in rows[0]},
    )


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return read_stored_rows(corpus_dir, "documents")
