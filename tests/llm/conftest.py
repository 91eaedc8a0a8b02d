from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(
    small_data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_data_dir}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)
