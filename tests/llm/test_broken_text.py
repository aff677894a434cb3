"""Parquet does not validate UTF-8, and a single malformed document must not fail a job."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeferry.llm import jobs
from tests.llm import corpus
from tests.support import assert_same_rows, collect_rows


def write_documents(data_dir, contents):
    data_dir.mkdir()
    texts = pa.array(contents, pa.binary()).view(pa.string())
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "lang": ["north"] * len(texts)}
    )
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", [jobs.language_id, jobs.token_files, jobs.license_scan])
def test_invalid_utf8_is_read_as_replacement_characters(spark, tmp_path, job):
    rng = random.Random(18)
    # Synthetic text, deliberately corrupted for this test.
    invalid_utf8 = b" \xff\xc3 \xe2\x82a All rights reserved \xf0\x9f"
    corrupted = [
        corpus.generate_text(rng, 30).encode() + invalid_utf8 * (i % 2)
        for i in range(20)
    ]
    sanitized = [content.decode(errors="replace").encode() for content in corrupted]
    expected = collect_rows(job(spark, write_documents(tmp_path / "mended", sanitized)))
    assert_same_rows(
        job(spark, write_documents(tmp_path / "broken", corrupted)), expected
    )
