import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm import jobs, pfor, token_files
from lakeferry.llm.tokenizing import BatchEncoder
from tests.llm import corpus
from tests.support import assert_same_rows, read_rows, collect_rows


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_without_special_tokens(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1500),
    st.integers(0, 32),
    st.floats(0, 1),
    st.floats(0, 1),
    st.randoms(),
)
def test_pfor_round_trips_full_arrays_and_slices(
    count, bit_width, outlier_rate, percentile, rng
):
    np_rng = np.random.default_rng(rng.getrandbits(32))
    upper_bounds = np.where(np_rng.random(count) < outlier_rate, 2**32, 2**bit_width)
    values = np_rng.integers(0, upper_bounds).astype(np.uint32)
    packed = pfor.encode(values, percentile)
    start, stop = sorted(rng.randint(0, count) for _ in range(2))
    assert np.array_equal(pfor.decode(packed), values)
    assert np.array_equal(pfor.decode(packed, start, stop), values[start:stop])


def test_sparse_outliers_do_not_increase_block_bit_width():
    values = 10**9 + np.arange(25_600, dtype=np.uint32) % 16
    values[::100] = 2**32 - 1
    assert 8 * len(pfor.encode(values)) / len(values) < 5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    rng = random.Random(6)
    fragments = [*" \n\t\r\u00a0\u0085\u3000\x1c\x00aé×1.'語\U0001f600"]
    fragments += [" ", "'s", "the", "<|endoftext|>"]
    encoder = BatchEncoder(get_tokenizer_path(name).read_text())
    for _ in range(3):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 40)))
                for _ in range(1000)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == encode_without_special_tokens(texts, name)


def test_files_contain_all_token_ids_in_document_order(cluster_like, tmp_path):
    rng, path = random.Random(7), tmp_path / "tokens"
    rows = [
        (i, corpus.generate_text(rng, 50, "east"), None, None) for i in range(-100, 300)
    ]
    rows += corpus.edge_case_documents()
    rng.shuffle(rows)
    docs = corpus.documents(cluster_like, rows)
    token_files.write_token_files(
        docs, str(path), get_tokenizer_path(), 2, 2000, segments_per_file=3
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = [
        [*ids, 2] for ids in encode_without_special_tokens([row[1] for row in rows])
    ]
    offsets = accumulate(map(len, expected), initial=0)
    assert_same_rows(
        token_files.read_token_files(cluster_like, str(path)),
        [
            (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
            for row, offset, ids in zip(rows, offsets, expected)
        ],
    )
    contents = [file.read_bytes() for file in sorted(path.glob("part-*"))]
    locally_decoded_ids = [
        segment.document_ids(doc_index).tolist()
        for content in contents
        for segment in token_files.parse_segments(content)
        for doc_index in range(len(segment.documents))
    ]
    assert locally_decoded_ids == expected
    with pytest.raises(ValueError):
        list(token_files.parse_segments(contents[0][:-1]))


def test_empty_input_round_trips(spark, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        corpus.documents(spark, []), path, get_tokenizer_path(), 2
    )
    assert token_files.read_token_files(spark, path).count() == 0


def test_job_reports_token_checksums_for_samples(spark, samples):
    docs = sorted(read_rows(samples / "sf0.001", "documents"))
    result = sorted(collect_rows(jobs.token_files(spark, str(samples / "sf0.001"))))
    expected = [
        np.array([*ids, 2], "<u4")
        for ids in encode_without_special_tokens([doc.text for doc in docs])
    ]
    assert [row.ids_crc32 for row in result] == list(map(zlib.crc32, expected))
