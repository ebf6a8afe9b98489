"""Tests that token files store the reference tokenizer's exact IDs and support random access in a few small reads."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import dac
from millrace.llm.queries import WORD_TOKENIZER, token_files
from millrace.llm.token_store import TokenStore
from millrace.llm.vocabularies import TextEncoder, vocabulary_path
from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, write_corpus


class _CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def _write_token_file(ids: np.ndarray, widths=dac.CHUNK_WIDTHS) -> _CountingFile:
    file = _CountingFile()
    dac.write_file(
        file, pa.array([7]), np.array([len(ids)]), ids.astype(np.uint32), widths
    )
    return file


@pytest.mark.parametrize("widths", [dac.CHUNK_WIDTHS, (4,) * 8, (8, 24), (32,)])
@pytest.mark.parametrize("count", [1, 511, 512, 513, 3000])
def test_point_and_range_reads_return_written_ids(widths, count):
    rng = np.random.default_rng(count)
    ids = np.append(
        rng.integers(0, 2**32, count - 1) >> rng.integers(0, 33, count - 1), 2**32 - 1
    )
    token_file = dac.TokenFile(_write_token_file(ids, widths))
    assert [token_file[position] for position in range(count)] == ids.tolist()
    for start, stop in np.sort(rng.integers(0, count + 1, (50, 2))).tolist():
        assert token_file.tokens(start, stop).tolist() == ids[start:stop].tolist()


def test_point_lookup_reads_few_bytes_and_small_ids_compress_well():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_000_000), 60_000)
    ids[999_000] = 60_000
    file = _write_token_file(ids)
    assert dac.TokenFile(file)[999_000] == 60_000
    assert file.bytes_read < 200
    assert len(file.getvalue()) < 1.8 * len(ids)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = TextEncoder(vocabulary_path(name))
    reference = Tokenizer.from_file(vocabulary_path(name))

    @settings(max_examples=150, deadline=None, database=None)
    @given(
        st.lists(
            st.text()
            | st.text("aΣ's \n\t\x1ć .1")
            | st.sampled_from(EDGE_CASE_TEXTS[1:]),
            min_size=1,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(["before", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_multi_file_store_is_sorted_by_doc_id_and_supports_random_access(spark, folder):
    reference = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER))
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30) for seed in range(40)),
        "a very long text " * 300_000,
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * index, text) for index, text in enumerate(texts)),
    ]
    tokens = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows[:-1]
    ]
    tokens.append([*reference.encode("a very long text").ids * 300_000, 2])
    offsets = list(accumulate(map(len, tokens), initial=0))

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = create_dataframe(
        session, "doc_id bigint, text string", rows[::-1]
    ).selectExpr("*", "0 AS start", "0 AS file")
    store = TokenStore(folder / "with space").write(
        docs, vocabulary_path(WORD_TOKENIZER), 2, file_tokens=10
    )

    assert store.manifest().count() > 4
    packed = [np.array(ids, "<u4").tobytes() for ids in tokens]
    assert_same_rows(
        store.documents(),
        list(zip((row[0] for row in rows), offsets, map(len, tokens), packed)),
    )
    stream = np.concatenate(tokens).tolist()
    valid_positions = [0, 0, *range(1, 3000, 7), offsets[-1] - 1]
    positions_df = create_dataframe(
        spark,
        "position bigint",
        [(position,) for position in [*valid_positions, None, -1, offsets[-1]]],
    )
    assert_same_rows(
        store.tokens_at(positions_df),
        [(position, stream[position]) for position in valid_positions],
    )
    with pytest.raises(Exception, match="already exists"):
        store.write(docs, vocabulary_path(WORD_TOKENIZER), 2)


def test_ignores_orphan_files_from_failed_attempts(spark, folder, tmp_path):
    store = TokenStore(folder).write(
        documents(spark, [None]), vocabulary_path(WORD_TOKENIZER), 2
    )
    (tmp_path / "out" / "tokens-0000000-00000-lost.dac").write_bytes(b"half a file")
    assert collect_rows(store.documents()) == [(0, 0, 1, b"\2\0\0\0")]


@pytest.mark.parametrize("count", [0, 2])
def test_query_returns_checksums_of_stored_tokens(spark, tmp_path, count):
    data_dir = write_corpus(
        spark, tmp_path, documents=[(n, None, None, None, None) for n in range(count)]
    )
    assert_same_rows(
        token_files(spark, data_dir),
        [(n, n, 1, zlib.crc32(b"\2\0\0\0")) for n in range(count)],
    )
