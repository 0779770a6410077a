"""Round-trip tests for token files and their Elias-Fano index."""

import io
from itertools import accumulate
from math import log2

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from haulometer.llm.elias_fano import EliasFano
from haulometer.llm.token_files import read_token_files, write_token_files
from haulometer.llm.tokenizer import Encoder
from tests.llm.support import make_documents_df, prose


def read_stored_tokens(spark, token_dir, **options):
    rows = read_token_files(spark, str(token_dir), **options).orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )
    start, stop = (data.draw(st.integers(0, len(values) + 1)) for _ in range(2))
    assert encoded.select(0, len(values)).tolist() == values
    assert encoded.select(start, stop).tolist() == values[start:stop]


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < log2(1000) + 2.2
    assert all(
        encoded.select(i, i + 1) == boundaries[i] for i in (0, 255, 256, 257, 99_999)
    )


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_documents_round_trip_in_id_order_across_shards(spark, tmp_path, plain_ids):
    sorted_docs = [
        (-(2**63), "lowest"),
        (0, None),
        (1, ""),
        (2, prose(0, 500_000)),
        (3, "twice"),
        (3, "twice"),
    ]
    sorted_docs += [(10 * n, prose(n, n)) for n in range(1, 300)]
    sorted_docs += [(2**63 - 1, "Héllo 😀"), (None, "no id")]
    doc_ids, texts = zip(*reversed(sorted_docs))
    token_dir = tmp_path / "with space"
    write_token_files(
        make_documents_df(spark, texts, doc_ids),
        str(token_dir),
        Encoder(),
        2,
        shard_tokens=1,
    )

    expected = [[*plain_ids(text), 2] for _, text in sorted_docs]
    offsets = accumulate(map(len, expected), initial=0)
    assert read_stored_tokens(spark, token_dir, read_tokens=5000) == list(
        zip(reversed(doc_ids), offsets, expected)
    )
    shards = sorted(token_dir.glob("*.ids"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(expected, [])


def test_supports_32_bit_ids_ignores_orphan_files_and_rejects_overwrite(
    spark, tmp_path, plain_ids
):
    write_token_files(
        make_documents_df(spark, ["one"]), str(tmp_path), Encoder(), 70_000
    )
    (tmp_path / "0000000-0000000-lost.ids").write_bytes(b"left by a lost task")
    with pytest.raises(AnalysisException):
        write_token_files(
            make_documents_df(spark, ["two"]), str(tmp_path), Encoder(), 2
        )
    assert read_stored_tokens(spark, tmp_path) == [(0, 0, [*plain_ids("one"), 70_000])]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), Encoder(), 2)
    assert read_stored_tokens(spark, tmp_path) == []
