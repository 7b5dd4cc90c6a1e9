"""Tests that texts are passed to Python workers intact and in size-limited batches."""

import pyarrow as pa

from cardsift.llm.batches import (
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    map_texts,
    iter_slices,
)
from tests.llm.corpus import make_documents_df
from tests.support import settings


def max_batch_size(docs_df):
    """Return the row count of the largest batch sent to a worker, with worker-side slicing disabled."""
    batch_sizes = map_texts(
        lambda texts: [[len(texts)] * len(texts)], "texts int", slice_bytes=1 << 40
    )
    return max(
        size for (size,) in docs_df.coalesce(1).select(batch_sizes.texts).collect()
    )


def test_slices_cover_each_text_once_and_split_after_reaching_byte_limit():
    texts = pa.array(["", "abc", "de", "f" * 9, "", "g"])
    assert [chunk.to_pylist() for chunk in iter_slices(texts, 4)] == [
        ["", "abc", "de"],
        ["f" * 9],
        ["", "g"],
    ]
    assert not list(iter_slices(texts[:0], 4))


def test_batches_respect_default_and_session_byte_limits(spark):
    docs_df = make_documents_df(spark, ["x" * (SLICE_BYTES // 4)] * 12)
    assert max_batch_size(docs_df) == 4
    with settings(spark, {BATCH_BYTES_SETTING: str(2 * SLICE_BYTES)}):
        assert max_batch_size(docs_df) == 8
