"""Utilities for running NumPy code on whole texts in Spark tasks, in slices of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cardsift.llm.expressions import sanitize_text

# Processing a slice takes about 20x its size in memory. Use small slices when a shared vocabulary saves little work.
SLICE_BYTES = 4 << 20
SMALL_SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(
    func: Callable[[pa.Array], Sequence], schema: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the ``text`` column in an Arrow UDF and return a struct column.

    ``func`` receives non-null texts and returns one array per schema field. If the session has no Arrow batch
    byte limit configured, this sets it to ``SLICE_BYTES``.
    """
    conf = SparkSession.active().conf
    conf.set(BATCH_BYTES_SETTING, conf.get(BATCH_BYTES_SETTING, str(SLICE_BYTES)))
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(func(texts), fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused across tasks, so release freed memory that allocators would hold into later jobs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        sanitize_text()
    )


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each no larger than ``slice_bytes`` plus one text."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1))
    return (texts[start:stop] for start, stop in pairwise([*starts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def code_points_with_boundaries(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word as ``<word>`` and return the concatenated code points and the wrapped lengths."""
    joined = (
        "".join(("<", "><".join(words.to_numpy(zero_copy_only=False)), ">"))
        if len(words)
        else ""
    )
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(words).to_numpy() + 2,
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, so that per-word work runs once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(tokens.value_lengths().to_numpy()),
        ).non_empty()

    def folded(self, allowed_chars: str) -> "Words":
        """Lowercase words and remove characters outside the regex class ``allowed_chars``. Words may become empty."""
        encoded = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), f"[^{allowed_chars}]+", ""
        ).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )

    def non_empty(self) -> "Words":
        """Return a copy with empty words removed."""
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.vocabulary, "").as_py()
        )
        return Words(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.offsets - np.searchsorted(empty_indices, self.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's parent text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)
