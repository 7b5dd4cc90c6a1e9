"""SentencePiece encoding and decoding, with offsets that map each piece back to the original text."""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cardsift.llm.batches import SLICE_BYTES, map_texts, lengths_to_offsets
from cardsift.llm.expressions import with_struct_fields
from cardsift.llm.normalizer import (
    SPACE_SYMBOL,
    AligningNormalizer,
    merges_within_words,
    disable_normalizer,
)

DEFAULT_MODEL = "piece_bpe_32k.model"


class PieceTokenizer:
    """A trained SentencePiece model. It is serialised with the tasks, so only the driver needs the model file."""

    def __init__(self, model: bytes):
        self.normalizer = AligningNormalizer(model)
        self.segmenter = SentencePieceProcessor(model_proto=disable_normalizer(model))
        self.decoder = SentencePieceProcessor(model_proto=model)
        self.by_word = merges_within_words(model)
        ids = list(range(self.decoder.get_piece_size()))
        self.widths = np.where(
            self.decoder.is_byte(ids),
            1,
            [len(p.encode()) for p in self.decoder.id_to_piece(ids)],
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTokenizer":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    def encode(
        self, sources: Sequence[bytes], add_end: bool = True
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and the source offsets of the piece boundaries for each UTF-8 text."""
        normalized = list(map(self.normalizer.normalize, sources))
        for (text, source_offsets), ids in zip(
            normalized, self._segment([text for text, _ in normalized])
        ):
            widths = self.widths[ids]
            if self.segmenter.unk_id() in ids:
                widths = [
                    len(piece.encode())
                    for piece in self.segmenter.encode(text.decode(), out_type=str)
                ]
            bounds = source_offsets[lengths_to_offsets(widths)]
            if add_end:
                ids = np.append(ids, np.int32(self.segmenter.eos_id()))
                bounds = np.append(bounds, bounds[-1])
            yield ids, bounds

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return self.decoder.decode(ids) if len(ids) else ""

    def _segment(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode normalised texts as token ids. If pieces cannot span words, each distinct word is encoded once."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self.by_word:
            # 0xFF never occurs in UTF-8, so it is a safe sentinel for the bytes of the space symbol.
            is_space = (
                np.frombuffer(
                    joined.replace(SPACE_SYMBOL, b"\xff" * len(SPACE_SYMBOL)), np.uint8
                )
                == 0xFF
            )
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            self.segmenter.encode(vocabulary, num_threads=1), pa.large_list(pa.int32())
        ).take(words.indices)
        return np.split(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets[1:-1])],
        )


def encode_pieces(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    add_end: bool = True,
    round_trip: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``ids`` and ``bounds`` to every row: piece ``i`` covers source bytes ``[bounds[i], bounds[i + 1])``.

    The ids match the sentencepiece library's output for the full text. When several pieces share a character,
    the last gets its span and the others get empty spans, as do the dummy space and the EOS token. Null text is
    treated as empty and yields only the EOS token. Existing columns with these names are overwritten, and duplicate
    rows are preserved. ``round_trip`` also adds the output of ``decode_pieces`` without a second Python worker per
    task. Larger slices deduplicate more words, which saves time but uses more memory.
    """

    def encode_batch(texts: pa.Array) -> list:
        sources = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ids, bounds = zip(*tokenizer.encode(sources, add_end))
        return (
            [ids, bounds, list(map(tokenizer.decode, ids))]
            if round_trip
            else [ids, bounds]
        )

    schema = "ids array<int>, bounds array<int>" + (
        ", decoded string" if round_trip else ""
    )
    return with_struct_fields(docs, map_texts(encode_batch, schema, slice_bytes))


def decode_pieces(encoded: DataFrame, tokenizer: PieceTokenizer) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``. Null ids are skipped, and a null array gives ''."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                (tokenizer.decode(ids.values.drop_null().to_numpy()) for ids in batch),
                pa.string(),
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return encoded.withColumn("decoded", F.arrow_udf(decode, "string")(ids))
