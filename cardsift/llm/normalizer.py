"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from collections.abc import Iterator

import numpy as np

SPACE = ord(" ")
SPACE_SYMBOL = "▁".encode()

# Field numbers in the SentencePiece model protobuf, plus the enum values for user-defined pieces and BPE.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE, USER_DEFINED = 1, 3, 4
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES = (
    2,
    3,
    4,
    5,
)
MODEL_TYPE, BPE, WHITESPACE_AS_SUFFIX = 3, 2, 24


def disable_normalizer(model: bytes) -> bytes:
    """Return the model with all normalisation disabled. Appended protobuf fields override earlier ones."""
    flags = (ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES, ESCAPE_WHITESPACES)
    spec = bytes(
        [
            CHARACTER_MAP << 3 | 2,
            0,
            *(byte for field in flags for byte in (field << 3, 0)),
        ]
    )
    return model + bytes([NORMALIZER_SPEC << 3 | 2, len(spec)]) + spec


def merges_within_words(model: bytes) -> bool:
    """Return whether the model is BPE, has a standalone space piece, and has spaces only at the start of pieces."""
    fields = list(_iter_proto_fields(model))
    pieces = [
        dict(_iter_proto_fields(value))[PIECE_TEXT].decode()
        for number, value in fields
        if number == PIECES
    ]
    space = SPACE_SYMBOL.decode()
    is_bpe = _parse_nested_message(fields, TRAINER_SPEC).get(MODEL_TYPE) == BPE
    return (
        is_bpe
        and space in pieces
        and not any(space in piece.lstrip(space) for piece in pieces)
    )


class AligningNormalizer:
    """Applies a model's precompiled character map and whitespace rules while tracking source offsets."""

    def __init__(self, model: bytes):
        fields = list(_iter_proto_fields(model))
        spec = _parse_nested_message(fields, NORMALIZER_SPEC)
        trainer_spec = _parse_nested_message(fields, TRAINER_SPEC)
        self._adds_space = spec.get(ADD_DUMMY_PREFIX, True)
        self._adds_it_last = trainer_spec.get(WHITESPACE_AS_SUFFIX, False)
        self._squeezes = spec.get(REMOVE_EXTRA_WHITESPACES, True)
        self._space = SPACE_SYMBOL if spec.get(ESCAPE_WHITESPACES, True) else b" "

        # Character map layout: trie size, double-array trie, then the replacement strings its leaves point to.
        char_map = spec.get(CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(char_map[:4], "little")
        self._trie = np.frombuffer(char_map[4:trie_end], "<u4").astype(np.int64)
        self._replacements = char_map[trie_end:]

        pieces = (
            dict(_iter_proto_fields(value))
            for number, value in fields
            if number == PIECES
        )
        symbols = sorted(
            (p[PIECE_TEXT] for p in pieces if p.get(PIECE_TYPE) == USER_DEFINED),
            key=len,
            reverse=True,
        )
        self._protected = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, symbols)))
            if symbols
            else None
        )

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised UTF-8 text and its source offsets: one per byte, plus the end offset."""
        text, offsets, content_start = self._rewrite(source)
        if self._squeezes:
            data = np.frombuffer(text, np.uint8)
            run_starts = np.maximum.accumulate(
                np.where(data == SPACE, 0, np.arange(1, len(data) + 1))
            )
            is_extra_space = (data == SPACE) & (
                (run_starts == 0) | (offsets.take(run_starts, mode="clip") != offsets)
            )
            text = data[~is_extra_space].tobytes()
            offsets = offsets[~is_extra_space]
        if not source or (self._squeezes and not text):
            return b"", np.zeros(1, np.int32)

        offsets = np.append(offsets, np.int32(len(source)))
        if self._adds_space and not self._adds_it_last:
            text = b" " + text
            offsets = np.append(
                np.int32(content_start if self._squeezes else 0), offsets
            )
        widths = np.append(
            np.where(np.frombuffer(text, np.uint8) == SPACE, len(self._space), 1), 1
        )
        text = text.replace(b" ", self._space)
        offsets = np.repeat(offsets, widths)
        end = len(text)
        while self._squeezes and text.endswith(self._space, 0, end):
            end -= len(self._space)
        if self._adds_space and self._adds_it_last:
            return text[:end] + self._space, np.pad(
                offsets[: end + 1], (0, len(self._space)), "edge"
            )
        return text[:end], offsets[: end + 1]

    def _rewrite(self, source: bytes) -> tuple[bytes, np.ndarray, int]:
        """Apply leftmost-longest rules and return the text, its source offsets and the offset after leading spaces."""
        data = np.frombuffer(source, np.uint8)
        is_char_start = (data & 0xC0) != 0x80
        char_starts = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * is_char_start
        )
        rules = (
            self._longest_rules(data, np.flatnonzero(is_char_start))
            if len(self._trie)
            else {}
        )
        if self._protected:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self._protected.finditer(source)
            }

        parts, offsets, pos = [], [], 0
        for start, (length, replacement) in sorted(rules.items()):
            if start >= pos:
                parts += [source[pos:start], replacement]
                offsets += [
                    char_starts[pos:start],
                    np.full(len(replacement), start, np.int32),
                ]
                pos = start + length
        content_start = 0
        while (
            rule := rules.get(
                content_start, (1, source[content_start : content_start + 1])
            )
        )[1] == b" ":
            content_start += rule[0]
        return (
            b"".join([*parts, source[pos:]]),
            np.concatenate([*offsets, char_starts[pos:]]),
            content_start,
        )

    def _longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each matching start offset to its longest ``(length, replacement)`` in one vectorised trie traversal."""

        def get_child_offsets(units: np.ndarray) -> np.ndarray:
            return (units >> 10) << ((units & 0x200) >> 6)

        rules, depth = {}, 0
        nodes = np.full(len(starts), get_child_offsets(self._trie[0]))
        while len(starts):
            byte = data[starts + depth]
            units = self._trie[nodes ^ byte]
            is_active = (units & 0x800000FF) == byte
            nodes = nodes ^ byte ^ get_child_offsets(units)
            depth = depth + 1
            has_leaf = is_active & (units & 0x100 > 0)
            for start, offset in zip(
                starts[has_leaf].tolist(),
                (self._trie[nodes[has_leaf]] & 0x7FFFFFFF).tolist(),
            ):
                rules[start] = (
                    depth,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            is_active &= starts + depth < len(data)
            starts = starts[is_active]
            nodes = nodes[is_active]
        return rules


def _parse_nested_message(
    fields: list[tuple[int, int | bytes]], field_number: int
) -> dict:
    """Parse a nested message, merging the fields of all its occurrences."""
    return dict(
        _iter_proto_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield number, message[pos : pos + size]
            pos += size
