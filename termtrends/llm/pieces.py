"""Encoding with SentencePiece BPE models that keeps track of the original bytes.

A text is normalised by the model's compiled character map: at each place the longest rule
that matches replaces its characters, and the source position of every byte of output is
recorded. The normalised text is then merged into pieces by the sentencepiece library, and
each piece is projected back to the bytes of the original text it came from.
"""

from __future__ import annotations

import functools
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from termtrends.llm import wordscan
from termtrends.llm.frames import map_rows, map_texts

_SPACE = "▁"
_BPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


class CharacterMap:
    """The compiled rules of a model: a double-array trie of sources, and their replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    @staticmethod
    def _below(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that matches at a place."""
        if not self.trie:
            return None
        found, node = None, self._below(self.trie[0])
        for end in range(at, len(raw)):
            node ^= raw[end]
            unit = self.trie[node]
            if unit & 0x800000FF != raw[end]:
                break
            node ^= self._below(unit)
            if unit & 0x100:
                start = self.trie[node] & 0x7FFFFFFF
                found = end + 1 - at, self.texts[start : self.texts.index(0, start)]
        return found

    def apply(self, raw: bytes, single_blanks: bool) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and the source position of each and of the end.

        ``single_blanks`` drops blanks at both ends and all but the first of several.
        """
        parts, source, at = [], [], 0
        blank = single_blanks
        while at < len(raw):
            size = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
            size, text = self.longest(raw, at) or (size, raw[at : at + size])
            if single_blanks:
                while blank and text.startswith(b" "):
                    text = text[1:]
                blank = text.endswith(b" ") if text else blank
            parts.append(text)
            source += [at] * len(text)
            at += size
        out = b"".join(parts)
        if single_blanks and out.endswith(b" "):
            out = out.rstrip(b" ")
            return out, np.array([*source[: len(out)], source[len(out)]])
        return out, np.array([*source, len(raw)])


class PieceModel:
    """A BPE model with byte fallback; the sentencepiece library merges its normalised text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != _BPE or kinds != {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError(f"{path} is not a BPE model of normal, control and byte pieces")
        self.end = next((i for i, p in enumerate(model.pieces) if p.piece == model.trainer_spec.eos_piece), None)
        self.surfaces = [self._surface(p, model.trainer_spec.unk_surface) for p in model.pieces]
        self.sizes = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in model.pieces])
        self.spec = NormalizerSpec()
        self.spec.CopyFrom(model.normalizer_spec)
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        model.normalizer_spec.CopyFrom(
            NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        )
        self.merger = SentencePieceProcessor(model_proto=model.SerializeToString())

    @staticmethod
    def _surface(piece, unknown: str) -> bytes:
        if piece.type == _BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        text = {_CONTROL: "", _UNKNOWN: unknown}.get(piece.type, piece.piece)
        return text.replace(_SPACE, " ").encode()

    def normalise(self, raw: bytes) -> tuple[str, np.ndarray]:
        """Normalised text with blanks as the model writes them, and each byte's source."""
        if self.map.trie or self.spec.remove_extra_whitespaces:
            raw, source = self.map.apply(raw, self.spec.remove_extra_whitespaces)
        else:
            source = np.arange(len(raw) + 1)
        if not raw:
            return "", source
        size = np.ones(len(raw) + 1, np.int64)
        if self.spec.escape_whitespaces:
            size[:-1] += 2 * (np.frombuffer(raw, np.uint8) == 0x20)
        source = np.repeat(source, size)
        text, blank = raw.decode(), _SPACE if self.spec.escape_whitespaces else " "
        text = text.replace(" ", blank)
        if self.spec.add_dummy_prefix:
            text, source = blank + text, np.concatenate((np.full(len(blank.encode()), source[0]), source))
        return text, source

    def encode(self, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and where each piece ends in the original bytes."""
        text, source = self.normalise(raw)
        if not text:
            return np.zeros(0, np.int32), np.zeros(0, np.int32)
        ids = np.array(self.merger.encode(text, num_threads=1), np.int32)
        return ids, source[np.cumsum(self.sizes[ids])].astype(np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The text of pieces, without the blank that encoding puts first."""
        raw = b"".join(map(self.surfaces.__getitem__, ids))
        prefixed = self.spec.add_dummy_prefix or self.spec.remove_extra_whitespaces
        return raw[1:] if prefixed and raw.startswith(b" ") else raw


@functools.lru_cache(maxsize=2)
def _loaded(path: str) -> PieceModel:
    return PieceModel(path)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)]).astype(np.int32)))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", end_id: bool = True) -> DataFrame:
    """``docs`` with the piece ids of each whole text and the bytes they came from.

    Adds ``ids``, with the model's end-of-text id last if ``end_id``, and ``ends``: where
    each piece ends in the UTF-8 bytes of the original text. A piece starts where the one
    before it ends, the first at 0. A null or empty text has the end id alone. Every row is
    encoded by itself, so repeated rows get equal results. ``model_path`` is a file that the
    executors can open.
    """

    def make():
        model = _loaded(model_path)

        def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
            data, offsets = wordscan.buffers(texts)
            raw, ids, ends = data.tobytes(), [], []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found, at = model.encode(raw[low:high])
                ids.append(np.append(found, model.end) if end_id else found)
                ends.append(np.append(at, high - low) if end_id else at)
            return [_lists(ids), _lists(ends)]

        return work

    return map_texts(docs, text_col, make, "ids array<int>, ends array<int>")


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of its piece ids; null ids give a null text.

    Bytes that are no valid UTF-8 become replacement characters.
    """
    def make():
        model = _loaded(model_path)

        def work(rows: pa.RecordBatch) -> list:
            lists = rows.column(at)
            texts = [None if ids is None else model.decode(ids).decode(errors="replace") for ids in lists.to_pylist()]
            return [pa.array(texts, pa.string())]

        return work

    at = encoded.columns.index(ids_col)
    return map_rows(encoded, make, "decoded string")
