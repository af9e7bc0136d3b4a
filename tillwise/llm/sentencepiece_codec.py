"""Offset-preserving SentencePiece encoding and decoding.

A text is normalised by the model's compiled character map: at every position
the longest mapped prefix is replaced, and each normalised byte remembers the
source byte it came from. The normalised text is cut into words (pieces never
cross them), each distinct word is segmented once per task, and every piece is
projected back to its byte span in the source text.

Defined results: null text counts as empty (only the begin and end ids, if
asked for); white space is kept; invalid ids raise in ``decode``. Extra
columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
MAX_CACHED_WORDS = 400_000

# A normaliser message that, appended to a model, leaves text as it is: no character map,
# no added prefix, no trimmed spaces, spaces shown as pieces show them.
_NO_NORMALIZER = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x01"


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol-buffer message."""
    at = 0
    while at < len(message):
        key, at = _varint(message, at)
        if key & 7 == 0:
            value, at = _varint(message, at)
        else:
            size, at = _varint(message, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value = message[at:at + size]
            at += size
        yield key >> 3, value


class CharacterMap:
    """The compiled character map: a double-array trie from source prefixes to replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], np.uint32).tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``source`` from ``at``."""
        units, found = self.units, None
        node = self._base(units[0])
        for length, byte in enumerate(source[at:at + 64], start=1):
            node ^= byte
            unit = units[node]
            if unit & 0x800000FF != byte:
                break
            node ^= self._base(unit)
            if unit >> 8 & 1:
                found = length, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(b"\0", start)]

    @staticmethod
    def _base(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)


@dataclass(frozen=True)
class Encoding:
    """Piece ids and the source byte span of each (empty for begin and end ids)."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


class Codec:
    """Encodes and decodes with one model; keeps the pieces of words seen before."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        normalizer: dict[int, int | bytes] = {}
        for number, value in _fields(model):
            if number == 3:
                normalizer = dict(_fields(value))
        self.characters = CharacterMap(normalizer[2]) if normalizer.get(2) else None
        self.add_prefix = bool(normalizer.get(3, 1))
        self.trim = bool(normalizer.get(4, 1))
        pieces = [self.processor.id_to_piece(i) for i in range(len(self.processor))]
        self.by_word = all(SPACE not in p.lstrip(SPACE) for p in pieces)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(len(pieces))])
        self.n_bytes = np.where(self.is_byte, 1, [len(p.encode()) for p in pieces])
        self.words: dict[str, bytes] = {}
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, per byte of it and one past its end, the source byte offset."""
        source = text.encode("utf-8", "replace")
        if self.characters is None and not self.trim:
            out, origin = source, np.arange(len(source) + 1)
        else:
            out, origin = self._mapped(source)
        if out and self.add_prefix:
            out, origin = b" " + out, np.concatenate([origin[:1], origin])
        # The visible space takes three bytes for one.
        widths = np.where(np.frombuffer(out, np.uint8) == 32, 3, 1)
        return (out.decode("utf-8", "replace").replace(" ", SPACE),
                np.append(np.repeat(origin[:-1], widths), origin[-1]))

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            hit = self.characters.longest_prefix(source, at) if self.characters else None
            if hit is None:
                length = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                hit = length, source[at:at + length]
                origin += range(at, at + length)
            else:
                origin += [at] * len(hit[1])
            out += hit[1]
            at += hit[0]
        if self.trim:
            keep = [i for i, b in enumerate(out) if b != 32 or (i and out[i - 1] != 32)]
            while keep and out[keep[-1]] == 32:
                keep.pop()
            end = origin[keep[-1] + 1] if keep and keep[-1] + 1 < len(origin) else len(source)
            return bytes(out[i] for i in keep), np.array([origin[i] for i in keep] + [end], np.int64)
        return bytes(out), np.array(origin + [len(source)], np.int64)

    def segments(self, normalised: str) -> list[str]:
        """Words with their leading spaces; the whole text if some piece crosses words."""
        return re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", normalised) if self.by_word else \
            [normalised] if normalised else []

    def piece_ids(self, normalised: str) -> np.ndarray:
        segments = self.segments(normalised)
        unseen = list({s for s in segments if s not in self.words})
        if len(self.words) + len(unseen) > MAX_CACHED_WORDS:
            self.words.clear()
            unseen = list(set(segments))
        for word, ids in zip(unseen, self.segmenter.encode(unseen, num_threads=1) if unseen else []):
            self.words[word] = np.array(ids, np.uint32).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, segments)), np.uint32)

    def encode(self, text: str | None, bos: bool = True, eos: bool = True) -> Encoding:
        normalised, origin = self.normalise(text or "")
        ids = self.piece_ids(normalised)
        widths = self.n_bytes[ids]
        unknown = np.flatnonzero(ids == self.processor.unk_id())
        if len(unknown):  # an unknown piece covers whatever the known ones leave, one run at a time
            widths = self._unknown_widths(normalised, ids, widths)
        cuts = origin[np.concatenate([[0], np.cumsum(widths)])]
        before, after = [self.processor.bos_id()] * bos, [self.processor.eos_id()] * eos
        first, last = [cuts[0]] * bos, [cuts[-1]] * eos
        return Encoding(np.concatenate([before, ids, after]).astype(np.uint32),
                        np.concatenate([first, cuts[:-1], last]).astype(np.int64),
                        np.concatenate([first, cuts[1:], last]).astype(np.int64))

    def _unknown_widths(self, normalised: str, ids: np.ndarray, widths: np.ndarray) -> np.ndarray:
        surfaces = [p for s in self.segments(normalised) for p in self.segmenter.encode(s, out_type=str)]
        return np.where(ids == self.processor.unk_id(), [len(s.encode()) for s in surfaces], widths)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file; any path that Spark reads, or a local one."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` with the piece ``ids`` of the whole text and their byte spans ``begins``, ``ends``."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                encodings = [codec.encode(t.as_py()) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([e.ids.astype(np.int32) for e in encodings], pa.list_(pa.int32())),
                    pa.array([e.begins for e in encodings], pa.list_(pa.int64())),
                    pa.array([e.ends for e in encodings], pa.list_(pa.int64()))],
                    ["doc_id", "ids", "begins", "ends"])

    return docs.select("doc_id", "text").mapInArrow(
        per_batch, "doc_id long, ids array<int>, begins array<long>, ends array<long>")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of ids, digests of the ids and of the decoded text, and whether the
    piece spans cover the source text without gaps."""
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                e = codec.encode(text)
                covered = bool((e.begins[1:] == e.ends[:-1]).all()) and \
                    e.begins[0] == 0 and e.ends[-1] == len(text.encode("utf-8", "replace"))
                rows.append((doc_id.as_py(), len(e.ids), hashlib.sha256(e.ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(codec.decode(e.ids).encode()).hexdigest(), bool(covered)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_()))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_cover_text"])

    return docs.select("doc_id", "text").mapInArrow(
        per_batch, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_cover_text boolean")
