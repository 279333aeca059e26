"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

A model first normalises a text: at each position the longest source sequence of its compiled
character map is replaced, white space is marked, and a leading mark may be added. ``align``
repeats that step and records for each normalised byte where it came from; piece lengths then
project every piece back to a byte span of the original text.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from lakesift.llm.texts import text_runs

MARK = "▁".encode()
PIECE_TYPE = "struct<ids:array<int>,starts:array<int>,ends:array<int>>"
DIGEST_TYPE = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string,lossless:boolean>"


class CharacterMap:
    """The compiled character map of a model: a double-array trie and its replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped sequence that starts at ``at``."""
        if not self.units:
            return None
        found, node = None, self._child_base(0)
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[i]:
                break
            has_value = self.units[node] >> 8 & 1
            node ^= self._child_base(node)
            if has_value:
                found = (i + 1 - at, self.units[node] & 0x7FFFFFFF)
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(b"\0", start)]

    def _child_base(self, node: int) -> int:
        unit = self.units[node]
        return (unit >> 10) << ((unit & 1 << 9) >> 6)


class SpanEncoder:
    """Encodes texts with one model and projects each piece to its source bytes."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.spec = proto.normalizer_spec
        self.suffix_mark = proto.trainer_spec.treat_whitespace_as_suffix
        self.character_map = CharacterMap(self.spec.precompiled_charsmap)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.kept = sorted((p.piece.encode() for p in proto.pieces if p.type == kinds.USER_DEFINED),
                           key=len, reverse=True)
        surfaces = [b"." if p.type == kinds.BYTE else p.piece.encode() for p in proto.pieces]
        self.lengths = np.array([len(s) for s in surfaces], np.int64)
        self.source_lengths = np.array([len(s.replace(MARK, b" ")) for s in surfaces], np.int64)
        # Without a map or white-space removal, only the marks differ in length from the source.
        self.plain = not (self.spec.precompiled_charsmap or self.spec.remove_extra_whitespaces
                          or self.suffix_mark or self.kept) and self.spec.escape_whitespaces
        self.digits = [str(i) for i in range(len(surfaces))]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids with the first byte and the end byte of each piece in the UTF-8 text."""
        ids = np.asarray(self.processor.encode(text, return_type="numpy"), np.int32)
        if not len(ids):
            return ids, ids, ids
        unknown = self.processor.unk_id()
        if self.plain and "▁" not in text and not (ids == unknown).any():
            ends = np.cumsum(self.source_lengths[ids]) - bool(self.spec.add_dummy_prefix)
            starts = np.concatenate(([0], ends[:-1]))
        else:
            lengths = self.lengths[ids]
            if (ids == unknown).any():
                pieces = self.processor.encode(text, return_type=str)
                lengths = np.where(ids == unknown, [len(p.encode()) for p in pieces], lengths)
            first, after = self.align(text.encode())[1:]
            stops = np.cumsum(lengths)
            starts, ends = first[stops - lengths], after[stops - 1]
        return ids, starts.astype(np.int32), ends.astype(np.int32)

    def align(self, data: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Normalised bytes, and for each the source span [first, after) it was made from."""
        squeeze, mark = self.spec.remove_extra_whitespaces, MARK if self.spec.escape_whitespaces else b" "
        out, first, after = bytearray(), [], []

        def put(piece: bytes, start: int, stop: int) -> None:
            out.extend(piece)
            first.extend([start] * len(piece))
            after.extend([stop] * len(piece))

        at, after_space, started = 0, squeeze, False
        while at < len(data):
            length, piece = self._step(data, at)
            if after_space:
                piece = piece.lstrip(b" ")
            if piece:
                if not started and self.spec.add_dummy_prefix and not self.suffix_mark:
                    put(mark, at, at)
                started = True
                put(piece.replace(b" ", mark), at, at + length)
                after_space = squeeze and piece.endswith(b" ")
            at += length
        while squeeze and out.endswith(mark):
            del out[-len(mark):], first[-len(mark):], after[-len(mark):]
        if out and self.spec.add_dummy_prefix and self.suffix_mark:
            put(mark, at, at)
        return bytes(out), np.array(first, np.int64), np.array(after, np.int64)

    def _step(self, data: bytes, at: int) -> tuple[int, bytes]:
        for piece in self.kept:
            if data.startswith(piece, at):
                return len(piece), piece
        mapped = self.character_map.longest_prefix(data, at)
        if mapped:
            return mapped
        width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return width, data[at:at + width]

    def digest(self, text: str) -> tuple[int, str, str, bool]:
        """Token count, SHA-256 of the ids, SHA-256 of the decoded text, and whether that text
        and the pieces' spans both give back the input."""
        ids, starts, ends = self.encode(text)
        values = ids.tolist()
        decoded = self.processor.decode(values) if values else ""
        whole = not values or (starts[0] == 0 and (starts[1:] == ends[:-1]).all()
                               and ends[-1] == len(text.encode()))
        joined = ",".join(map(self.digits.__getitem__, values))
        return (len(values), hashlib.sha256(joined.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(), bool(whole and decoded == text))


def _read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def pieces(text: Column | str, model_path: str) -> Column:
    """Piece ids of a text column with each piece's byte span in the original text.

    NULL and empty texts give empty arrays. The model file (under a few MB) is read once on the
    driver and travels with the tasks.
    """
    model = _read_model(model_path)

    @arrow_udf(PIECE_TYPE)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(model)
        for column in columns:
            rows = [encoder.encode(t) for run in text_runs(column) for t in run]
            offsets = np.cumsum([0, *(len(ids) for ids, _, _ in rows)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, np.concatenate([r[i] for r in rows] or [[]])
                                              .astype(np.int32)) for i in range(3)]
            yield pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])

    return encode(text)


def decoded(ids: Column | str, model_path: str) -> Column:
    """The text of an array of piece ids; NULL and empty arrays give ``''``."""
    model = _read_model(model_path)

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for column in columns:
            yield pa.array([processor.decode(row.as_py()) if row.is_valid and len(row) else ""
                            for row in column], pa.string())

    return decode(ids)


def round_trip_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Encode and decode every text; return per document its token count and digests.

    Columns: the id, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas),
    ``decoded_sha256`` and ``lossless`` (decoding and the pieces' spans both return the text).
    NULL counts as empty; ids are passed through, repeated and NULL ones too.
    """
    model = _read_model(model_path)

    @arrow_udf(DIGEST_TYPE)
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SpanEncoder(model)
        for column in columns:
            rows = [encoder.digest(t) for run in text_runs(column) for t in run]
            counts, ids, texts, same = zip(*rows) if rows else ((), (), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(texts, pa.string()), pa.array(same, pa.bool_())],
                ["n_tokens", "ids_sha256", "decoded_sha256", "lossless"])

    return docs.select(F.col(id_col), digest(text_col).alias("_digest")).select(id_col, "_digest.*")
