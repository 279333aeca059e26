"""Exact token counts, with huge documents encoded in overlapping chunks.

Chunks overlap, and two neighbours are joined at a position where both encodings end a token
and where no token can reach across: no piece of the vocabulary contains the two characters
around it side by side. Merging only ever builds vocabulary pieces, so at such a position the
tokens on one side do not depend on the other side. When an overlap holds no such position it
is widened, in the end to the whole chunk, which is then encoded together with the next one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from lakesift.llm.texts import text_runs

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256


class ChunkedCounter:
    """Counts tokens as the library does for the whole text."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        # Rewriting characters would make the pairs of the text differ from those of the pieces.
        self.can_split = not (proto.normalizer_spec.precompiled_charsmap
                              or proto.normalizer_spec.remove_extra_whitespaces)
        self.joined_pairs = {p.piece[i:i + 2] for p in proto.pieces for i in range(len(p.piece) - 1)}

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.can_split:
            return len(self.processor.encode(text, return_type="numpy"))
        return self._count_spliced(text)

    def _count_spliced(self, text: str) -> int:
        # ends: token ends of text[start:stop]; tokens up to `done` are counted already.
        total, done, start, stop = 0, 0, 0, self.chunk
        ends = self._token_ends(text, start, stop)
        while stop < len(text):
            further = min(len(text), stop + max(self.chunk, stop - start))
            overlap, joint = self.overlap, None
            while joint is None and overlap < 2 * (stop - done):
                begin = max(done, stop - overlap)
                later = self._token_ends(text, begin, min(len(text), stop + overlap))
                joint = self._joint(text, begin, stop, ends, later)
                overlap *= 2
            if joint is None:
                stop = further
                ends = self._token_ends(text, start, stop)
                continue
            total += int(((ends > done) & (ends <= joint)).sum())
            done, start, stop = joint, begin, further
            ends = self._token_ends(text, start, stop)
        return total + int((ends > done).sum())

    def _joint(self, text: str, begin: int, stop: int, left: np.ndarray, right: np.ndarray) -> int | None:
        """The last shared token end strictly inside the overlap that no piece can span."""
        shared = np.intersect1d(left[(left > begin) & (left < stop)], right)
        for at in shared[::-1].tolist():
            if text[at - 1:at + 1].replace(" ", "▁") not in self.joined_pairs:
                return at
        return None

    def _token_ends(self, text: str, start: int, stop: int) -> np.ndarray:
        """End of every token of text[start:stop], as positions in ``text``; one entry a token.

        The bytes of a character without a piece of its own all end where the character ends.
        """
        spans = self.processor.encode(text[start:stop], return_type="offset_mapping")["offsets"]
        begins, ends = np.array(spans, np.int64).reshape(-1, 2).T
        ends = np.where(begins == ends, len(text), ends)
        return np.minimum.accumulate(ends[::-1])[::-1] + start


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS,
                 overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """Tokens of every whole text under a SentencePiece model, without added special tokens.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). NULL counts as empty; repeated and NULL ids give one row for each input row.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @arrow_udf("bigint")
    def tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = ChunkedCounter(model, chunk_chars, overlap_chars)
        for column in columns:
            yield pa.array([counter.count(t) for run in text_runs(column) for t in run], pa.int64())

    counted = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
        tokens(text_col).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
