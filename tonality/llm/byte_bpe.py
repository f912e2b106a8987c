"""Byte-level BPE: texts to token ids by ranked merges, and ids back to bytes.

The rank file lists every token's bytes with its rank, which is also its id.  A
text is split by the vocabulary's pattern, and each piece starts as its single
bytes; the neighbouring pair whose union has the lowest rank is merged until no
union is in the vocabulary.  Each distinct piece is merged once and then looked
up, because most pieces of a corpus repeat.  Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS
from tonality.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank file.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space in the sense of Unicode, which leaves out the separators U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces remembered in a task before its memory of them starts anew.
REMEMBERED_PIECES = 400_000
SHORT_PIECE = 64  # bytes; longer pieces are rare, and are neither remembered nor merged pair by pair


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of ``<base64> <rank>`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def compile_split_pattern(pattern: str = SPLIT_PATTERN) -> regex.Pattern:
    inside = pattern.replace(r"[^\s", f"[^{WHITE_SPACE}")
    return regex.compile(inside.replace(r"\s", f"[{WHITE_SPACE}]").replace(r"\S", f"[^{WHITE_SPACE}]"))


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: merge the lowest-ranked neighbours, leftmost first."""
    if piece in ranks:
        return [ranks[piece]]
    parts = [piece[i:i + 1] for i in range(len(piece))]
    none = len(ranks) + 1
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (least := min(pairs)) < none:
        at = pairs.index(least)
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        if at < len(pairs):
            pairs[at] = ranks.get(parts[at] + parts[at + 1], none)
        if at:
            pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
    return [ranks[part] for part in parts]


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same ids as :func:`merge_piece`, in nearly linear time.

    Parts are linked to their neighbours, and a heap gives the next pair to merge.
    """
    size = len(piece)
    ends = list(range(1, size + 1))  # of the part that starts here; 0 once it belongs to another
    before = list(range(-1, size))
    heap = [(rank, at, at + 2) for at in range(size - 1) if (rank := ranks.get(piece[at:at + 2])) is not None]
    heapq.heapify(heap)

    def offer(left: int, right: int) -> None:
        rank = ranks.get(piece[left:ends[right]])
        if rank is not None:
            heapq.heappush(heap, (rank, left, ends[right]))

    while heap:
        _, left, end = heapq.heappop(heap)
        right = ends[left]
        # A pair is out of date if one of its parts has grown or is gone.
        if not right or right >= size or ends[right] != end:
            continue
        ends[left], ends[right] = end, 0
        if end < size:
            before[end] = left
            offer(left, end)
        if left:
            offer(before[left], left)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class Encoder(dict):
    """Token ids of each piece met so far, packed as 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ranks = ranks
        self.pieces = compile_split_pattern(pattern)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode("utf-8")
        ids = (merge_piece if len(data) <= SHORT_PIECE else merge_long_piece)(data, self.ranks)
        packed = np.array(ids, dtype=np.int32).tobytes()
        if len(data) <= SHORT_PIECE:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces.findall(text)))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
                 text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids``, the token ids of ``text`` as array<int>.

    Null and empty texts give an empty array; other columns are kept, one called
    ``ids`` is replaced.  An empty table gives an empty table.  Only the text leaves the
    JVM.  The ranks have the size of the vocabulary and are broadcast once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value, pattern)
        for batch in batches:
            packed = [encoder.encode(value or "") for value in batch.to_pylist()]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            flat = b"".join(packed)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.Array.from_buffers(pa.int32(), len(flat) // 4, [None, pa.py_buffer(flat)]))

    return documents.withColumn(ids, encode(F.col(f"`{text}`")))


def decode_ids(documents: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids",
               decoded: str = "decoded") -> DataFrame:
    """Add the column ``decoded``, the bytes that the token ids in ``ids`` stand for.

    Null and empty arrays give no bytes; other columns are kept, one called
    ``decoded`` is replaced.  An id outside the vocabulary is an error.
    """
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token.hex()
    # One constant of the plan, of the vocabulary's size.
    pieces = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    joined = F.array_join(F.transform(F.col(f"`{ids}`"), lambda i: F.element_at(pieces, i + 1)), "")
    return documents.withColumn(decoded, F.unhex(F.coalesce(joined, F.lit(""))))


def vocabulary_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the 50k vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again: token counts, and digests of ids and decoded bytes.

    ``ids_sha256`` covers the decimal ids joined by one space.
    """
    ranks = vocabulary_ranks()
    documents = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    encoded = encode_texts(documents, ranks).select(
        "doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"))
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
