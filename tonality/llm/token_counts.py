"""Token counts under a unigram vocabulary.

A pre-token is cut into the pieces whose summed cost is least.  The best cost of a
prefix doesn't depend on what follows it, so the distinct pre-tokens are taken as
a trie: they are walked in sorted order with the scores of the current path, and
each shared prefix is scored once.  The number of pieces stored at the end of a
path is the pre-token's count; a text's count is the sum over its pre-tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.byte_bpe import SPLIT_PATTERN, compile_split_pattern, vocabulary_ranks
from tonality.llm.common import DOCUMENTS
from tonality.sources.tables import read_table

SLICE_ROWS = 1024
# Pre-tokens remembered in a task before its memory of them starts anew.
REMEMBERED_WORDS = 500_000


def unigram_costs(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Cost of each piece, -log of a probability that falls with its rank by Zipf's law.

    Single bytes are what is left when no longer piece fits; each costs as much
    as the rarest piece.
    """
    longer = sorted((rank, piece) for piece, rank in ranks.items() if len(piece) > 1)
    costs = {piece: math.log(place) for place, (_, piece) in enumerate(longer, 2)}
    last = math.log(len(longer) + 2)
    return costs | {bytes([b]): last for b in range(256)}


def count_pieces(words: Iterable[bytes], costs: dict[bytes, float]) -> Iterator[tuple[bytes, int]]:
    """(word, number of pieces) of each distinct word; of equally cheap cuts the one with fewer pieces."""
    longest = max(map(len, costs))
    path, scores = b"", [(0.0, 0)]
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix([path, word]))
        del scores[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            best = (math.inf, 0)
            for start in range(max(0, end - longest), end):
                cost = costs.get(word[start:end])
                if cost is not None:
                    before, pieces = scores[start]
                    best = min(best, (before + cost, pieces + 1))
            scores.append(best)
        path = word
        yield word, scores[-1][1]


def count_tokens(documents: DataFrame, costs: dict[bytes, float], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, n_tokens) of every row; null and empty texts have no token.

    Needs ``doc_id`` and ``text``; other columns are ignored and repeated rows stay
    repeated.  Every text can be counted, since each single byte is a piece.
    """
    shared = documents.sparkSession.sparkContext.broadcast(costs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, known = compile_split_pattern(pattern), {}
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                part = batch.iloc[start:start + SLICE_ROWS]
                texts = [pieces.findall(text) for text in part["text"]]
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                new = {word.encode() for words in texts for word in words if word not in known}
                known.update((word.decode(), n) for word, n in count_pieces(new, shared.value))
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "n_tokens": [sum(map(known.__getitem__, words)) for words in texts]})

    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(count, "doc_id bigint, n_tokens bigint"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return count_tokens(read_table(spark, data_dir, DOCUMENTS), unigram_costs(vocabulary_ranks()))
