"""Language identification by prediction by partial matching (PPM).

For every language, a tree of byte contexts up to :data:`ORDER` bytes long holds
how often each byte followed each context.  The code length of a byte is

* ``-log2(count / (total + kinds))`` where the longest context seen in training
  has met the byte; ``total`` is the context's count and ``kinds`` the number of
  different bytes that followed it;
* otherwise the escape, ``-log2(kinds / (total + kinds))``, plus the byte's code
  length in the context one byte shorter; an unseen context costs nothing;
* 8 bits below the empty context.

The statistics are frozen after training, so a text's code length is a sum of
table entries, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.llm.common import DOCUMENTS
from tonality.sources.tables import read_table

ORDER = 3
UNKNOWN = "und"
# Documents that each language is learned from, about; more are left unused.
TRAINING_DOCUMENTS = 400
# A third of the byte-by-byte evidence is taken as independent when code
# lengths are turned into a probability, since neighbouring bytes overlap.
EVIDENCE = 1 / 3


@dataclass
class ContextTrees:
    """Frozen code lengths of all languages.

    For each order n, ``keys[n]`` lists the byte strings of n + 1 bytes seen in
    any language (as integers, sorted) and ``bits[n]`` has their code length for
    each language.  ``contexts[n]`` and ``escapes[n]`` hold the same for the cost
    of leaving a context of n bytes.
    """

    languages: list[str]
    keys: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, strings: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last byte of each string after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(strings), len(self.languages)), 8.0, dtype=np.float32)
        row, seen = _find(self.keys[order], strings)
        out = self.bits[order][row]
        if not seen.all():
            missed = strings[~seen]
            at, known = _find(self.contexts[order], missed >> 8)
            escape = np.where(known[:, None], self.escapes[order][at], 0)
            out[~seen] = escape + self.code_lengths(missed & ((1 << (8 * order)) - 1), order - 1)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def byte_strings(text: bytes, length: int = ORDER + 1) -> np.ndarray:
    """Every run of ``length`` bytes as an integer; the text is led by line ends."""
    data = np.frombuffer(b"\n" * (length - 1) + text, dtype=np.uint8).astype(np.int64)
    strings = np.zeros(len(text), dtype=np.int64)
    for i in range(length):
        strings = (strings << 8) | data[i:i + len(text)]
    return strings


def grow_trees(counts: pd.DataFrame) -> ContextTrees:
    """Context trees from the columns lang, string (ORDER + 1 bytes as an integer) and n."""
    languages = sorted(counts["lang"].unique())
    trees = ContextTrees(languages, [], [], [], [])
    column = counts["lang"].map({lang: j for j, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    strings, n = counts["string"].to_numpy(), counts["n"].to_numpy(dtype=np.float64)
    for order in range(ORDER + 1):
        keys, row = np.unique(strings & ((1 << (8 * (order + 1))) - 1), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        np.add.at(seen, (row, column), n)
        contexts, parent = np.unique(keys >> 8, return_inverse=True)
        total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
        np.add.at(total, parent, seen)
        np.add.at(kinds, parent, seen > 0)
        known = total > 0
        escapes = np.where(known, np.log2(np.where(known, (total + kinds) / np.maximum(kinds, 1), 1)), 0)
        shorter = trees.code_lengths(keys & ((1 << (8 * order)) - 1), order - 1)
        direct = np.log2(np.maximum((total + kinds)[parent], 1) / np.maximum(seen, 1))
        trees.keys.append(keys)
        trees.bits.append(np.where(seen > 0, direct, escapes[parent] + shorter).astype(np.float32))
        trees.contexts.append(contexts)
        trees.escapes.append(escapes.astype(np.float32))
    return trees


def learn_languages(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Grow trees from ``text`` and ``lang`` of about ``training_documents`` rows of each language.

    Rows are drawn by a hash of the text, so the sample does not depend on
    partitioning; a language with fewer rows is used in full.  Rows with a null
    language or text are left out; without any other row no language is learned,
    and every text is then ``und``.  What reaches the driver is one count for
    each language and string of four bytes in that sample.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return grow_trees(pd.DataFrame({"lang": [], "string": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)}))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, training_documents / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(draw < F.element_at(share, F.col("lang"))).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                strings, n = np.unique(byte_strings(text.lower().encode()), return_counts=True)
                yield pd.DataFrame({"lang": lang, "string": strings, "n": n})

    counts = (sample.mapInPandas(count, "lang string, string bigint, n bigint")
              .groupBy("lang", "string").agg(F.sum("n").alias("n")).toPandas())
    return grow_trees(counts.sort_values(["lang", "string"]))


def identify_languages(documents: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the probability given to that language).

    Whole texts are scored, in lower case.  A null text, or one without a
    letter, is ``und`` with score 0.  Ties go to the first language by name.
    Other columns are kept; columns called lang_pred or score are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = FastTrees(shared.value)
        for batch in batches:
            yield pd.DataFrame([model.identify(value) for value in batch], columns=["lang_pred", "score"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double")
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    scored = documents.select(*kept, predicted(F.col(text)).alias("_identified"))
    return scored.select(*kept, "_identified.lang_pred", "_identified.score")


class FastTrees:
    """Context trees with direct tables, for scoring long runs of text in one task."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        # Contexts of ORDER bytes are numbered; a number and the next byte give
        # the row of code lengths.  Number 0 and row 0 stand for what is unseen.
        contexts, strings = trees.contexts[ORDER], trees.keys[ORDER]
        self.numbers = np.zeros(1 << (8 * ORDER), dtype=np.int32)
        self.numbers[contexts] = np.arange(1, len(contexts) + 1)
        self.rows = np.zeros((len(contexts) + 1) * 256, dtype=np.int32)
        self.rows[self.numbers[strings >> 8].astype(np.int64) * 256 + (strings & 255)] = np.arange(1, len(strings) + 1)
        self.bits = np.vstack([np.zeros(len(trees.languages), dtype=np.float32), trees.bits[ORDER]])

    def total_bits(self, text: str) -> np.ndarray:
        """Code length of the whole text for each language."""
        strings = byte_strings(text.lower().encode())
        total = np.zeros(len(self.trees.languages))
        for start in range(0, len(strings), 1 << 16):
            part = strings[start:start + (1 << 16)]
            rows = self.rows[self.numbers[part >> 8].astype(np.int64) * 256 + (part & 255)]
            total += np.bincount(rows, minlength=1) @ self.bits[:rows.max() + 1] if len(rows) > len(self.bits) \
                else self.bits[rows].sum(axis=0, dtype=np.float64)
            unseen = part[rows == 0]
            if len(unseen):
                total += self.trees.code_lengths(unseen).sum(axis=0, dtype=np.float64)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.trees.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.total_bits(text)
        best = int(bits.argmin())
        return self.trees.languages[best], float(1 / np.exp2((bits[best] - bits) * EVIDENCE).sum())


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    trees = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents.select("doc_id", "text"), trees).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
