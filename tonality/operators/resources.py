"""Language resources: lexicon, boosters, negators, lemmas and stop words.

Resources are dictionaries of a language: their size doesn't grow with the posts.
They are read once and inlined into expressions as literal sets and maps.  That
keeps token lookups inside a narrow projection: no join, no shuffle, and the same
plan in batch and streaming.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tonality.sources import tables

@dataclass(frozen=True)
class Resources:
    """Sentiment lexicon and text-preparation word lists."""

    lexicon: dict[str, Decimal] = field(default_factory=dict)
    boosters: dict[str, Decimal] = field(default_factory=dict)
    negators: frozenset[str] = frozenset()
    lemmas: dict[str, str] = field(default_factory=dict)
    stop_words: frozenset[str] = frozenset()


def resources_from_frames(lexicon: DataFrame | None = None, boosters: DataFrame | None = None,
                          negators: DataFrame | None = None, lemmas: DataFrame | None = None,
                          stop_words: DataFrame | None = None) -> Resources:
    """Collect the given resource tables into :class:`Resources`."""
    def rows(table: DataFrame | None, *columns: str) -> list:
        return table.select(*columns).collect() if table is not None else []

    lex = {r["term"]: Decimal(r["valence"]) for r in rows(lexicon, "term", "valence")}
    boost = {r["term"]: Decimal(r["weight"]) for r in rows(boosters, "term", "weight")}
    neg = frozenset(r["term"] for r in rows(negators, "term"))
    lem = {r["form"]: r["lemma"] for r in rows(lemmas, "form", "lemma")}
    stop = frozenset(r["term"] for r in rows(stop_words, "term"))
    return Resources(lex, boost, neg, lem, stop)


def load_resources(spark: SparkSession, data_dir: str, scoring: bool = True,
                   preparation: bool = True) -> Resources:
    """Load the resource tables of a data folder.

    ``scoring`` loads lexicon, boosters and negators; ``preparation`` loads
    lemmas and stop words.
    """
    def read(name):
        return tables.read_table(spark, data_dir, name)

    return resources_from_frames(
        lexicon=read(tables.LEXICON) if scoring else None,
        boosters=read(tables.BOOSTERS) if scoring else None,
        negators=read(tables.NEGATORS) if scoring else None,
        lemmas=read(tables.LEMMAS) if preparation else None,
        stop_words=read(tables.STOP_WORDS) if preparation else None,
    )


def save_resources(spark: SparkSession, res: Resources, path: str) -> None:
    """Write the preparation resources beside a saved model (Parquet)."""
    spark.createDataFrame(sorted(res.lemmas.items()), "form string, lemma string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/lemmas")
    spark.createDataFrame([(t,) for t in sorted(res.stop_words)], "term string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{path}/stop_words")


def read_saved_resources(spark: SparkSession, path: str) -> Resources:
    """Read resources written by :func:`save_resources`."""
    return resources_from_frames(lemmas=spark.read.parquet(f"{path}/lemmas"),
                                 stop_words=spark.read.parquet(f"{path}/stop_words"))
