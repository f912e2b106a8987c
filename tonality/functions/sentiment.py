"""Lexicon-and-rule sentiment score.

The score is computed on cleaned text with stop words still in, so letter case
and punctuation play no part.  Rules, for each token found in the lexicon with
valence ``v``:

1. each booster 1, 2 or 3 tokens earlier adds ``sign(v) * w * (1, 0.95, 0.9)``
   where ``w`` is the booster's weight (negative for dampeners);
2. the result is multiplied by -0.74 once per negator among the three
   preceding tokens;
3. if the text contains ``but``, contributions before the first ``but`` are
   halved and those after it multiplied by 1.5.

With ``s`` the sum of contributions, ``score = round(s / sqrt(s^2 + 15), 4)``.
No lexicon hit, null or empty text all give 0.0.

Design: scoring is three narrow projections over the token array, with no
explode, join or regrouping, so it costs the same in batch and streaming and
never shuffles.  Lexicon lookups happen once per token (stage 1); the rule
arithmetic (stage 2) works in exact integer fixed point: valences in 1e-2,
booster weights in 1e-3, decay in 1e-2, negation powers in 1e-6 and contrast
factors in 1e-1, so each contribution is an exact integer in units of 1e-12
and the per-post sum (stage 3) is an exact DECIMAL independent of order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.functions import text
from tonality.operators.resources import Resources

# Rule constants of the scoring method, as stated in the module docstring.
BOOSTER_DECAY = (Decimal("1"), Decimal("0.95"), Decimal("0.9"))  # distance 1, 2, 3
NEGATION_FACTOR = Decimal("-0.74")
BEFORE_BUT_FACTOR = Decimal("0.5")
AFTER_BUT_FACTOR = Decimal("1.5")
NORMALISATION_ALPHA = 15
CONTRAST_WORD = "but"
NEGATIVE_THRESHOLD = -0.5
POSITIVE_THRESHOLD = 0.5
CATEGORIES = ("Negative", "Neutral", "Positive")

# Fixed-point scales (see module docstring).
_VALENCE_SCALE = 100
_WEIGHT_SCALE = 1000
_DECAY_SCALE = 100
_NEGATION_SCALE = 10 ** 6
_CONTRAST_SCALE = 10
_SUM_SCALE = Decimal(10) ** 12


def _scaled(values: dict[str, Decimal], scale: int) -> dict[str, int]:
    scaled = {word: value * scale for word, value in values.items()}
    for word, value in scaled.items():
        if value != value.to_integral_value():
            raise ValueError(f"resource value {values[word]} for {word!r} has more decimals than supported")
    return {word: int(value) for word, value in scaled.items()}


def _negation_powers() -> list[int]:
    return [int(NEGATION_FACTOR ** k * _NEGATION_SCALE) for k in range(4)]


def add_score(df: DataFrame, tokens: str, res: Resources, out: str = "score") -> DataFrame:
    """Add column ``out``: the sentiment score (double, 4 places) of ``tokens``.

    ``tokens`` names an ``array<string>`` column of cleaned tokens (stop words
    kept).  Temporary columns are dropped again.
    """
    if not res.lexicon:
        return df.withColumn(out, F.lit(0.0))
    valence = text.literal_lookup(_scaled(res.lexicon, _VALENCE_SCALE), "int")
    boost_of = text.literal_lookup(_scaled(res.boosters, _WEIGHT_SCALE), "int")
    negators = sorted(res.negators)

    def annotate(t: Column) -> Column:
        negator = F.coalesce(t.isin(negators), F.lit(False)) if negators else F.lit(False)
        return F.struct(F.coalesce(valence(t), F.lit(0)).alias("v"),
                        F.coalesce(boost_of(t), F.lit(0)).alias("w"), negator.cast("int").alias("n"))

    staged = (df
              .withColumn("_ann", F.transform(F.col(tokens), annotate))
              .withColumn("_but", F.array_position(F.col(tokens), CONTRAST_WORD)))

    ann = F.col("_ann")
    but = F.col("_but")
    decay = [int(d * _DECAY_SCALE) for d in BOOSTER_DECAY]
    powers = F.array(*[F.lit(p).cast("long") for p in _negation_powers()])

    def contribution(a: Column, i: Column) -> Column:
        sign = F.when(a["v"] > 0, F.lit(1)).otherwise(F.lit(-1))
        boost = (F.coalesce(F.get(ann, i - 1)["w"], F.lit(0)) * decay[0]
                 + F.coalesce(F.get(ann, i - 2)["w"], F.lit(0)) * decay[1]
                 + F.coalesce(F.get(ann, i - 3)["w"], F.lit(0)) * decay[2])
        boosted = (a["v"].cast("long") * (_WEIGHT_SCALE * _DECAY_SCALE // _VALENCE_SCALE)
                   + sign * boost)
        negations = (F.coalesce(F.get(ann, i - 1)["n"], F.lit(0))
                     + F.coalesce(F.get(ann, i - 2)["n"], F.lit(0))
                     + F.coalesce(F.get(ann, i - 3)["n"], F.lit(0)))
        contrast = (F.when(but == 0, F.lit(10))
                    .when(i + 1 < but, F.lit(int(BEFORE_BUT_FACTOR * _CONTRAST_SCALE)))
                    .when(i + 1 > but, F.lit(int(AFTER_BUT_FACTOR * _CONTRAST_SCALE)))
                    .otherwise(F.lit(10)))
        value = boosted * F.element_at(powers, negations + 1) * contrast
        return F.when(a["v"] == 0, F.lit(0).cast("long")).otherwise(value)

    staged = staged.withColumn("_contrib", F.transform(ann, contribution))
    total = F.aggregate(F.col("_contrib"), F.lit(Decimal(0)).cast("decimal(38,0)"),
                        lambda acc, x: (acc + x).cast("decimal(38,0)"))
    staged = staged.withColumn("_sum", total)
    s = F.col("_sum").cast("double") / float(_SUM_SCALE)
    return (staged
            .withColumn(out, F.round(s / F.sqrt(s * s + F.lit(float(NORMALISATION_ALPHA))), 4))
            .drop("_ann", "_but", "_contrib", "_sum"))


def add_text_score(df: DataFrame, raw_text: str, res: Resources, out: str = "score") -> DataFrame:
    """Score raw post text: clean it, split at spaces (stop words kept), score."""
    with_tokens = df.withColumn("_score_tokens", text.tokenize(text.clean_text(raw_text)))
    return add_score(with_tokens, "_score_tokens", res, out).drop("_score_tokens")


def categorize(score: Column | str, lo: float = NEGATIVE_THRESHOLD,
               hi: float = POSITIVE_THRESHOLD) -> Column:
    """``<= lo`` Negative, ``>= hi`` Positive, otherwise Neutral; null stays null."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= lo, F.lit("Negative"))
            .when(s >= hi, F.lit("Positive"))
            .otherwise(F.lit("Neutral")))
