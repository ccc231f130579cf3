"""Seller SKU normalization as Column expressions.

Sellers decorate catalog SKUs with dotted prefixes ('X.', 'FBA.') and
hyphen suffixes ('-FBA', '-NEW'). One strip step removes one layer; the
step is repeated until the value no longer changes. Each changing step
removes at least one '.' or '-', so the number of separators plus one
bounds the iterations and the fixed point is reached inside one
``aggregate`` over that many slots, all in generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.config import PROTECTED_SKU_ENDINGS


def _step_applies(s: Column) -> Column:
    protected = F.right(s, F.lit(3)).isin(*PROTECTED_SKU_ENDINGS)
    return s.contains(".") | (s.contains("-") & ~protected)


def _cut_before_last_hyphen(piece: Column) -> Column:
    return F.regexp_extract(piece, r"^([\s\S]*)-", 1)


def strip_step(s: Column) -> Column:
    """One strip step.

    Applies when s contains '.', or contains '-' and does not end in a
    protected variant suffix. Then s is split at '.' (empty pieces ignored);
    the first piece holding a '-' is cut before its last '-', otherwise the
    last piece is taken. With no piece left, s stays.
    """
    pieces = F.filter(F.split(s, r"\.", -1), lambda p: p != "")
    hyphenated = F.filter(pieces, lambda p: p.contains("-"))
    stripped = (F.when(F.size(pieces) == 0, s)
                .when(F.size(hyphenated) > 0,
                      _cut_before_last_hyphen(F.element_at(hyphenated, 1)))
                .otherwise(F.element_at(pieces, -1)))
    return F.when(_step_applies(s), stripped).otherwise(s)


def strip_sku_affixes(s: Column) -> Column:
    """Struct(stripped, steps): the fixed point of strip_step and the number
    of steps that changed the value. Null stays null."""
    separators = F.length(s) - F.length(F.regexp_replace(s, r"[.\-]", ""))
    start = F.struct(s.alias("stripped"), F.lit(0).cast("long").alias("steps"))

    def advance(acc: Column, _slot: Column) -> Column:
        current = acc["stripped"]
        nxt = strip_step(current)
        changed = nxt != current
        return F.struct(
            nxt.alias("stripped"),
            (acc["steps"] + F.when(changed, 1).otherwise(0)).alias("steps"))

    result = F.aggregate(F.sequence(F.lit(0), separators), start, advance)
    return F.when(s.isNotNull(), result)
