"""Mixing sources to target weights by temperature, within a token budget."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.sources.tables import store

#: Bisection steps that one pass over the source totals answers (all 2**6 - 1 midpoints at once).
STEPS_PER_PASS = 6
PASSES = 4


def text_tokens(text: Column) -> Column:
    """Tokens of a text, estimated as one per four bytes, at least one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("long")


def mixture_exponent(
    totals: DataFrame, budget_share: float | None, max_repeats: float | None = None, target_entropy: float | None = None
) -> float:
    """The exponent a in [0, 1] for which weights proportional to share**a meet the target.

    ``totals`` has one row per source with its ``share`` of all tokens. With
    ``target_entropy`` (nats) the mixture's entropy is brought to that value; with
    ``max_repeats`` the flattest mixture is taken that reads no source more often than
    that for a budget of ``budget_share`` times all tokens, or with None for the budget
    that reads the largest source once. Both grow or fall steadily with a, so bisection
    finds it; where the target is out of reach, the nearer end of the range is returned.
    """
    if (max_repeats is None) == (target_entropy is None):
        raise ValueError("name either max_repeats or target_entropy")
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        n = 1 << STEPS_PER_PASS
        points = [low + (high - low) * i / n for i in range(n + 1)]
        sums = totals.agg(
            F.min("share"), F.max("share"), *[f for a in points for f in (F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share")))]
        ).first()
        if sums[0] is None:
            return 1.0

        def too_flat(i: int) -> bool:
            a, z, zl = points[i], sums[2 + 2 * i], sums[3 + 2 * i]
            if target_entropy is not None:
                return math.log(z) - a * zl / z > target_entropy
            budget = z * sums[1] ** (1 - a) if budget_share is None else budget_share
            return budget * sums[0] ** (a - 1) / z > max_repeats

        if not too_flat(0):
            return low
        left, right = 0, n
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if too_flat(middle) else (left, middle)
        low, high = points[left], points[right]
    return high


def _order(seed: int) -> Column:
    """Where a document stands in the permutation of its source in one epoch: uniform over all longs."""
    return F.xxhash64(F.lit(seed), "_epoch", "doc_id")


def _block(order: Column, blocks: Column) -> Column:
    """The block, numbered from 0, of a permutation of ``blocks`` equal ranges."""
    return F.floor((order.cast("double") / 2.0**64 + 0.5) * blocks).cast("long")


def mix_sources(
    docs: DataFrame,
    budget_share: float | None = 1.0,
    max_repeats: float | None = 4.0,
    target_entropy: float | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 42,
) -> DataFrame:
    """Repeat and thin out the documents of each source until the sources have their target weights.

    A source with share p of the tokens gets a weight proportional to p**a (see
    ``mixture_exponent``) of a budget of ``budget_share`` times all tokens. With None
    the budget is such that the largest source is read exactly once and smaller ones at
    least once, so that every document is in the result. A source's
    documents are read in epochs, each a permutation of its own in blocks of about
    ``block_tokens``; the last epoch stops where the source's budget is used up. The
    document that would exceed the budget is passed over, and so are later ones of its
    block that are longer than what is left. A source whose budget is too small for its
    documents still has one reading, so no source disappears.

    Returns the columns of ``docs`` (doc_id, text and source are needed), one row per
    scheduled reading, with ``mix_epoch`` (from 0), ``mix_block`` and ``mix_order``;
    reading by epoch, block and order gives the permutation, and existing columns of
    these names are replaced. A null source is a source of its own and a null text has
    one token. Rows equal in doc_id, source and length share their place and are taken together.
    """
    tokens = text_tokens(F.col("text"))
    sizes = docs.select("doc_id", "source", tokens.alias("tokens"))
    totals = store(sizes.groupBy("source").agg(F.sum("tokens").alias("total")), "source_totals")
    all_tokens = totals.agg(F.sum("total")).first()[0] or 0
    totals = totals.withColumn("share", F.col("total") / F.lit(max(all_tokens, 1)))
    a = mixture_exponent(totals, budget_share, max_repeats, target_entropy)
    norm, largest = totals.agg(F.sum(F.pow("share", F.lit(a))), F.max("share")).first()
    norm, largest = norm or 1.0, largest or 1.0
    if budget_share is None:
        budget_share = norm * largest ** (1 - a)

    repeats = F.lit(budget_share) * F.pow("share", F.lit(a)) / F.lit(norm) / F.col("share")
    # a repeat within a millionth of a whole number is that number, but never none
    whole = F.round(repeats)
    repeats = F.when((whole > 0) & (F.abs(repeats - whole) < 1e-6), whole).otherwise(repeats)
    plan = totals.select(
        F.col("source").alias("_source"),
        F.floor(repeats).cast("int").alias("_epoch"),
        ((repeats - F.floor(repeats)) * F.col("total")).alias("rest"),
        F.ceil(F.col("total") / block_tokens).alias("blocks"),
    )

    # the last epoch of a source ends in one of its blocks: find it by the blocks' sums, then the place within it
    same = F.col("source").eqNullSafe(F.col("_source"))
    placed = (
        sizes.join(plan, same)
        .filter("rest > 0")
        .select("_source", "rest", "tokens", _order(seed).alias("place"), _block(_order(seed), F.col("blocks")).alias("block"))
    )
    by_block = Window.partitionBy("_source").orderBy("block")
    sums = placed.groupBy("_source", "rest", "block").agg(F.sum("tokens").alias("in_block"))
    last = (
        sums.withColumn("before", F.sum("in_block").over(by_block) - F.col("in_block"))
        .filter("before < rest and before + in_block >= rest")
        .select(F.col("_source").alias("s"), F.col("block").alias("b"), "before")
    )
    whole_block = Window.partitionBy("_source", "block")
    within = whole_block.orderBy("place")
    fits = F.col("used") <= F.col("rest")
    filler = ~fits & (F.col("tokens") <= F.col("left"))
    ends = (
        placed.join(last, F.col("_source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .withColumn("used", F.col("before") + F.sum("tokens").over(within))
        .withColumn("left", F.col("rest") - F.coalesce(F.max(F.when(fits, F.col("used"))).over(whole_block), F.col("before")))
        .withColumn("filled", F.sum(F.when(filler, F.col("tokens"))).over(within))
        .groupBy(F.col("_source").alias("s"), "b", "before", "left")
        .agg(
            F.max(F.when(fits, F.col("place"))).alias("last_place"),
            F.max(F.when(filler & (F.col("filled") <= F.col("left")), F.col("place"))).alias("fill_place"),
            F.min("place").alias("first_place"),
        )
    )
    nothing_fits = (F.col("_epoch") == 0) & (F.col("before") == 0) & F.col("fill_place").isNull()
    plan = store(
        plan.join(ends, F.col("_source").eqNullSafe(F.col("s")), "left").select(
            "_source",
            F.col("_epoch").alias("_last_epoch"),
            F.col("blocks").alias("_blocks"),
            F.col("b").alias("_end_block"),
            F.coalesce("last_place", F.when(nothing_fits, F.col("first_place"))).alias("_end_place"),
            F.col("fill_place").alias("_fill_place"),
            F.col("left").alias("_left"),
        ),
        "mixing_plan",
    )

    kept = [c for c in docs.columns if c not in ("mix_epoch", "mix_block", "mix_order")]
    readings = (
        docs.select(*kept)
        .join(plan, same)
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_last_epoch"))))
        .withColumn("mix_order", _order(seed))
        .withColumn("mix_block", _block(F.col("mix_order"), F.col("_blocks")))
    )
    within_rest = (
        (F.col("mix_block") < F.col("_end_block"))
        | (F.col("mix_order") <= F.col("_end_place"))
        | ((F.col("mix_order") <= F.col("_fill_place")) & (tokens <= F.col("_left")))
    )
    chosen = readings.filter((F.col("_epoch") < F.col("_last_epoch")) | F.coalesce(within_rest, F.lit(False)))
    return chosen.select(*kept, F.col("_epoch").alias("mix_epoch"), "mix_block", "mix_order")
