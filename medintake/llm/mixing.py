"""Mixing sources to target weights along a curriculum.

Each source gets a share of the training words in proportion to its weight,
but no more than a number of passes over its own text.  Its weight drifts
linearly during training: the rate at which its words are asked for at time
``t`` (0 to 1) is ``target * (1 + drift * (2 * t - 1))``, which adds up to
``target``.  A document stands in its source's word sequence at a place given
by a hash of its id; each further pass repeats the sequence.  The times at
which the source's demand reaches this place, one in each pass, are the
document's positions, found by inverting the sum of the rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medintake.sources.tables import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
PASSES = 2

#: Change of the weights over the run, source by source: early, late and even.
DRIFTS = (-0.5, 0.5, 0.0)

#: Parts into which the word sequence of each source is cut for running sums.
SLICES = 4096


def n_words(text: Column) -> Column:
    """Number of words between white space; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    passes: float = PASSES,
    drifts: Sequence[float] = DRIFTS,
) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, drift``.

    ``sizes`` has one row for each source.  Sources in the order of their code
    points, null last, take the weights in turn.  A source asks for
    ``min(passes * size, level * weight)``; the level at which all targets add
    up to ``share`` of all words follows from running sums over the sources
    ordered by the level at which each is used up.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(order) - 1
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), turn % len(values))
    rows = sizes.select("source", "source_size", pick(weights).alias("weight"), pick(drifts).alias("drift"))
    by_level = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    used_up = F.coalesce(
        F.sum(passes * F.col("source_size")).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    open_weight = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("level", (share * F.sum("source_size").over(everything) - used_up) / open_weight)
    # Sources up to the first one with room left are used up; that one's level holds for the rest.
    has_room = F.col("level") * F.col("weight") <= passes * F.col("source_size")
    level = F.min(F.when(has_room, F.struct(F.col("source_size") / F.col("weight"), "level"))).over(everything)
    target = F.least(passes * F.col("source_size"), F.coalesce(level["level"], F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "source_size", target.cast("double").alias("target"), "drift")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """Every row of ``docs (doc_id, text, source, ...)`` with what the mix takes of it.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words the mix takes, repeated passes counted), ``positions`` (0
    to 1, one for each pass that takes of it) and ``position`` (the first of
    them, null if nothing is taken).  Columns of ``docs`` under these names are
    replaced.  A document at the end of the last pass is taken in part, so each
    source gives its target to the word.  Texts without words count 0 and take
    no part.  Rows that repeat id and text follow each other.
    """
    settings = {"passes": PASSES, **settings}
    added = {"size", "source_size", "target", "taken", "positions", "position"}
    rest = [c for c in docs.columns if c.lower() not in added]
    place = F.xxhash64("doc_id")
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # a key that is never null
    rows = docs.select(
        *rest,
        named.alias("_source"),
        n_words(F.col("text")).alias("size"),
        place.alias("_place"),
        F.pmod(F.shiftright(place, 20), F.lit(SLICES)).alias("_slice"),
    )
    slices = materialize(rows.groupBy("source", "_source", "_slice").agg(F.sum("size").alias("words")), "mix-slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    before = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("_source", "_slice", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("_start"))
    targets = source_targets(sizes, **settings).withColumn("_source", named).drop("source")
    starts = starts.join(targets, "_source")
    within = (
        Window.partitionBy("_source", "_slice")
        .orderBy("_place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(starts, ["_source", "_slice"])
    begin = F.col("_start") + F.col("_inside")
    demand = F.floor("target")
    slow = 1 - F.col("drift")
    taken, times = [], []
    for k in range(int(-(-settings["passes"] // 1))):
        reached = k * F.col("source_size") + begin
        taken.append(F.greatest(F.lit(0), F.least(F.col("size"), demand - reached)))
        # Demand up to t is target * ((1 - drift) * t + drift * t**2).
        share = F.least(reached / F.col("target"), F.lit(1.0))
        time = 2 * share / (slow + F.sqrt(slow * slow + 4 * F.col("drift") * share))
        times.append(F.when(taken[-1] > 0, time))
    rows = rows.withColumn("taken", sum(taken).cast("long")).withColumn("positions", F.array_compact(F.array(*times)))
    return rows.select(
        *rest, "size", "source_size", "target", "taken", "positions", F.get("positions", F.lit(0)).alias("position")
    )


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, once for each pass, ordered by training position.

    Adds ``position``, by which later steps can restore the order; a column of
    ``docs`` under this name is replaced.  The text that ends the last pass of
    its source stays whole.  Documents without words, which no share can
    count, stay once, at the end and without a position.
    """
    own = [c for c in docs.columns if c.lower() != "position"]
    rows = mix(docs.select(F.struct(*own).alias("_row"), "doc_id", "text", "source"), **settings)
    return (
        rows.filter((F.col("taken") > 0) | (F.col("size") == 0))
        .select("_row", "doc_id", F.explode_outer("positions").alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
        .select("_row.*", "position")
    )
