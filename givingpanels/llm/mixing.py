"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is cut into blocks of equally many words, small enough that the smallest
source gets many. A source's number of blocks is its target over the words of a
block, rounded: Sainte-Lague's seats with that common divisor. Each output shard
has a quota of every source's blocks, equal to within one block; which shards get
the odd ones moves on from source to source. Each source's documents are put in a
seeded random order, and its quota is taken from the front; a source that must
give more than it has starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.llm.numbering import running_total
from givingpanels.llm.storage import stored, without

BLOCKS = 16_000  # at least, unless a block would be less than a word
BLOCKS_PER_SOURCE = 100  # at least: rounding moves no source by more than half a hundredth
ADDED = ("source_size", "target", "taken", "mix_shard")


def count_words(text: Column) -> Column:
    """Runs of anything but blanks; zero for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(_source, source_size) with ``target``: words that the mix should take from each source.

    Sources in order of code point, NULL last, weigh ``weights``, repeating.
    Together they get ``share`` of all words, but none gets over ``most`` times
    its size; what is over goes to the others by weight.
    """
    # One row per source passes through these windows.
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy("_source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = sizes.withColumn("_weight", weight).withColumn("_most", most * F.col("source_size"))
    table = table.withColumn("_total", share * F.sum("source_size").over(everything))
    # Sources reach their limit in order of limit / weight. With all earlier ones at their limit, the rest
    # would get _level words per unit of weight. The first source whose limit allows that fixes the level; later
    # rows only give lower ones.
    by_limit = everything.orderBy(F.col("_most") / F.col("_weight"), "_source")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_total") - F.coalesce(F.sum("_most").over(earlier), F.lit(0.0))
    level = left / F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("_level", level)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.col("_level"))
    table = table.withColumn("_level", F.max(fits).over(everything))
    return table.select("_source", "source_size", F.least("_most", F.coalesce(F.col("_level") * F.col("_weight"), "_most")).alias("target"))


def source_quotas(targets: DataFrame, blocks: int) -> DataFrame:
    """``targets`` with the words of a block, the words that a source gives, and the blocks of earlier sources."""
    # One row per source passes through these windows.
    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    words = F.greatest(F.lit(1.0), F.least(F.sum("target").over(everything) / blocks, smallest / BLOCKS_PER_SOURCE))
    table = targets.withColumn("_words", words).withColumn("_seats", F.round(F.col("target") / F.col("_words")).cast("long"))
    earlier = everything.orderBy("_source").rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("_quota", F.round(F.col("_seats") * F.col("_words")).cast("long")).withColumn(
        "_blocks_ahead", F.coalesce(F.sum("_seats").over(earlier), F.lit(0)))


def shard_of_block(block: Column, blocks: Column, shards: int, start: Column) -> Column:
    """The shard of a source's block: each shard has a run of blocks // shards of them, or one more."""
    return F.pmod(F.floor(block * shards / F.greatest(F.lit(1), blocks)) + start, F.lit(shards)).cast("int")


def mix_sources(docs: DataFrame, *, size: str = "size", source: str = "source", row_id: str = "doc_id",
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                blocks: int = BLOCKS, shards: int = 8, seed: int = 17) -> DataFrame:
    """``docs`` with source_size, target, taken and mix_shard.

    ``taken`` counts the words that the mix takes from a row, repeats included:
    at most ``most`` times (rounded up) its ``size``. Only the last document of
    a quota is taken in part. ``mix_shard`` is the output shard of the block in
    which the row begins, NULL if nothing of it is taken.

    NULL is a source of its own. Rows without words take nothing and change
    nothing. Rows with equal ``row_id`` keep one place in the seeded order, by
    size. Columns of ``docs`` with the names above are replaced.
    """
    docs = without(docs, *ADDED)
    own = F.concat(F.when(F.col(source).isNull(), "1").otherwise("0"), F.coalesce(F.col(source), F.lit("")))
    rows = docs.withColumn("_source", own)
    targets = source_targets(rows.groupBy("_source").agg(F.sum(size).alias("source_size")), weights, share, most)
    quotas = stored(source_quotas(targets, blocks), "quotas")
    placed = running_total(rows, ["_source"], F.xxhash64(F.lit(seed), F.col(row_id), F.col(size)), F.col(size), "_from")
    joined = placed.join(quotas, "_source")
    laps = range(int(-(-most // 1)))
    taken = sum((F.greatest(F.lit(0), F.least(F.col(size), F.coalesce("_quota", F.lit(0)) - F.col("_from") - lap * F.col("source_size")))
                 for lap in laps), F.lit(0))
    # Words taken from the rows before: a row's repeats go where its first words go.
    before = sum((F.least("_from", F.greatest(F.lit(0), F.coalesce("_quota", F.lit(0)) - lap * F.col("source_size"))) for lap in laps), F.lit(0))
    block = F.least(F.floor(before / F.col("_words")), F.col("_seats") - 1)
    return joined.withColumn("taken", taken.cast("long")).withColumn(
        "mix_shard", F.when(F.col("taken") > 0, shard_of_block(block, F.col("_seats"), shards, F.col("_blocks_ahead")))).select(
        *[F.col(f"`{c}`") for c in docs.columns], *ADDED)
