"""SimHash near-duplicates: fingerprints, links within a few bits, and their groups.

A fingerprint is embedded as the bit counts of its sixteen 4-bit segments. The
Manhattan distance of two such vectors never exceeds the bit distance of the
fingerprints, so a grid over the vectors finds every possible partner; what
shares a cell is then verified bit by bit. Both steps cost a fixed number of
rows per distinct fingerprint, however many near copies a group has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.components import component_of
from givingpanels.llm.storage import stored, without
from givingpanels.llm.text_arrays import chunks, sum_by_text

SHINGLE_WORDS = 3
SEED = 42
BITS = 64


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words of a text (of the whole text if it has fewer, but any)."""
    words = text.lower().split()
    if not words:
        return []
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return [digest(b" ".join(words), SEED)]
    runs = zip(*[words[i:] for i in range(size)])
    return [digest(run, SEED) for run in map(b" ".join, runs)]


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint`` (long) in place of the text.

    A bit is set if it is set in over half of the shingle hashes. NULL and
    blank texts have fingerprint zero.
    """
    docs = without(docs, "fingerprint")
    kept = [c for c in docs.columns if c != text]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in chunks(b, text)):
            each = [_shingle_hashes(x or b"", shingle_words) for x in batch.column(text).cast(pa.binary()).to_pylist()]
            first = np.concatenate(([0], np.cumsum([len(x) for x in each])))
            hashes = np.fromiter((h for x in each for h in x), np.uint64, first[-1])
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            counts = sum_by_text(bits.astype(np.int32), first)
            packed = np.packbits(2 * counts > np.diff(first)[:, None], axis=1, bitorder="little")
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(packed.copy().view(np.int64).ravel())],
                names=[*kept, "fingerprint"])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("fingerprint")).schema
    return docs.mapInArrow(scan, schema)


def segment_counts(fingerprint: Column) -> Column:
    """Bits set in each of the sixteen 4-bit segments, packed again into 4 bits each."""
    ones = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(fingerprint, b).bitwiseAND(ones) for b in range(1, 4)), fingerprint.bitwiseAND(ones))


def _within_one_bit(fingerprint: Column) -> Column:
    """The fingerprint and the 64 that differ from it in one bit."""
    masks = F.array(F.lit(0), *[F.lit((1 << b) - (1 << BITS if b == BITS - 1 else 0)) for b in range(BITS)])
    return F.transform(masks, lambda m: fingerprint.bitwiseXOR(m))


def _cells(fingerprint: Column) -> Column:
    """Grid cells within Manhattan distance one of the fingerprint's bit counts."""
    counts = segment_counts(fingerprint)
    around = []
    for s in range(16):
        step = F.lit(1 << 4 * s)
        here = F.shiftrightunsigned(counts, 4 * s).bitwiseAND(F.lit(7))
        around += [F.when(here < 4, counts + step), F.when(here > 0, counts - step)]
    return F.filter(F.array(counts, *around), lambda c: c.isNotNull())


def near_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most two bits apart, directly or in steps.

    ``distinct`` has one row per fingerprint. Two fingerprints within two bits
    share a grid cell (their vectors lie within distance two, so a cell lies
    within one of both), and in it a value within one bit of both. Everything
    that shares such a value links to its smallest fingerprint.
    """
    placed = distinct.select("fingerprint", F.explode(_cells(F.col("fingerprint"))).alias("cell"))
    shared = placed.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high")).where("low < high")
    possible = placed.join(shared.select("cell"), "cell", "left_semi")
    between = possible.select(
        "fingerprint", F.explode(F.filter(_within_one_bit(F.col("fingerprint")), lambda m: segment_counts(m) == F.col("cell"))).alias("middle"))
    # At most 65 distinct fingerprints lie within one bit of a value.
    met = between.groupBy("middle").agg(F.array_sort(F.collect_set("fingerprint")).alias("near")).where(F.size("near") > 1)
    links = met.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, BITS + 1)).alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).distinct()


def near_groups(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: its columns less the text, ``fingerprint``, ``group_fingerprint`` and ``component_id``.

    Texts whose fingerprints differ in at most two bits are linked; a group is
    everything reachable. group_fingerprint is the group's smallest fingerprint
    and component_id its smallest ``row_id`` (NULL if the group has none). Rows without words share fingerprint zero and
    are linked like any others. Repeated rows stay, in the same group.
    """
    rows = stored(fingerprints(without(docs, "component_id", "group_fingerprint"), text, shingle_words), "fingerprints")
    smallest = rows.groupBy("fingerprint").agg(F.min(row_id).alias("_low"))
    smallest = stored(smallest, "distinct-fingerprints")
    grouped = smallest.join(component_of(near_links(smallest)).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.withColumn("group_fingerprint", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("group_fingerprint").agg(F.min("_low").alias("component_id"))
    return rows.join(grouped.join(lowest, "group_fingerprint").select("fingerprint", "group_fingerprint", "component_id"), "fingerprint").select(
        *[F.col(f"`{c}`") for c in rows.columns], "group_fingerprint", "component_id")


def hex_fingerprint(fingerprint: str = "fingerprint") -> Column:
    """Sixteen lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
