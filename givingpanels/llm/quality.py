"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each byte of a text from the three before it. Counts live in
tables keyed by n-gram. Each block of documents asks for its distinct n-grams,
which are joined with the counts; the answers go back to the block, where they
are summed per document. A document is accepted if its perplexity does not
exceed a quantile of trusted text in its language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.blocks import in_blocks
from givingpanels.llm.storage import stored, without
from givingpanels.llm.text_arrays import chunks, sum_by_text, text_bytes

ORDER = 4
QUANTILE = 0.95
TOLERANCE = 1.1
# Perplexity of a short text says little: each counts as having so many more bytes of average text.
AVERAGE_BYTES = 100


def byte_grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, itself and the three before it as one number; zeros stand before a text's first byte."""
    codes = data.astype(np.uint32)
    for k in range(1, ORDER):
        codes[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k)
    for j in range(ORDER - 1):
        early = offsets[:-1] + j
        codes[early[early < offsets[1:]]] &= np.uint32((1 << 8 * (j + 1)) - 1)
    return codes


class GramIndex:
    """Places of distinct n-grams: a table over contexts, then one over the byte after."""

    def __init__(self, contexts: np.ndarray) -> None:
        self.place = np.zeros(1 << 24, np.int32)
        self.place[contexts] = np.arange(len(contexts))
        self.size = 256 * len(contexts)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        return self.place[codes >> np.uint32(8)].astype(np.int64) * 256 + (codes & np.uint32(255))


def distinct_grams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams and how often each occurs."""
    seen = np.zeros(1 << 24, bool)
    seen[codes >> np.uint32(8)] = True
    contexts = np.flatnonzero(seen)
    index = GramIndex(contexts)
    counts = np.bincount(index(codes), minlength=index.size)
    used = np.flatnonzero(counts)
    return contexts[used >> 8] << 8 | used & 255, counts[used]


def count_grams(docs: DataFrame, text: str) -> DataFrame:
    """(_block, gram, n): distinct n-grams of each block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        for batch in (part for b in batches for part in chunks(b, text)):
            blocks = batch.column("_block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = batch.filter(pa.array(blocks == block)) if (blocks != block).any() else batch
                found[block].append(distinct_grams(byte_grams(*text_bytes(own.column(text)))))
        for block, parts in found.items():
            grams, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
            n = np.bincount(where, np.concatenate([c for _, c in parts]), len(grams)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), block, np.int32)), pa.array(grams.astype(np.int64)), pa.array(n)],
                                             names=["_block", "gram", "n"])

    return docs.mapInArrow(count, "_block int, gram long, n long")


def _last(gram: Column, length: Column | int) -> Column:
    """The last ``length`` bytes of an n-gram."""
    return F.expr("0L") if length == 0 else gram.bitwiseAND(F.lit((1 << 8 * length) - 1))


def _discounts(grams: DataFrame) -> dict[int, tuple[float, float, float]]:
    """What modified Kneser-Ney takes off counts of one, two and more, for each length."""
    seen = grams.where("n <= 4").groupBy("length", "n").count().collect()
    times = defaultdict(int, {(r["length"], r["n"]): r["count"] for r in seen})
    out = {}
    for k in range(1, ORDER + 1):
        n = [times[k, i] for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0
        out[k] = tuple(min(i * 0.95, max(i * 0.05, i - (i + 1) * y * n[i] / n[i - 1])) if n[i - 1] else i * 0.5 for i in (1, 2, 3))
    return out


def gram_surprise(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """(gram, bits) for the distinct n-grams in ``asked``: minus the binary logarithm of the last byte's probability.

    ``counts`` has (gram, n) of the trusted text. Shorter n-grams count the
    distinct bytes seen before them.
    """
    tables = [counts.select(F.lit(ORDER).alias("length"), "gram", "n")]
    for k in range(ORDER - 1, 0, -1):
        tables.append(tables[-1].groupBy(_last(F.col("gram"), k).alias("gram")).agg(F.count("*").alias("n"))
                      .select(F.lit(k).alias("length"), "gram", "n"))
    grams = stored(reduce(DataFrame.union, tables), "gram-counts")
    off = _discounts(grams)
    taken = F.create_map(*[x for k, d in off.items() for x in (F.lit(k), F.array(*[F.lit(float(v)) for v in d]))])
    discount = F.element_at(F.element_at(taken, F.col("length")), F.least("n", F.lit(3)).cast("int"))
    grams = grams.withColumn("less", discount)
    contexts = grams.groupBy("length", F.shiftright("gram", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.sum("less").alias("spared"))

    each = asked.select("gram", F.explode(F.array(*[
        F.struct(F.lit(k).alias("length"), _last(F.col("gram"), k).alias("tail"), F.shiftright(_last(F.col("gram"), k), 8).alias("context"))
        for k in range(1, ORDER + 1)])).alias("x")).select("gram", "x.*")
    looked = each.join(contexts, ["length", "context"], "left").join(
        grams.withColumnRenamed("gram", "tail"), ["length", "tail"], "left")
    own, rest = F.coalesce((F.col("n") - F.col("less")) / F.col("total"), F.lit(0.0)), F.coalesce(F.col("spared") / F.col("total"), F.lit(1.0))
    per_length = [f(F.when(F.col("length") == k, x)).alias(f"{name}{k}") for k in range(1, ORDER + 1) for f, x, name in ((F.max, own, "own"), (F.max, rest, "rest"))]
    p: Column = F.lit(1 / 256)
    for k in range(1, ORDER + 1):
        p = F.col(f"own{k}") + F.col(f"rest{k}") * p
    return looked.groupBy("gram").agg(*per_length).select("gram", (-F.log2(p)).cast("float").alias("bits"))


def text_surprise(docs: DataFrame, trusted: DataFrame, row_id: str, text: str, keep_text: bool) -> DataFrame:
    """``docs`` with _bytes and _bits (the text's total surprise) under a model of ``trusted`` text."""
    blocks = in_blocks(docs, row_id, text)
    counts = count_grams(trusted.select(F.lit(0).alias("_block"), text), text).groupBy("gram").agg(F.sum("n").alias("n"))
    asked = stored(count_grams(blocks, text).select("_block", "gram"), "asked")
    bits = gram_surprise(counts, asked.select("gram").distinct())
    answers = asked.join(bits, "gram")
    kept = [c for c in docs.columns if keep_text or c != text]

    def total(rows: pa.Table, table: pa.Table) -> pa.Table:
        grams = table.column("gram").to_numpy()
        index = GramIndex(np.unique(grams >> 8))
        values = np.zeros(index.size, np.float32)
        values[index(grams.astype(np.uint32))] = table.column("bits").to_numpy()
        parts = []
        for batch in (part for b in rows.to_batches() for part in chunks(b, text)):
            data, offsets = text_bytes(batch.column(text))
            surprise = sum_by_text(values[index(byte_grams(data, offsets))].astype(np.float64), offsets) if len(data) else np.zeros(len(offsets) - 1)
            parts.append(pa.table([*[batch.column(c) for c in kept], pa.array(np.diff(offsets)), pa.array(surprise)],
                                  names=[*kept, "_bytes", "_bits"]))
        return pa.concat_tables(parts) if parts else rows.select(kept).append_column("_bytes", pa.array([], pa.int64())).append_column("_bits", pa.array([], pa.float64()))

    schema = docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(0).cast("long").alias("_bytes"), F.lit(0.0).alias("_bits")).schema
    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(total, schema)


def judge(docs: DataFrame, labels: DataFrame, *, row_id: str = "doc_id", text: str = "text", lang: str = "lang",
          quality: str = "quality", quantile: float = QUANTILE, most_trusted: int = 20_000, keep_text: bool = False) -> DataFrame:
    """``docs`` (less the text, unless asked for) with perplexity, limit and accepted.

    ``labels`` names trusted texts by quality 1; the model learns from at most ``most_trusted`` of their ids,
    chosen by a hash. ``perplexity`` is per byte. A text is accepted up to ``limit``,
    TOLERANCE times the ``quantile`` of all trusted texts in its language; languages without any, and NULL, get
    the limit of all trusted texts together. NULL and empty texts have average perplexity and are accepted, as
    is everything if no text is trusted. Rows with equal id are judged each by its own text. Columns of
    ``docs`` with the added names are replaced.
    """
    docs = without(docs, "perplexity", "limit", "accepted")
    good = labels.where(F.col(row_id).isNotNull()).groupBy(row_id).agg(F.min(quality).alias("_quality")).where("_quality = 1").select(row_id)
    # At most most_trusted ids.
    sample = F.broadcast(good.orderBy(F.xxhash64(F.lit("trusted"), row_id), row_id).limit(most_trusted))
    scored = stored(text_surprise(docs, docs.join(sample, row_id, "left_semi"), row_id, text, keep_text), "surprise")
    trusted = scored.select(row_id, F.col(lang).alias("_lang"), "_bytes", "_bits").join(good, row_id, "left_semi")
    average = trusted.agg(F.sum("_bits") / F.sum("_bytes")).first()[0] or 0.0
    bits = (F.col("_bits") + AVERAGE_BYTES * F.lit(float(average))) / (F.col("_bytes") + AVERAGE_BYTES)
    # One row per language, and one for all.
    limits = trusted.rollup("_lang").agg(
        F.grouping("_lang").alias("_all"), F.percentile_approx(F.pow(F.lit(2.0), bits), quantile, 10_000).alias("_limit"))
    found = limits.where("_all = 1").first()
    overall = F.lit(found["_limit"] if found and found["_limit"] is not None else float("inf")).cast("double")
    own = limits.where("_all = 0 AND _lang IS NOT NULL").select(F.col("_lang"), "_limit")
    judged = scored.join(own, F.col(lang) == F.col("_lang"), "left")
    judged = judged.withColumn("perplexity", F.pow(F.lit(2.0), bits)).withColumn("limit", TOLERANCE * F.coalesce("_limit", overall))
    return judged.withColumn("accepted", F.col("perplexity") <= F.col("limit")).drop("_lang", "_limit", "_bytes", "_bits")
