"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One binary classifier per bit weighs
the byte trigrams of a text for or against that bit; the language whose
codeword loses least against the classifiers' answers is chosen, and a text is
ambiguous if another language comes close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import without
from givingpanels.llm.text_arrays import LETTERS, chunks, sum_by_text, text_bytes

GRAM_BITS = 16
SMOOTHING = 0.5
MOST_SPLIT = 7
AMBIGUOUS = 0.2
UNDETERMINED = "und"


def trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter trigrams of all texts, and where each text's begin.

    Letters are lower-cased, everything else counts as a blank, and trigrams of
    blanks only, or across two texts, are left out.
    """
    letters = LETTERS[data].astype(np.uint32)
    if len(letters) < 3:
        return np.empty(0, np.uint16), np.zeros(len(offsets), np.int64)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    crossing = np.zeros(len(letters) + 2, bool)
    crossing[offsets[1:]] = crossing[offsets[1:] + 1] = True  # the third byte belongs to a later text
    kept = np.flatnonzero((codes != 0) & ~crossing[2:len(codes) + 2])
    hashed = (codes[kept] * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    return hashed.astype(np.uint16), np.searchsorted(kept, offsets)


def codewords(languages: int) -> np.ndarray:
    """Codewords of +1 and -1, one row a language, without equal or opposite columns.

    Up to seven languages get every way to split them in two: four then differ
    in four bits each, and one wrong bit leaves the right codeword the nearest.
    More languages get 63 random splits.
    """
    if languages <= MOST_SPLIT:
        splits = np.arange(1, max(1, 1 << languages - 1)) if languages else np.empty(0, int)
        return np.array([1 - 2 * (splits >> r & 1) for r in range(languages)], np.float32).reshape(languages, len(splits))
    rng = np.random.default_rng(languages)
    splits: dict[bytes, np.ndarray] = {}
    while len(splits) < (1 << MOST_SPLIT - 1) - 1:
        column = rng.choice(np.array([-1, 1], np.float32), languages)
        if abs(column.sum()) < languages:
            splits[(column * column[-1]).tobytes()] = column * column[-1]
    return np.stack(list(splits.values()), 1)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # language x bit
    weights: np.ndarray  # trigram x bit: log-odds of the bit being +1

    def losses(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Loss of each text against each codeword: text x language.

        A bit's answer is the sum of its log-odds over the square root of the number of trigrams. Its loss lies
        between 0 and 1, near a half for an uncertain answer, so that no single classifier outvotes the others.
        """
        answers = np.stack([sum_by_text(w[grams], first) for w in self.weights.T], 1) if self.weights.shape[1] else np.zeros((len(first) - 1, 0))
        answers = answers / np.sqrt(np.maximum(np.diff(first), 1))[:, None]
        margins = answers[:, None, :] * self.codes[None]
        return (0.5 - 0.5 * np.tanh(margins / 2)).sum(2)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learns from every row with a text and a language. Counts are added up on the cluster.

    The driver gets one count per language and trigram hash, at most 65,536 a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in (part for b in batches for part in chunks(b, "text")):
            grams, first = trigrams(*text_bytes(batch.column("text")))
            coded = batch.column("lang").dictionary_encode()
            owner = np.repeat(coded.indices.to_numpy(zero_copy_only=False), np.diff(first))
            for i, name in enumerate(coded.dictionary.to_pylist()):
                totals[name] = totals.get(name, 0) + np.bincount(grams[owner == i], minlength=1 << GRAM_BITS)
        for name, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                             names=["lang", "gram", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    table = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), 1 << GRAM_BITS))
    counts[np.searchsorted(languages, table["lang"]) if languages else [], table["gram"].astype(int)] = table["n"]
    codes = codewords(len(languages))
    # Languages count alike, however much text each has.
    share = (counts + SMOOTHING) / (counts + SMOOTHING).sum(1, keepdims=True)
    plus = (codes > 0).astype(float)
    minus = 1 - plus
    weights = np.log(plus.T @ share / plus.sum(0)[:, None]) - np.log(minus.T @ share / minus.sum(0)[:, None])
    return LanguageModel(languages, codes, weights.T.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score (0 to 1) and ambiguous.

    Texts that are NULL or have no letter get ``und``, score 0 and count as
    ambiguous, as do all if nothing was learned. Columns of ``docs`` with these
    names are replaced.
    """
    docs = without(docs, "lang_pred", "score", "ambiguous")
    docs = docs.withColumn("_lettered", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns[:-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = held.value
        for batch in (part for b in batches for part in chunks(b, text)):
            known = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(own.languages)
            best, score, second = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            if own.languages:
                losses = own.losses(*trigrams(*text_bytes(batch.column(text))))
                odds = np.exp(losses.min(1, keepdims=True) - losses)
                odds = np.concatenate((odds / odds.sum(1, keepdims=True), np.zeros((len(odds), 1))), 1)
                best = odds.argmax(1)
                score, second = odds.max(1), np.partition(odds, -2, axis=1)[:, -2]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1],
                 pa.array([own.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(~known | (score - second < AMBIGUOUS))],
                names=[*names, "lang_pred", "score", "ambiguous"])

    schema = docs.drop("_lettered").withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0), "ambiguous": F.lit(True)}).schema
    return docs.mapInArrow(scan, schema)
