"""Toxicity from confirmed toxic texts and unlabelled ones.

Unlabelled text holds toxic texts too. The risk estimator takes their share
(the class prior) out of the loss on unlabelled text, and never lets what is
left, the loss on clean text, fall below zero: non-negative positive-unlabelled
learning of a logistic classifier over the words of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import stored, without
from givingpanels.llm.text_arrays import LETTERS, chunks, find_words, text_bytes

WORD_BITS = 18
WORDS_USED = 2_000
# The descent starts on the driver, on so many unlabelled texts, and ends on the cluster, on all of them.
FIRST_TEXTS, FIRST_STEPS, ALL_STEPS = 16_000, 300, 12


def word_sets(data: np.ndarray, offsets: np.ndarray, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) for every distinct word of every text; with ``used``, of the words it marks."""
    words = find_words(data, offsets, LETTERS)
    hashed = (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    if used is not None:
        owner, hashed = owner[used[hashed]], hashed[used[hashed]]
    pairs = np.unique(owner << WORD_BITS | hashed)
    return pairs >> WORD_BITS, pairs & ((1 << WORD_BITS) - 1)


@dataclass
class ToxicityModel:
    used: np.ndarray  # whether a word hash has a weight
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        owner, hashed = word_sets(data, offsets, self.used)
        z = self.bias + np.bincount(owner, self.weights[hashed], len(offsets) - 1)
        return 1 / (1 + np.exp(-z))


def choose_words(in_toxic: np.ndarray, in_all: np.ndarray, n_toxic: float, n_all: float) -> np.ndarray:
    """Hashes of the words that are more or less frequent in confirmed texts than in all, beyond chance."""
    both = (in_toxic + in_all) / (n_toxic + n_all)
    surprise = np.abs(in_toxic / n_toxic - in_all / n_all) / np.sqrt(both * (1 - both) * (1 / n_toxic + 1 / n_all) + 1e-12)
    surprise[in_toxic + in_all < 5] = 0
    chosen = np.argsort(-surprise, kind="stable")[:WORDS_USED]
    return chosen[surprise[chosen] > 4]


def risk_parts(packed: list[bytes], toxic: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over texts for the risk and its gradient; the last weight is the bias.

    The loss of calling unlabelled and confirmed texts clean, then three slopes: of these two, and of calling
    confirmed texts toxic. Sums of parts of the texts add up to those of all.
    """
    words = np.frombuffer(b"".join(packed), np.int16).astype(np.int64)
    owner = np.repeat(np.arange(len(packed)), [len(w) // 2 for w in packed])
    z = weights[-1] + np.bincount(owner, weights[words], len(packed))
    p = 1 / (1 + np.exp(-z))
    # Logistic loss of calling a text clean is -log(1 - p), of calling it toxic -log(p).
    as_clean = np.logaddexp(0, z)
    slopes = [np.append(np.bincount(words, s[owner], len(weights) - 1), s.sum()) for s in (p * unlabelled, p * toxic, (p - 1) * toxic)]
    return np.concatenate(([as_clean @ unlabelled, as_clean @ toxic], *slopes))


def descend(weights: np.ndarray, parts: Callable[[np.ndarray], np.ndarray], n_toxic: float, n_rest: float, prior: float, steps: int, rate: float) -> np.ndarray:
    """``weights`` after ``steps`` steps down the non-negative risk, whose sums ``parts`` gives."""
    moments = np.zeros((2, len(weights)))
    for step in range(1, steps + 1):
        found = parts(weights)
        rest, as_clean, as_toxic = found[2:].reshape(3, -1)
        gradient = rest / n_rest - prior * as_clean / n_toxic
        if found[0] / n_rest - prior * found[1] / n_toxic < 0:
            gradient = -gradient  # step back from what has been fitted too far
        else:
            gradient = gradient + prior * as_toxic / n_toxic
        gradient[:-1] += 1e-4 * weights[:-1]
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient**2 - moments[1])
        weights = weights - rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
    return weights


def added_up(rows: DataFrame, size: int, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The vector ``values`` of all batches, added up in the tasks and then across them."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += values(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "value"])

    table = rows.mapInArrow(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[table["at"].to_numpy(int)] = table["value"]
    return total


def train(docs: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
          most_confirmed: int = 8_000) -> ToxicityModel:
    """Learns from all texts of ``docs``, as unlabelled ones, and from those that ``labels`` say are toxic.

    Of the latter, at most ``most_confirmed`` ids are used, chosen by a hash. ``labels`` also gives the class
    prior, the share of toxic ones among all labelled. Labels without id or value are passed over; an id with
    several labels is toxic if one says so. Without a toxic text, the model gives every text the prior.
    """
    known = labels.where(F.col(row_id).isNotNull() & F.col(toxic).isNotNull()).groupBy(row_id).agg(F.max(toxic).alias("toxic"))
    n, n_toxic = known.agg(F.count("*"), F.sum("toxic")).first()
    prior = min(0.9, max(0.001, (n_toxic or 0) / max(1, n)))
    place = F.xxhash64(F.lit("sample"), row_id)
    confirmed = known.where("toxic = 1").orderBy(place, row_id).limit(most_confirmed).select(row_id, F.lit(True).alias("_toxic"))
    # At most most_confirmed ids are broadcast.
    texts = docs.select(row_id, F.col(text).alias("text")).join(F.broadcast(confirmed), row_id, "left").select(
        "text", F.coalesce("_toxic", F.lit(False)).alias("toxic"), place.alias("place"))
    size = 1 << WORD_BITS

    def frequencies(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(2 * size + 2)
        for part in chunks(batch, "text"):
            owner, words = word_sets(*text_bytes(part.column("text")))
            marked = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            total += np.concatenate((np.bincount(words[marked[owner]], minlength=size), np.bincount(words, minlength=size), [marked.sum(), len(marked)]))
        return total

    counts = added_up(texts, 2 * size + 2, frequencies)
    n_toxic, n_all = np.maximum(1, counts[-2:])
    chosen = choose_words(counts[:size], counts[size:2 * size], n_toxic, n_all)
    used = np.zeros(size, bool)
    used[chosen] = True
    column = np.zeros(size, np.int16)
    column[chosen] = np.arange(len(chosen))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in chunks(b, "text")):
            owner, words = word_sets(*text_bytes(batch.column("text")), used)
            first = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            packed = [column[words[a:b]].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("place"), pa.array(packed, pa.binary())], names=["toxic", "place", "words"])

    weights = np.append(np.zeros(len(chosen)), np.log(prior / (1 - prior)))
    if len(chosen):
        packed = stored(texts.mapInArrow(sets, "toxic boolean, place long, words binary"), "word-sets")
        ours = packed.where("toxic").orderBy("place", "words").limit(most_confirmed).toPandas()["words"].tolist()
        # The tasks send what is left of the filter, not so many texts each.
        some = F.pmod("place", F.lit(max(1, int(n_all // FIRST_TEXTS)))) == 0
        others = packed.where(some).orderBy("place", "words").limit(FIRST_TEXTS).toPandas()["words"].tolist()
        marked = np.arange(len(ours) + len(others)) < len(ours)
        weights = descend(weights, lambda w: risk_parts(ours + others, marked, ~marked, w), len(ours), len(others), prior, FIRST_STEPS, 0.05)

        def all_parts(w: np.ndarray) -> np.ndarray:
            return added_up(packed, 2 + 3 * len(w), lambda b: risk_parts(
                b.column("words").to_pylist(), b.column("toxic").to_numpy(zero_copy_only=False).astype(float), np.ones(b.num_rows), w))

        if n_all > len(others):
            weights = descend(weights, all_parts, n_toxic, n_all, prior, ALL_STEPS, 0.01)
    full = np.zeros(size)
    full[chosen] = weights[:-1]
    return ToxicityModel(used, full, float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, which replaces a column of that name. NULL counts as empty."""
    docs = without(docs, "toxicity")
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, "toxicity"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in chunks(b, text)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(held.value.score(*text_bytes(batch.column(text))))], names=names)

    return docs.mapInArrow(scan, docs.withColumn("toxicity", F.lit(0.0)).schema)
