"""Benchmark decontamination: find test passages in training text and remove them.

Test items are cut into windows of consecutive normalised words. The set of
window hashes is broadcast; training texts are scanned once, every hit is
verified word by word, and the words it covers can be removed, or the whole
document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import stored, without
from givingpanels.llm.text_arrays import ALPHANUMERIC, Words, chunks, find_words, mixed, sum_by_text, text_bytes

WINDOW_WORDS = 10
# Windows broadcast at a time (about 100 bytes each); a larger benchmark takes several scans.
WINDOWS_PER_SCAN = 1_000_000
FILTER_BITS = 22
FOUND = ("n_words", "n_hit", "hit_items", "hit_words", "clean_text")


def window_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each word (also across texts)."""
    n = len(words.hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[i:i + n]
    return mixed(total)


def _phrase(words: Words, first: int, length: int) -> bytes:
    """The words themselves, joined by single blanks."""
    raw = words.mapped[words.begin[first]:words.end[first + length - 1]].tobytes()
    return b" ".join(w for w in raw.split(b"\0") if w)


def item_windows(items: DataFrame, item_id: str, text: str, size: int, shortest: int = 1) -> DataFrame:
    """Distinct windows of all items of ``shortest`` words and more: (length, hash, phrase, items as text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in chunks(b, "text")):
            words = find_words(*text_bytes(batch.column("text")), ALPHANUMERIC)
            rows = []
            for item, a, b in zip(batch.column("item").to_pylist(), words.first[:-1], words.first[1:]):
                length = int(min(size, b - a))
                rows += [(length, _phrase(words, i, length), item) for i in range(a, b - length + 1) if b - a >= max(1, shortest)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.string()))],
                names=["length", "phrase", "item"])

    named = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("item IS NOT NULL")
    return (named.mapInArrow(cut, "length int, phrase binary, item string")
            .groupBy("length", "phrase").agg(F.collect_set("item").alias("items")))


class WindowSet:
    """Broadcast form of the windows: a bit table to pass over misses, then the phrases by hash."""

    def __init__(self, rows: list) -> None:
        self.phrases: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for r in rows:
            self.phrases[r["length"]][bytes(r["phrase"])] = list(r["items"])
        self.bits: dict[int, np.ndarray] = {}
        for length, phrases in self.phrases.items():
            data, offsets = text_bytes(pa.array(list(phrases), pa.binary()))
            words = find_words(data, offsets, ALPHANUMERIC)
            bits = np.zeros(1 << FILTER_BITS, bool)
            bits[window_hashes(words, length)[words.first[:-1]] >> np.uint64(64 - FILTER_BITS)] = True
            self.bits[length] = bits

    def hits(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        """Every verified window as (first word, length, items)."""
        text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        for length, bits in self.bits.items():
            likely = np.flatnonzero(bits[window_hashes(words, length) >> np.uint64(64 - FILTER_BITS)])
            for i in likely[text_of[likely] == text_of[likely + length - 1]].tolist():
                items = self.phrases[length].get(_phrase(words, i, length))
                if items:
                    yield i, length, items


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW_WORDS, shortest: int = 1,
                       windows_per_scan: int = WINDOWS_PER_SCAN) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds n_words, n_hit (words inside a passage), hit_items (sorted ids as
    text), hit_words (first word and word after the last of each passage run,
    in turn) and clean_text (the text less these runs; NULL where nothing was
    hit). Columns of ``docs`` with these names are replaced.

    NULL and empty texts have no words and no hits; items without words or id
    match nothing; an item shorter than the window matches as a whole, and
    one of fewer than ``shortest`` words not at all. Equal
    items are all named. Repeated rows stay. A benchmark with more than
    ``windows_per_scan`` windows is searched in several scans.
    """
    docs = without(docs, *FOUND)
    windows = stored(item_windows(benchmark, item_id, item_text, window, shortest), "benchmark-windows")
    scans = max(1, -(-windows.count() // windows_per_scan))
    none = {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_items": F.array().cast("array<string>"),
            "hit_words": F.array().cast("array<long>"), "clean_text": F.lit(None).cast("string")}
    found = docs.withColumns(none)
    for part in range(scans):
        mine = windows.where(F.pmod(F.xxhash64("phrase"), F.lit(scans)) == part)
        found = _scan(found if part == 0 else stored(found, "scanned"), WindowSet(mine.collect()), text)
    return found


def _scan(docs: DataFrame, windows: WindowSet, text: str) -> DataFrame:
    """Adds the hits of ``windows`` to those that ``docs`` already names."""
    held = docs.sparkSession.sparkContext.broadcast(windows)
    names = docs.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for b in batches for part in chunks(b, text)):
            data, offsets = text_bytes(batch.column(text))
            words = find_words(data, offsets, ALPHANUMERIC)
            cover = np.zeros(len(words.begin) + 1, np.int64)
            items = {d: set(x) for d, x in enumerate(batch.column("hit_items").to_pylist()) if x}
            for d in items:
                known = np.array(batch.column("hit_words")[d].as_py()) + words.first[d]
                np.add.at(cover, known[::2], 1)
                np.add.at(cover, known[1::2], -1)
            for i, length, found in held.value.hits(words):
                cover[i] += 1
                cover[i + length] -= 1
                items.setdefault(int(np.searchsorted(words.first, i, "right")) - 1, set()).update(found)
            covered = np.cumsum(cover[:-1]) > 0
            runs, clean = [[] for _ in range(batch.num_rows)], [None] * batch.num_rows
            for d in items:
                a, b = words.first[d], words.first[d + 1]
                runs[d] = np.flatnonzero(np.diff(np.concatenate(([0], covered[a:b].astype(np.int8), [0])))).tolist()
                clean[d] = _remaining(data[offsets[d]:offsets[d + 1]], words.begin[a:b] - offsets[d],
                                      words.end[a:b] - offsets[d], runs[d])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-len(FOUND)], pa.array(np.diff(words.first)), pa.array(sum_by_text(covered, words.first)),
                 pa.array([sorted(items.get(d, ())) for d in range(batch.num_rows)], pa.list_(pa.string())),
                 pa.array(runs, pa.list_(pa.int64())), pa.array(clean, pa.string())],
                names=names)

    return docs.mapInArrow(scan, docs.schema)


def _remaining(data: np.ndarray, begin: np.ndarray, end: np.ndarray, runs: list[int]) -> str:
    """A text less the given runs of words; a blank takes each run's place."""
    kept, at = [], 0
    for first, after in zip(runs[::2], runs[1::2]):
        kept.append(data[at:begin[first]].tobytes())
        at = end[after - 1]
    kept.append(data[at:].tobytes())
    return b" ".join(kept).decode("utf-8", "replace")


def item_digest(items: str = "hit_items") -> Column:
    """SHA-256 of the comma-joined item ids, in lower-case hex."""
    return F.sha2(F.concat_ws(",", F.col(items)), 256)
