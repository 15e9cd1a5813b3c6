"""Language-model scores from a log-frequency Bloom filter.

The filter holds n-grams with their counts on a logarithmic scale: pairs and
triples of words, and the byte n-grams that words are spelled with. An n-gram of
level q is stored as the keys (n-gram, 1) to (n-gram, q). Probing one level after
the other until a miss gives the count back, never too low.

The filter lies in segments, one to a task. Texts come in blocks, and a block asks
each segment once for its distinct n-grams. A word's probability follows from the
two words before it; unseen phrases fall back on shorter ones, these on the word's
count, and rare words on their spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.blocks import in_blocks
from givingpanels.llm.storage import stored, without
from givingpanels.llm.text_arrays import BLANK_SEPARATED, chunks, find_words, mixed, sum_by_text, text_bytes

ORDER = 6
LEVEL = 1.2  # a level's count over that of the level below
PRIOR = 2.0  # counts that the shorter n-gram's probability is worth
PHRASE_PRIOR = 50.0  # the same for pairs and triples of words, which have many more continuations
PROBES = 4
BITS_PER_KEY = 10
BITS_PER_BYTE = 5  # of the filter for a byte of text, roughly
MOST_BITS = 1 << 25  # in a segment of the filter, roughly
SYMBOLS_AT_ONCE = 1 << 19  # of distinct words, whose n-grams are looked at together
BLOCK_BYTES = 8 << 20  # a block's distinct words and n-grams are held in memory
# Marks that are not bytes of UTF-8: before a word, after it, and the word that ends a text.
START, STOP, END = 0xFD, 0xFE, 0xFC
END_HASH = find_words(np.array([END], np.uint8), np.array([0, 1]), BLANK_SEPARATED).hashes[0]


class Spelled:
    """Words as byte n-grams: for each predicted byte (the stop mark included) its n-grams of every length."""

    def __init__(self, letters: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        length = end - begin + 2
        self.first = np.concatenate(([0], np.cumsum(length)))
        data = np.full(self.first[-1], STOP, np.uint64)
        data[self.first[:-1]] = START
        inside = np.ones(len(data), bool)
        inside[self.first[:-1]] = inside[self.first[1:] - 1] = False
        source = np.arange(len(data)) - np.repeat(self.first[:-1] + 1 - begin, length)
        data[inside] = letters[source[inside]]
        # Symbols of the word up to here: no n-gram is longer.
        self.reach = np.arange(len(data)) - np.repeat(self.first[:-1], length) + 1
        self.predicted = self.reach > 1
        self.data = data

    def grams(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: the places where an n-gram ends, which n-gram, and the distinct ones.

        The length stands in an n-gram's top byte. The start mark alone is no n-gram.
        """
        code = np.zeros(len(self.data), np.uint64)
        for k in range(1, longest + 1):
            code[k - 1:] |= self.data[:max(0, len(self.data) - k + 1)] << np.uint64(8 * (k - 1))
            at = np.flatnonzero(self.predicted & (self.reach >= k))
            which, distinct = pd.factorize(code[at])
            yield k, at, which, distinct | np.uint64(k << 56)


def level_of(count: np.ndarray) -> np.ndarray:
    """The level whose count is nearest on a logarithmic scale; 1 is a count of one."""
    return np.rint(np.log(np.maximum(count, 1)) / log(LEVEL)).astype(np.int64) + 1


def count_of(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for; 0 for level 0."""
    return np.where(level > 0, LEVEL ** (level - 1.0), 0.0)


def _places(grams: np.ndarray, level: np.ndarray | int, segment_bits: int) -> np.ndarray:
    """PROBES bit positions of each key within the segment."""
    h = mixed(grams * np.uint64(0x9E3779B97F4A7C15) + np.asarray(level).astype(np.uint64))
    step = mixed(h) | np.uint64(1)
    h = h + np.arange(PROBES, dtype=np.uint64)[:, None] * step
    return (h >> np.uint64(32)) * np.uint64(segment_bits) >> np.uint64(32)


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """By the upper half of the key, so that ascending keys have ascending segments."""
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def in_segments(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segment in the upper half and the lower half of the key: ascending, they ascend within each segment too."""
    return segment_of(keys, segments).astype(np.uint64) << np.uint64(32) | keys & np.uint64(0xFFFFFFFF)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the distinct keys each one is, and these in ascending order. Takes less memory than a hash table."""
    order = np.argsort(keys)
    ascending = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(ascending[1:], ascending[:-1], out=new[1:])
    which = np.empty(len(keys), np.int32)
    which[order] = np.cumsum(new, dtype=np.int32) - 1
    return which, ascending[new]


def fill_segment(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The packed bits of a segment that holds ``grams``."""
    levels = level_of(counts)
    bits = np.zeros(8 * ceil(max(64, int(levels.sum()) * BITS_PER_KEY) / 8), bool)
    # In slices, which bounds the memory for the keys and the places of their bits.
    for at in range(0, len(grams), 1 << 16):
        part = levels[at:at + (1 << 16)]
        steps = np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part) + 1
        bits[_places(np.repeat(grams[at:at + (1 << 16)], part), steps, len(bits))] = True
    return np.packbits(bits, bitorder="little")


def levels_in(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Levels of distinct n-grams, by repeated membership probes; 0 for a miss at once."""
    level, left, step = np.zeros(len(grams), np.uint8), np.arange(len(grams)), 0
    while len(left) and step < 255:
        step += 1
        hit = np.ones(len(left), np.uint8)
        for p in _places(grams[left], step, len(bits) * 8):
            hit &= bits[(p >> np.uint64(3)).astype(np.int64)] >> (p & np.uint64(7)).astype(np.uint8)
        left = left[hit & 1 == 1]
        level[left] = step
    return level


@dataclass
class WordModel:
    """Probabilities of words from their levels in the filter."""

    symbols: int  # predicted bytes in the training text
    words: int
    once: int  # words that occurred once

    def word_scores(self, spelled: Spelled, levels: np.ndarray, known: np.ndarray) -> np.ndarray:
        """log10 of each distinct word's probability, whatever stands before it; ``known`` counts it in the training text.

        Words that are not in the training text share the part of words that occurred once, each by how likely
        its spelling is. Rare words are smoothed by their spelling too.
        """
        spelling = self.spelling_scores(spelled, levels)
        new = (self.once + 0.5) / (self.words + 0.5)
        listed = (1 - new) * (known + self.once * 10.0**spelling) / (self.words + self.once + 0.5)
        return np.where(known > 0, np.log10(np.maximum(listed, 1e-300)), np.log10(new) + spelling)

    def spelling_scores(self, spelled: Spelled, levels: np.ndarray) -> np.ndarray:
        """log10 of the probability that a word is spelled so."""
        before = np.where(spelled.predicted, 0.0, self.words)  # counts of what comes before, by place
        p = np.full(len(before), 1 / 256)
        for k in range(1, ORDER + 1):
            at = np.flatnonzero(spelled.predicted & (spelled.reach >= k))
            found = count_of(levels[at, k - 1])
            context = np.full(len(at), float(self.symbols)) if k == 1 else before[at - 1]
            p[at] = (np.minimum(found, context) + PRIOR * p[at]) / (context + PRIOR)
            before = np.where(spelled.predicted, 0.0, self.words if k == 1 else 0.0)
            before[at] = found
        logs = np.where(spelled.predicted, np.log10(p), 0.0)
        return sum_by_text(logs, spelled.first)


def continued(shorter: np.ndarray, found: np.ndarray, context: np.ndarray) -> np.ndarray:
    """log10 of the probability of words after a context that occurred ``context`` times, ``found`` times with the word.

    ``shorter`` is the same after a context of one word less.
    """
    seen = np.log10((found + PHRASE_PRIOR * 10.0**shorter).clip(1e-300) / (context + PHRASE_PRIOR))
    return np.where(found > 0, seen, shorter + np.log10(PHRASE_PRIOR / (context + PHRASE_PRIOR)))


class Block:
    """The tokens of some texts, their distinct words in ascending order of hashes, and the keys of their n-grams."""

    def __init__(self, rows: pa.Table, text: str) -> None:
        places, kinds, letters, lengths, many = [], [], [], [], []
        for batch in (part for b in rows.to_batches() for part in chunks(b, text)):
            words = find_words(*text_bytes(batch.column(text)), BLANK_SEPARATED)
            which, distinct = pd.factorize(words.hashes)
            first = np.zeros(len(distinct), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            spelled, length = _cut(words.mapped, words.begin[first], words.end[first])
            places.append((which + sum(map(len, kinds))).astype(np.int32))
            for held, part in zip((kinds, letters, lengths, many), (distinct, spelled, length, np.diff(words.first))):
                held.append(part)
        self.words, where, place = np.unique(np.concatenate([*kinds, np.array([END_HASH])]), return_index=True, return_inverse=True)
        place = place.astype(np.int32)
        self.letters, length = np.concatenate([*letters, np.array([END], np.uint8)]), np.concatenate([*lengths, [1]])
        self.end = np.cumsum(length)[where]
        self.begin = self.end - length[where]
        size = np.concatenate(many)
        self.first = np.concatenate(([0], np.cumsum(size + 1)))
        self.token = np.full(self.first[-1], place[-1])
        self.token[np.arange(size.sum()) + np.repeat(np.arange(len(size)), size)] = place[np.concatenate(places)]
        self.inner = np.ones(len(self.token), bool)
        self.inner[self.first[:-1]] = False

    def counts(self, taught: np.ndarray) -> np.ndarray:
        """How often each word occurs in the texts that are ``taught``."""
        return np.bincount(self.token[np.repeat(taught, np.diff(self.first))], minlength=len(self.words))

    def phrases(self, size: int) -> np.ndarray:
        """The pairs of words (size 2) that end at each token, or the triples (size 3) that end at each ``inner`` one."""
        tokens = self.words[self.token]
        # The end of a text stands before the next one, and so before the first.
        pairs = mixed(np.concatenate(([END_HASH], tokens[:-1])) * np.uint64(3) + tokens)
        return pairs if size == 2 else mixed(pairs[:-1][self.inner[1:]] * np.uint64(5) + tokens[self.inner])

    def spelled(self) -> Iterator[tuple[slice, Spelled]]:
        """The words in slices of about SYMBOLS_AT_ONCE (or one longer word), which bounds the memory for their symbols."""
        ends, first = np.cumsum(self.end - self.begin + 2), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SYMBOLS_AT_ONCE, "right")))
            yield slice(first, last), Spelled(self.letters, self.begin[first:last], self.end[first:last])
            first = last

    def grams(self, taught: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """The ascending keys ``in_segments`` of all n-grams, their counts in the texts ``taught``, and where they stand.

        The places are those of the n-grams within words, in the order of ``spelled`` and its ``grams``, of the pairs and of the triples.
        """
        n, keys, counts, kinds = self.counts(taught), [], [], []
        for words, spelled in self.spelled():
            weight = np.repeat(n[words], np.diff(spelled.first))
            for _, at, which, distinct in spelled.grams(ORDER):
                keys.append(in_segments(mixed(distinct), segments))
                counts.append(np.bincount(which, weight[at], len(distinct)).astype(np.int32))
        del weight, spelled, at, which, distinct
        which, distinct = _distinct(np.concatenate(keys))
        kinds.append((distinct, np.bincount(which, np.concatenate(counts), len(distinct)).astype(np.int32), which))
        del keys, counts
        used = np.repeat(taught, np.diff(self.first))
        for size, among in ((2, used), (3, used[self.inner])):
            which, distinct = _distinct(in_segments(self.phrases(size), segments))
            kinds.append((distinct, np.bincount(which[among], minlength=len(distinct)).astype(np.int32), which))
        joined = np.concatenate([distinct for distinct, _, _ in kinds])
        joined.sort()
        total, places = np.zeros(len(joined), np.int32), []
        # Each kind goes as soon as it has its places: together they are most of a task's memory.
        del which, distinct
        while kinds:
            distinct, part, which = kinds.pop(0)
            place = np.searchsorted(joined, distinct).astype(np.int32)
            total[place] += part
            places.append(place[which])
        return joined, total, places


def _cut(letters: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the given words one after another, and their lengths."""
    length = end - begin
    stop = np.cumsum(length)
    return letters[np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin - stop + length, length)], length


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, those of equal weight side by side: most are zero and compress well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(columns: list[bytes]) -> np.ndarray:
    return np.concatenate([np.frombuffer(c, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() for c in columns])


def _steps(ascending: np.ndarray) -> bytes:
    """Ascending 32-bit numbers as the steps between them, packed like ``_packed``: the upper bytes are mostly zero."""
    return np.diff(ascending, prepend=np.uint32(0)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_steps(column: bytes) -> np.ndarray:
    return np.frombuffer(column, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().cumsum(dtype=np.uint32)


def _ask(blocks: DataFrame, text: str, held_out: str, segments: int) -> DataFrame:
    """One row for each block and segment: the block's words and n-grams there with their training counts."""
    def ask(rows: pa.Table) -> pa.Table:
        block, taught = Block(rows, text), ~rows.column(held_out).to_numpy().astype(bool)
        n, (keys, counts, _) = block.counts(taught), block.grams(taught, segments)
        symbols = int((n * (block.end - block.begin + 1)).sum())
        each = np.arange(segments + 1)
        cuts = [np.searchsorted(segment_of(block.words, segments), each).tolist(),
                np.searchsorted(keys, each.astype(np.uint64) << np.uint64(32)).tolist()]
        # A segment tells its n-grams apart by the lower half of their keys, far more surely than the filter does.
        short, number, out = keys.astype(np.uint32), rows.column("_block")[0].as_py(), []
        for s, (a, b, c, d) in enumerate(zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])):
            if b > a or d > c:
                out.append((s, number, block.words[a:b].tobytes(), _packed(n[a:b]), _steps(short[c:d]), _packed(counts[c:d]), 0 if out else symbols))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    names = ["_segment", "_block", "words", "n", "grams", "counts", "symbols"]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4, pa.int64()]
    return blocks.groupBy("_block").applyInArrow(ask, "_segment int, _block int, words binary, n binary, grams binary, counts binary, symbols long")


def _answer(asked: DataFrame) -> DataFrame:
    """For each row of ``asked`` the exact counts of its words and the levels of its n-grams; a segment's first row has its totals."""
    def answer(rows: pa.Table) -> pa.Table:
        columns = {c: rows.column(c).to_pylist() for c in ("words", "n", "grams", "counts")}
        which, words = pd.factorize(np.frombuffer(b"".join(columns["words"]), np.uint64))
        n = np.bincount(which, _unpacked(columns["n"]), len(words)).astype(np.int64)
        each = [np.cumsum([len(c) // size for c in columns[name]])[:-1] for name, size in (("words", 8), ("grams", 4))]
        asked, grams = _distinct(np.concatenate([_from_steps(c) for c in columns.pop("grams")]))
        counts = np.bincount(asked, _unpacked(columns.pop("counts")), len(grams)).astype(np.int64)
        grams = grams.astype(np.uint64)
        bits = fill_segment(grams[counts > 0], counts[counts > 0])
        # In slices, which bounds the memory for the places of their bits.
        levels = np.concatenate([levels_in(bits, grams[at:at + (1 << 18)]) for at in range(0, max(1, len(grams)), 1 << 18)])[asked]
        totals = [int(n.sum()), int((n > 0).sum()), int((n == 1).sum()), sum(rows.column("symbols").to_pylist())]
        return pa.table([rows.column("_segment"), rows.column("_block"), pa.array(map(_packed, np.split(n[which], each[0])), pa.binary()),
                         pa.array([part.tobytes() for part in np.split(levels, each[1])], pa.binary()),
                         *[pa.array([t] + [0] * (rows.num_rows - 1), pa.int64()) for t in totals]],
                        names=["_segment", "_block", "n", "levels", "tokens", "distinct", "once", "symbols"])

    return asked.groupBy("_segment").applyInArrow(
        answer, "_segment int, _block int, n binary, levels binary, tokens long, distinct long, once long, symbols long")


def score_texts(docs: DataFrame, held_out: str = "held_out", row_id: str = "doc_id", text: str = "text",
                most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` less the text, with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the rows where ``held_out`` is false. Tokens are
    lower-cased words and one end per text. ``score`` is the filter model's
    log10 probability of the text, each word after the two before it;
    ``base_score`` that of exact word counts with half a count added. NULL and
    empty texts are their end alone. Repeated rows count and are scored each.
    Without training text, both scores come from the smoothing alone. The filter
    has as many segments of about ``most_bits`` as it needs; nothing is left out
    of it. Columns of ``docs`` with the added names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = without(docs, *added)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = in_blocks(docs, row_id, text, BLOCK_BYTES)
    segments = 1 + size * BITS_PER_BYTE // most_bits
    # As many partitions as segments: a task sorts and holds all that its segments are asked.
    asked = _ask(blocks.select(text, held_out, "_block"), text, held_out, segments).repartition(segments, "_segment")
    answers = stored(_answer(asked), "answers")
    tokens, distinct, once, symbols = (v or 0 for v in answers.agg(*[F.sum(c) for c in ("tokens", "distinct", "once", "symbols")]).first())
    model = WordModel(symbols, tokens, once)
    kept = [c for c in docs.columns if c != text]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(0).cast("long").alias(c) for c in added[:3]],
                         *[F.lit(0.0).alias(c) for c in added[3:]]).schema

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(rows, text), answers.sort_by("_segment")
        n = _unpacked(answers.column("n").to_pylist())
        levels = np.frombuffer(b"".join(answers.column("levels").to_pylist()), np.uint8)
        within, pairs, triples = block.grams(np.zeros(rows.num_rows, bool), segments)[2]
        words, done = [], 0
        for part, spelled in block.spelled():
            found = np.zeros((len(spelled.data), ORDER), np.uint8)
            for k, at, which, grams in spelled.grams(ORDER):
                found[at, k - 1] = levels[within[done:done + len(grams)]][which]
                done += len(grams)
            words.append(model.word_scores(spelled, found, n[part]))
        known = n[block.token]
        before = np.concatenate((n[block.words == END_HASH], known[:-1]))
        pair = np.minimum(count_of(levels[pairs]), np.minimum(before, known))
        logs = continued(np.concatenate(words)[block.token], pair, before)
        del within, pairs, before
        inner = np.flatnonzero(block.inner)
        triple = np.minimum(count_of(levels[triples]), np.minimum(pair[inner - 1], pair[inner]))
        logs[inner] = continued(logs[inner], triple, pair[inner - 1])
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        columns = [np.diff(block.first), sum_by_text(known > 0, block.first), np.full(rows.num_rows, tokens),
                   sum_by_text(base[block.token], block.first), sum_by_text(logs, block.first)]
        return pa.table([*rows.select(kept).columns, *map(pa.array, columns)], names=[*kept, *added])

    return blocks.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)
