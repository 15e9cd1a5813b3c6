"""Byte-level BPE: texts to token ids and back, by a vocabulary of merge ranks.

Where a text is split before merging is found without regular expressions. Each
character has a class, and each class is a function from the splitter's state to
its next state. Such functions compose associatively, so many stretches of text
are worked off side by side: compose within every stretch, then hand the states
from one stretch to the next. The split rule is that of the byte-level
vocabularies with the contractions 's 't 're 've 'm 'll 'd.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import math
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import without
from givingpanels.llm.text_arrays import CHUNK_BYTES, chunks, stretches, text_bytes

# States of the splitter, named for the character just read. WORD to OTHER, SPACE and BLANK are also
# classes of characters; a space joins what follows it, other blanks do not.
START, SPACE, BLANK, WORD, NUMBER, OTHER, QUOTE, R, V, L, SHORT = range(11)
STATES = 11
# Classes of characters from QUOTE on: the apostrophe, and the letters that may follow it in a contraction.
LETTERS_OF = {QUOTE: "'", R: "r", V: "v", L: "l", SHORT: "stmd", 11: "e"}
E, CLASSES = 11, 12
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
LONGEST_SHORT, MOST_REMEMBERED = 64, 1 << 18  # bytes of a piece; short pieces
ROWS_AT_ONCE = 256


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": WORD, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    classes[WHITE_SPACE] = BLANK
    classes[0x20] = SPACE
    for kind, letters in LETTERS_OF.items():
        classes[[ord(c) for c in letters]] = kind
    return classes


def _next_states() -> np.ndarray:
    """The state after each state and class; classes from CLASSES on are those of a text's first character."""
    after = np.empty((STATES, 2 * CLASSES), np.uint8)
    after[:, :CLASSES] = [START, SPACE, BLANK, WORD, NUMBER, OTHER, QUOTE, WORD, WORD, WORD, WORD, WORD]
    # Only an apostrophe that begins a token can begin a contraction.
    after[[SPACE, OTHER, QUOTE], QUOTE] = OTHER
    after[QUOTE, [R, V, L, SHORT]] = [R, V, L, SHORT]
    after[[R, V], E] = SHORT
    after[L, L] = SHORT
    after[:, CLASSES:] = after[START, :CLASSES]
    return after


def _closed(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All functions that the classes' functions compose to, and the number of "first f, then class c".

    The first functions are those of the classes.
    """
    functions = [tuple(f) for f in after.T.tolist()]
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    then = []
    for at in count():
        if at == len(functions):
            return np.array(functions, np.uint8), np.array(then, np.uint16)
        row = []
        for c in after.T:
            f = tuple(c[list(functions[at])].tolist())
            if f not in known:
                known[f] = len(functions)
                functions.append(f)
            row.append(known[f])
        then.append(row)


FUNCTIONS, THEN = _closed(_next_states())


def _splits_between() -> np.ndarray:
    """Whether a token ends between two states, where that needs no look at what follows."""
    split = np.ones((STATES, STATES), bool)
    split[[[SPACE], [BLANK]], [SPACE, BLANK]] = False
    split[SPACE, [WORD, NUMBER, OTHER]] = False
    split[[WORD, R, V, L], WORD] = False
    split[NUMBER, NUMBER] = False
    split[[[OTHER], [QUOTE]], [OTHER, QUOTE]] = False
    split[:, SHORT] = False
    return split


SPLITS = _splits_between()


def states_of(classes: np.ndarray) -> np.ndarray:
    """The splitter's state after each character."""
    stretch = 1 + math.isqrt(len(classes))
    rows = -(-len(classes) // stretch)
    grid = np.zeros(rows * stretch, np.uint8)
    grid[:len(classes)] = classes
    grid = np.ascontiguousarray(grid.reshape(rows, stretch).T)
    reached = np.empty(grid.shape, np.uint16)
    reached[0] = grid[0]
    for i in range(1, stretch):
        reached[i] = THEN[reached[i - 1], grid[i]]
    entered = [START]
    for f in reached[-1, :-1].tolist():
        entered.append(int(FUNCTIONS[f, entered[-1]]))
    return FUNCTIONS[reached, np.array(entered)].T.ravel()[:len(classes)]


def token_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a piece begins; ``offsets`` are the beginnings of texts in valid UTF-8."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    classes = character_classes()[points]
    first = np.searchsorted(lead, offsets[offsets < len(data)])
    classes[first] += CLASSES
    state = states_of(classes)
    before = np.concatenate(([START], state[:-1]))
    before[first] = START
    # What follows each character; nothing follows a text's last one.
    after = np.concatenate((state[1:], [START]))
    after[first[1:] - 1] = START
    split = SPLITS[before, state]
    blank = (state == SPACE) | (state == BLANK)
    # The last of several blanks stands apart if something follows.
    split |= blank & (after > BLANK)
    # 'r 'v 'l are contractions only with their second letter.
    split &= ~((state >= R) & (state <= L) & (after == SHORT))
    return lead[split | (before == START)]


def _after_visible(before: np.ndarray, here: np.ndarray) -> np.ndarray:
    """A space after a visible ASCII character always begins a piece, whatever came before."""
    return (here == 0x20) & (before > 0x20) & (before < 0x7F)


class Vocabulary:
    """Ranks of a byte-level vocabulary; pieces already merged are remembered."""

    def __init__(self, ranks: bytes) -> None:
        rows = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        tokens = [b""] * (1 + max(self.ranks.values(), default=-1))
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.size = np.array([len(t) for t in tokens] + [0], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.short = lru_cache(MOST_REMEMBERED)(self._merge)

    def encode(self, pieces: list[bytes]) -> bytes:
        """The ids of all pieces as little-endian unsigned 32-bit integers."""
        short, long = self.short, self._merge_long
        return b"".join([short(p) if len(p) <= LONGEST_SHORT else long(p) for p in pieces])

    def _ids(self, piece: bytes, parts: list[bytes]) -> bytes:
        ids = [self.ranks[p] for p in ([piece] if piece in self.ranks else parts)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> bytes:
        """Joins the neighbours of lowest rank, the leftmost first, until none can be joined."""
        ranks, never = self.ranks.get, len(self.size)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        costs = [ranks(a + b, never) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < never:
            i = costs.index(least)
            parts[i] += parts.pop(i + 1)
            del costs[i]
            if i:
                costs[i - 1] = ranks(parts[i - 1] + parts[i], never)
            if i < len(costs):
                costs[i] = ranks(parts[i] + parts[i + 1], never)
        return self._ids(piece, parts)

    def _merge_long(self, piece: bytes) -> bytes:
        """The same with a queue of pairs, so that the time grows little faster than the piece."""
        n, ranks = len(piece), self.ranks
        end, previous = list(range(1, n + 1)), list(range(-1, n))  # by where a part begins; end 0: joined to the left
        waiting: list[tuple[int, int, int]] = []

        def offer(a: int) -> None:
            if a >= 0 and end[a] < n:
                rank = ranks.get(piece[a:end[end[a]]])
                if rank is not None:
                    heapq.heappush(waiting, (rank, a, end[end[a]]))

        for a in range(n):
            offer(a)
        while waiting:
            _, a, until = heapq.heappop(waiting)
            b = end[a]
            if b and b < n and end[b] == until:
                end[a], end[b] = until, 0
                previous[until] = a
                offer(a)
                offer(previous[a])
        return self._ids(piece, [piece[a:b] for a, b in enumerate(end) if b])

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> bytes:
        """The bytes of tokens, each put where ``starts`` says; ids that the vocabulary lacks are empty."""
        ids = np.where((ids >= 0) & (ids < len(self.size) - 1), ids, len(self.size) - 1)
        out = []
        for at in range(0, len(ids), CHUNK_BYTES):
            some, begins = ids[at:at + CHUNK_BYTES], starts[at:at + CHUNK_BYTES].astype(np.int64)
            size = self.size[some]
            place = np.arange(size.sum()) + (begins[0] if len(begins) else 0)
            out.append(self.letters[place + np.repeat(self.begin[some] - begins, size)].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.array(values, pa.int32()))


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with token_ids, token_starts (the byte of the text where each token begins) and token_digest.

    The digest tells equal token sequences: SHA-256 in lower-case hex of the ids as little-endian unsigned 32-bit integers.
    ``ranks_path`` is a file that the driver can read: a base64 token and its rank
    in each line. NULL and empty texts have no tokens. Invalid UTF-8 counts as the
    replacement character. A text of any length is worked off in stretches.
    Columns of ``docs`` with the added names are replaced; repeated rows stay.
    """
    with open(ranks_path, "rb") as file:
        held = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = without(docs, "token_ids", "token_starts", "token_digest")
    rows = docs.withColumn("_valid", F.make_valid_utf8(F.coalesce(F.col(text), F.lit(""))))
    empty = F.array().cast("array<int>")
    schema = docs.withColumns({"token_ids": empty, "token_starts": empty, "token_digest": F.lit("")}).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(held.value)
        for batch in (part for b in batches for part in chunks(b, "_valid")):
            data, offsets = text_bytes(batch.column("_valid"))
            ids: list[bytes] = []
            for a, b in stretches(data, _after_visible):
                inside = np.unique(np.concatenate(([a], offsets[(offsets > a) & (offsets < b)]))) - a
                splits = token_splits(data[a:b], inside)
                stretch = data[a:b].tobytes()
                ids.append(vocabulary.encode([stretch[x:y] for x, y in zip(splits.tolist(), [*splits[1:].tolist(), b - a])]))
            tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
            starts = np.cumsum(vocabulary.size[tokens]) - vocabulary.size[tokens]
            first = np.searchsorted(starts, offsets)
            counts = np.diff(first)
            starts -= np.repeat(offsets[:-1], counts)
            packed = memoryview(tokens.astype("<u4").tobytes())
            digests = [hashlib.sha256(packed[4 * a:4 * b]).hexdigest() for a, b in zip(first.tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _lists(tokens, counts), _lists(starts, counts), pa.array(digests)],
                                             names=schema.names)

    return rows.mapInArrow(scan, schema)


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` (token_ids, token_starts and more) with decoded: the bytes that the tokens stand for.

    The ids may be any run of a text's tokens with their starts. NULL and empty lists give no bytes.
    """
    with open(ranks_path, "rb") as file:
        held = tokens.sparkSession.sparkContext.broadcast(file.read())
    tokens = without(tokens, "decoded")
    names = [*tokens.columns, "decoded"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(held.value)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            lists = (batch.column(c) for c in ("token_ids", "token_starts"))
            texts = [vocabulary.decode(np.asarray(i.values), np.asarray(s.values)) if i.is_valid and len(i) else b"" for i, s in zip(*lists)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=names)

    return tokens.mapInArrow(scan, tokens.withColumn("decoded", F.lit(b"")).schema)

