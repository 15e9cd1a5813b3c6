"""Phrases whose words occur together more often than apart.

A phrase can only be frequent if the phrases inside it are. So pairs of words are
counted first, by hash, and longer phrases only where every pair in them was
frequent. Equal hashes can let a rare phrase in but keep no frequent one out. The
candidates' exact counts come from double-array tries over words: a trie is
broadcast, and all positions of a stretch of text go down it together, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from givingpanels.llm.storage import stored
from givingpanels.llm.text_arrays import Words, byte_table, chunks, find_words, mixed, stretches, text_bytes

BREAKS = b".,;:!?\n\x0b\x0c\r"
PHRASE_WORDS = byte_table(b" \t" + BREAKS)
PHRASE_WORDS[0] = 0xFF  # NUL belongs to words; UTF-8 never has this byte
IS_BREAK = np.isin(np.arange(256), list(BREAKS))
FILTER_BITS = 28
PHRASES_PER_TRIE = 2_000_000
WORDS_PER_TASK = 100_000_000  # about 600 MB of text: a task reports a sum for each phrase that it meets
AT_ONCE = 1 << 19
RADIX = 2048
FREE, TAKEN = -1, -2  # places without a parent
ROOT, DEAD = 0, 1


class Stretch:
    """The words of some text; ``piece`` differs for words that a break or a text's end parts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.words: Words = find_words(data, offsets, PHRASE_WORDS)
        marks = IS_BREAK[data]
        marks[offsets[:-1]] = True
        self.piece = np.cumsum(marks, dtype=np.int32)[self.words.begin]
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.first))

    def together(self, length: int) -> np.ndarray:
        """Positions where a phrase of ``length`` words begins."""
        return np.flatnonzero(self.piece[:len(self.piece) - length + 1] == self.piece[length - 1:])

    def hashes(self, at: np.ndarray, length: int, group: np.ndarray) -> np.ndarray:
        h = group[self.text[at]]
        for i in range(length):
            h = mixed(h * np.uint64(3) + self.words.hashes[at + i])
        return h

    def spelled(self) -> pa.Array:
        letters = self.words.mapped[self.words.mapped != 0]
        letters[letters == 0xFF] = 0
        ends = np.concatenate(([0], np.cumsum(self.words.end - self.words.begin)))
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Stretch]]:
    """The words of batches (lang, lang_key, text) in stretches; each comes with the rows that it covers."""
    for batch in (part for b in batches for part in chunks(b, "text")):
        data, offsets = text_bytes(batch.column("text"))
        for a, b in stretches(data, lambda before, here: IS_BREAK[here]):
            first, last = np.searchsorted(offsets, a, "right") - 1, np.searchsorted(offsets, b, "left")
            yield batch.slice(first, last - first), Stretch(data[a:b], np.concatenate(([a], offsets[first + 1:last], [b])) - a)


def _keys(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("lang_key").to_numpy().view(np.uint64)


def _likely(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """One bit for the first FILTER_BITS bits of each key: at most 32 MB, whatever the number of keys."""
    table = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    rows = keys.selectExpr(f"shiftrightunsigned(key, {64 - FILTER_BITS}) AS place").groupBy(F.expr("shiftright(place, 6)").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")).toArrow()
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _joined(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The entries of all arrays, about AT_ONCE at a time."""
    waiting, held = [], 0
    for array in arrays:
        waiting.append(array)
        held += len(array)
        if held >= AT_ONCE:
            yield np.concatenate(waiting)
            waiting, held = [], 0
    if held:
        yield np.concatenate(waiting)


def _frequent(texts: DataFrame, least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """(key): hashes of word pairs that occur ``least`` times; given a table of those, of phrases of three and four words."""
    held = texts.sparkSession.sparkContext.broadcast(pairs)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows, stretch in _stretches(batches):
            group, at = _keys(rows), stretch.together(2)
            found = stretch.hashes(at, 2, group)
            if held.value is not None:
                good = np.zeros(len(stretch.piece) + 2, bool)
                good[at[_likely(held.value, found)]] = True
                three = good[:-1] & good[1:]
                starts = ((3, np.flatnonzero(three)), (4, np.flatnonzero(three[:-1] & good[2:])))
                found = np.concatenate([stretch.hashes(at, length, group) for length, at in starts])
            yield found

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _joined(hashes(batches)):
            keys, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    counted = texts.mapInArrow(scan, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counted.where(F.col("n") >= least).select("key"), "frequent")


def candidates(texts: DataFrame, least: int) -> DataFrame:
    """(lang, phrase): every phrase of two to four words that may occur ``least`` times in its language, and each of their words."""
    pairs = _frequent(texts, least)
    keys = pairs.union(_frequent(texts, least, _bit_table(pairs)))
    held = texts.sparkSession.sparkContext.broadcast(_bit_table(keys))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, stretch in _stretches(batches):
            group, words = _keys(rows), stretch.spelled()
            for length in (2, 3, 4):
                at = stretch.together(length)
                found = stretch.hashes(at, length, group)
                likely = np.flatnonzero(_likely(held.value, found))
                key, first = np.unique(found[likely], return_index=True)
                at = at[likely[first]]
                phrase = pc.binary_join_element_wise(*[words.take(pa.array(at + i)) for i in range(length)], pa.scalar(b" ", pa.large_binary()))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), rows.column("lang").take(pa.array(stretch.text[at])),
                                                  phrase.cast(pa.binary())], names=["key", "lang", "phrase"])

    phrases = texts.mapInArrow(scan, "key long, lang string, phrase binary").distinct().join(keys, "key", "left_semi")
    phrases = phrases.select("lang", F.col("phrase").cast("string").alias("phrase"))
    return phrases.select("lang", F.explode(F.concat(F.array("phrase"), F.split("phrase", " "))).alias("phrase")).distinct()


class Trie:
    """A double-array trie: the child of state s by digit d is base[s] + d, if check there names s."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(2 * RADIX, np.int32), np.full(2 * RADIX, FREE, np.int32)
        self.check[[ROOT, DEAD]] = TAKEN
        self.random = np.random.default_rng(0)

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Adds all rows of digits (ended by -1) level by level; returns the last state of each."""
        state = np.zeros(len(rows), np.int64)
        for digit in rows.T:
            on = digit >= 0
            edges, back = np.unique(state[on] * RADIX + digit[on], return_inverse=True)
            state[on] = self._place(edges // RADIX, edges % RADIX)[back]
        return state

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Finds room for the children of each parent: for many siblings first, for only children in what is left."""
        places = np.empty(len(parents), np.int64)
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            own = slice(first[i], first[i] + sizes[i])
            bases = self.random.integers(0, len(self.base) - RADIX, 32)
            fits = (self.check[bases[:, None] + digits[own]] == FREE).all(axis=1)
            if not fits.any():
                bases[0], fits[0] = len(self.base), True
                self._grow()
            places[own] = bases[fits.argmax()] + digits[own]
            self.check[places[own]] = parents[own]
        single = first[sizes == 1]
        while np.count_nonzero(self.check[RADIX:-RADIX] == FREE) < len(single):
            self._grow()
        places[single] = RADIX + np.flatnonzero(self.check[RADIX:-RADIX] == FREE)[:len(single)]
        self.check[places[single]] = parents[single]
        self.base[parents] = places - digits
        return places

    def _grow(self) -> None:
        more = max(2 * RADIX, len(self.base) // 4)
        self.base = np.concatenate((self.base, np.zeros(more, np.int32)))
        self.check = np.concatenate((self.check, np.full(more, FREE, np.int32)))

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The states after ``symbol``, which counts as two digits; DEAD where there are none."""
        for digit in np.divmod(symbol, RADIX):
            after = self.base[state] + digit
            state = np.where(self.check[after] == state, after, DEAD)
        return state


def _trie_of(phrases: pa.Table) -> tuple[Trie, pa.Array, dict[str, int], np.ndarray]:
    """The trie of (lang, phrase), its words and languages by symbol, and each phrase's state."""
    words = pc.split_pattern(phrases["phrase"].combine_chunks(), " ")
    coded, langs = words.flatten().dictionary_encode(), phrases["lang"].combine_chunks().dictionary_encode()
    length = pc.list_value_length(words).to_numpy()
    symbols = np.full((len(length), 1 + max(length, default=0)), -1, np.int64)
    symbols[:, 0] = langs.indices.to_numpy() + len(coded.dictionary)
    symbols[:, 1:][np.arange(symbols.shape[1] - 1) < length[:, None]] = coded.indices.to_numpy()
    digits = np.stack((np.where(symbols < 0, -1, symbols // RADIX), np.where(symbols < 0, -1, symbols % RADIX)), axis=2)
    trie = Trie()
    states = trie.add(digits.reshape(len(symbols), 2 * symbols.shape[1]))
    return trie, coded.dictionary.cast(pa.binary()), {lang: i + len(coded.dictionary) for i, lang in enumerate(langs.dictionary.to_pylist())}, states


def count_phrases(texts: DataFrame, phrases: DataFrame, per_trie: int = PHRASES_PER_TRIE) -> DataFrame:
    """(lang, phrase, n): how often each phrase occurs in texts of its language.

    ``phrases`` must hold the beginning of each of its phrases too. More than
    ``per_trie`` phrases go into several tries, which are scanned for one after another.
    """
    spark = texts.sparkSession
    phrases = stored(phrases, "phrases")
    tries = 1 + phrases.count() // per_trie
    part = F.pmod(F.xxhash64(F.substring_index("phrase", " ", 1)), F.lit(tries))
    counted = None
    for i in range(tries):
        rows = phrases.where(part == i).toArrow()
        trie, words, langs, states = _trie_of(rows)
        held = spark.sparkContext.broadcast((trie, words, langs))

        def states_met(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            trie, words, langs = held.value
            symbol = {w: s for s, w in enumerate(words.to_pylist())}
            entry = {lang: int(trie.step(np.array([ROOT]), np.array([s]))[0]) for lang, s in langs.items()}
            for rows, stretch in _stretches(batches):
                coded = stretch.spelled().dictionary_encode()
                known = np.array([symbol.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
                state = np.array([entry.get(lang, DEAD) for lang in rows.column("lang").to_pylist()], np.int64)[stretch.text]
                at = np.arange(len(known))
                for level in range(4):
                    on = at + level < len(known)
                    at, state = at[on], state[on]
                    on = (stretch.piece[at] == stretch.piece[at + level]) & (known[at + level] >= 0) & (state != DEAD)
                    at = at[on]
                    state = trie.step(state[on], known[at + level])
                    yield state

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(held.value[0].base), np.int64)
            for state in _joined(states_met(batches)):
                total += np.bincount(state, minlength=len(total))
            total[DEAD] = 0
            reached = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(reached), pa.array(total[reached])], names=["state", "n"])

        sums = texts.mapInArrow(scan, "state long, n long").groupBy("state").agg(F.sum("n").alias("n"))
        named = spark.createDataFrame(rows.append_column("state", pa.array(states)))
        found = stored(sums.join(named, "state").select("lang", "phrase", "n"), "phrase-counts")
        held.destroy()
        counted = found if counted is None else counted.union(found)
    return counted


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` strongest phrases of two to four words in each language.

    A phrase occurs ``least`` times (a) and lies within a piece of text without
    ``.,;:!?`` or line ends. It is as strong as its weakest cut into two parts,
    which occur l and r times: floor(2000000 a / (l + r)). A phrase goes if
    ``covered`` % of its occurrences lie in one longer phrase. n is the number of
    words in the language. NULL as language is ``und``; NULL and empty texts have
    no words; repeated rows count as often as they are there.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.make_valid_utf8(F.coalesce(text, F.lit(""))).alias("text")).withColumn("lang_key", F.xxhash64("lang"))
    sizes = stored(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))).cast("long").alias("n")), "words")
    words = sizes.agg(F.sum("n")).first()[0] or 0
    few = texts.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, words // WORDS_PER_TASK))
    counts = count_phrases(few, candidates(texts, least))
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.col("n") >= least).where("size(words) > 1").withColumnRenamed("n", "a")

    cuts = phrases.selectExpr("lang", "phrase", "a", "words", "explode(sequence(1, size(words) - 1)) AS k").selectExpr(
        "lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') AS head", "array_join(slice(words, k + 1, size(words)), ' ') AS tail")
    scored = (cuts.join(counts.selectExpr("lang", "phrase AS head", "n AS l"), ["lang", "head"])
              .join(counts.selectExpr("lang", "phrase AS tail", "n AS r"), ["lang", "tail"])
              .withColumn("score", F.expr("(2000000 * CAST(a AS DECIMAL(20))) div (CAST(l AS DECIMAL(20)) + r)")))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size(words) > 2").selectExpr("lang", "a", "words", "explode(sequence(2, size(words) - 1)) AS size").selectExpr(
        "lang", "a", "words", "size", "explode(sequence(1, size(words) - size + 1)) AS first").selectExpr(
        "lang", "array_join(slice(words, first, size), ' ') AS phrase", "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = weakest.join(inner, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * CAST(longer AS DECIMAL(20)) < {covered} * CAST(a AS DECIMAL(20))")

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    top = own.withColumn("rank", rank).where(F.col("rank") <= most)
    return top.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
