"""Spelling variants: words one character apart, and the common form of each.

Every word gets an end mark and is written in all its rotations, of which the last
character may be left out. "gray|" and "grey|" then meet in "y|gr", "colour|" and
"color|" in "r|colo". Sorting the rotations brings all such words together, and no
two words are compared that are not neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.storage import stored

END = "\\0"  # as SQL text


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs that differ by one inserted, deleted or replaced character, both ways.

    ``words`` (word, n) holds each word once. NULL and words that hold the end mark U+0000 have no neighbours. The
    words that share a rotation differ in its last character, so the alphabet bounds their number.
    """
    marked = words.where(f"instr(word, '{END}') = 0").selectExpr("word", "n", f"concat(word, '{END}') AS marked")
    turned = marked.selectExpr("word", "n", "marked", "explode(sequence(1, char_length(marked))) AS turn").selectExpr(
        "word", "n", "turn", "concat(substring(marked, turn), substring(marked, 1, turn - 1)) AS rotation")
    # A longer word finds a shorter one whole. Leaving out any of several equal characters in a row gives the same
    # word, so only the last of them counts as left out; each may be replaced.
    members = turned.selectExpr("word", "n", "turn", """explode(array(
        struct(rotation AS key, true AS whole, false AS longer),
        struct(left(rotation, char_length(rotation) - 1) AS key, false AS whole, right(rotation, 1) <> left(rotation, 1) AS longer)
        )) AS m""").where("m.whole OR turn > 1")
    groups = members.groupBy("m.key").agg(F.collect_list(F.struct("word", "n", "m.whole", "m.longer")).alias("members")).where("size(members) > 1")
    pairs = groups.selectExpr("explode(members) AS a", "members").selectExpr("a", """explode(filter(members, b ->
        (NOT a.whole AND NOT b.whole AND a.word <> b.word) OR (a.whole AND b.longer) OR (a.longer AND b.whole))) AS b""")
    return pairs.selectExpr("a.word", "a.n", "b.word AS near", "b.n AS near_n")


def spelling_forms(occurrences: DataFrame, word: str = "word", least_length: int = 6, least_n: int = 5, ratio: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of ``least_length`` characters that occurs ``least_n`` times.

    ``occurrences`` has a row for each occurrence. A word's form is its most frequent neighbour (of equals, the first in
    code-point order), if that occurs ``ratio`` (2 or more) times as often; else NULL. Its root is the end of the chain of
    forms, the word itself if it has none. NULL is no word; an empty table gives no rows.
    """
    counted = occurrences.where(F.char_length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    words = stored(counted.where(F.col("n") >= least_n), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = F.expr(f"-best.less >= {ratio} * n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.near")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n")), "forms")
    # Each step of a chain multiplies n, which bounds its length; each round doubles the steps taken.
    most = found.agg(F.max("form_n")).first()[0] or 1
    steps = 1 + int(math.log(max(1, most / least_n), ratio))
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
