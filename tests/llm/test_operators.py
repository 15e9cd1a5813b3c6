"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from givingpanels.llm import (bloom_lm, decontamination, language_id, mixing, pii, quality, sharding, simhash, top_k,
                              toxicity)
from givingpanels.llm.components import component_of

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: NULL, empty, blank, copies, near copies, a long one, repeated rows, a NULL id."""
    rng = np.random.default_rng(3)
    vocabulary = ["ba", "Bo", "caro", "die", "élan", "fy", "gul", "stop."]
    texts = [" ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(1, 60, 40)]
    texts += [None, "", " \n", texts[0], texts[0], texts[1] + " x", f"Well, {PASSAGE}; done", "word " * 5000]
    rows = [(i, t, "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 3}", "own") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "ba Bo caro", None, None, "own")]
    # The last column has the name of something that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_passages_are_found_and_cut_out(spark, docs):
    items = spark.createDataFrame([(7, PASSAGE.upper()), (8, "Fy, GUL"), (9, None), (None, "ba"), (10, "")], "item_id long, text string")
    for per_scan in (1_000_000, 2):
        found = decontamination.find_contamination(docs, items, windows_per_scan=per_scan).collect()
        assert len(found) == docs.count()
        for r in found:
            words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(r.text))
            hit = {j for i in range(len(words) - 1) if words[i:i + 2] == ["fy", "gul"] for j in (i, i + 1)}
            passage = PASSAGE in " ".join(words)
            assert (r.n_words, r.n_hit) == (len(words), len(hit) + 12 * passage)
            assert r.hit_items == ["7"] * passage + ["8"] * bool(hit)
            assert r.clean_text is None if not r.n_hit else PASSAGE not in r.clean_text


def test_near_groups_match_all_pairs(docs):
    def fingerprint(text):
        words = BLANKS.findall(low(text))
        runs = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {f: f for _, f in rows}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    smallest = {g: min((i for i, f in rows if group[f] == g and i is not None), default=None) for g in set(group.values())}
    got = simhash.near_groups(docs.select("doc_id", "text")).collect()
    assert Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == Counter((i, f, smallest[group[f]]) for i, f in rows)


def test_chain_of_fingerprints_is_one_group(spark):
    chain = [(1 << i) - 1 for i in range(0, 60, 2)] + [0x5555 << 40]
    links = simhash.near_links(spark.createDataFrame([(f,) for f in chain], "fingerprint long"))
    roots = {r.node: r.root for r in component_of(links).collect()}
    assert roots == {f: 0 for f in chain[:-1]}


def test_top_k_with_ties_and_short_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [int(x) for x in rng.integers(-2, 3, 3 + i % 3)]) for i in range(60)] + [(60, None), (None, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = [tuple(r) for r in top_k.top_k(table.where("vec_id < 9"), table, 4).orderBy("query_id", "rank").collect()]
    want = []
    for q, v in rows[:9]:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows[:60] if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:4])]
    assert got == want
    assert top_k.top_k(table.limit(0), table, 4).count() == 0


def test_repeated_rows_take_one_rank(spark):
    rows = [(i, [i, 1]) for i in range(8)]
    found = top_k.top_k(*[spark.createDataFrame(r + r[:3], "vec_id long, vector array<long>") for r in (rows[2:3] * 2, rows)], 5).orderBy("rank")
    assert [(r.rank, r.item_id, r.score) for r in found.collect()] == [(n + 1, i, 2 * i + 1) for n, i in enumerate((7, 6, 5, 4, 3))]


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.shard_tree(2, 3, 4)
    key = F.col("id")
    rows = spark.range(20_000).select("id", sharding.shard_of(key, tree).alias("old"),
                                      sharding.shard_of(key, sharding.with_shard(tree)).alias("new")).collect()
    assert {r.new for r in rows if r.new != r.old} == {24}
    assert abs(sum(r.new == 24 for r in rows) / 20_000 - 1 / 25) < 0.01
    assert max(Counter(r.old for r in rows).values()) < 1.3 * 20_000 / 24


def test_slots_have_no_gaps(docs):
    slots = {}
    for r in sharding.assign_shards(docs, sharding.shard_tree(1, 2, 2)).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == docs.count()


def test_mix_meets_targets(docs):
    sized = docs.withColumn("size", mixing.count_words(F.col("text")))
    rows = mixing.mix_sources(sized).collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source] += r.taken
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert math.isclose(sum(t for t, _ in targets.values()), 1.5 * sum(r.size for r in rows), rel_tol=1e-6)
    assert all(abs(taken[s] - t) <= 2 + 0.01 * t and t <= 2 * n + 1e-6 for s, (t, n) in targets.items())


def test_small_sources_meet_targets_beside_a_large_one(spark):
    sizes = [("large", 1000)] * 3000 + [("small", 5)] * 8 + [("less small", 10)] * 30 + [("tiny", 1)]
    rows = mixing.mix_sources(spark.createDataFrame([(i, *r) for i, r in enumerate(sizes)], "doc_id long, source string, size long")).collect()
    for source in {s for s, _ in sizes}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5 + 0.005 * own[0].target
    dealt = Counter()
    for r in rows:
        if r.source == "large" and r.taken:
            dealt[r.mix_shard] += r.taken
    assert len(dealt) == 8 and max(dealt.values()) < 1.02 * min(dealt.values())


def test_each_shard_gets_its_quota_of_every_source(spark):
    rows = [(i, f"s{i % 4}", 20 + 13 * i % 90) for i in range(6000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long"), shards=6).collect()
    for source in {s for _, s, _ in rows}:
        dealt = Counter()
        for r in mixed:
            if r.source == source and r.taken:
                dealt[r.mix_shard] += r.taken
        # Within a block and the documents at both ends.
        assert len(dealt) == 6 and max(dealt.values()) - min(dealt.values()) < 4 * 110 + sum(dealt.values()) / 50


def test_codes_correct_one_wrong_bit(spark):
    for n in (4, 6, 9):
        codes = language_id.codewords(n)
        assert len({c.tobytes() for c in codes.T} | {(-c).tobytes() for c in codes.T}) == 2 * codes.shape[1]
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= 3
    texts = {"en": "the cat and the dog with that thing", "de": "der hund und die katze nicht mit", "fr": "les chats avec leurs chiens sont partout", "es": "los perros y gatos estaban aquí"}
    model = language_id.train(spark.createDataFrame([(t, name) for name, t in texts.items()], "text string, lang string"))
    asked = spark.createDataFrame([(t,) for t in texts.values()], "text string")
    for bit in range(7):
        wrong = language_id.LanguageModel(model.languages, model.codes, model.weights * np.where(np.arange(7) == bit, -1, 1).astype(np.float32))
        assert [r.lang_pred for r in language_id.identify(asked, wrong).collect()] == list(texts)


def test_languages_and_odd_texts(spark, docs):
    taught = spark.createDataFrame([("the cat and the dog with that thing", "en"), ("der hund und die katze nicht mit", "de"), (None, "de")], "text string, lang string")
    model = language_id.train(taught)
    asked = spark.createDataFrame([("the dog",), ("die katze",), (None,), ("12 !",), ("",)], "text string")
    assert [r.lang_pred for r in language_id.identify(asked, model).collect()] == ["en", "de", "und", "und", "und"]
    assert {r.lang_pred for r in language_id.identify(docs, language_id.train(taught.limit(0))).collect()} == {"und"}


def test_toxic_words_are_learned_from_positives_and_unlabelled(spark):
    """The insult is a made-up word."""
    rng = np.random.default_rng(1)
    words = [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(i, " ".join(rng.choice(words, 20)) + (" grumpf" if i % 5 == 0 else "")) for i in range(600)] + [(600, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score(texts, toxicity.train(texts, labels)).collect()}
    assert min(s for i, s in scored.items() if i % 5 == 0 and i < 600) > 0.5 > max(s for i, s in scored.items() if i % 5)


def test_quality_rejects_text_unlike_trusted(spark, docs):
    """The junk is made up."""
    junk = spark.createDataFrame([(900, "#%$ &&& ZZQ!! #%$ XXJ$$$ &&& " * 20, "en", None, "own")], docs.schema)
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    judged = quality.judge(docs.union(junk), labels).collect()
    assert len(judged) == docs.count() + 1
    assert [r.accepted for r in judged if r.doc_id == 900] == [False]
    assert all(r.accepted for r in judged if r.doc_id is not None and r.doc_id in (40, 41))


def test_language_model_asks_for_ngrams_in_less_than_their_keys(spark):
    """Texts of made-up words, nearly all of them distinct: 32 random bits for each n-gram would not compress."""
    rng = np.random.default_rng(2)
    rows = [(0, False, " ".join(rng.bytes(5).hex() for _ in range(2000))) for _ in range(10)]
    asked = bloom_lm._ask(spark.createDataFrame(rows, "_block int, held_out boolean, text string"), "text", "held_out", 4).collect()
    assert sorted(r._segment for r in asked) == [0, 1, 2, 3]
    grams = sum(len(r.counts) // 8 for r in asked)
    assert grams > 60_000 and sum(len(zlib.compress(r.grams, 1)) for r in asked) < 3.2 * grams
    numbers = np.array([0, 0, 7, 1 << 20, (1 << 32) - 1], np.uint32)
    assert (bloom_lm._from_steps(bloom_lm._steps(numbers)) == numbers).all()


def test_ngrams_of_a_block_take_little_memory():
    """Texts of made-up words, nearly all of them distinct."""
    rng = np.random.default_rng(3)
    rows = pa.table({"text": [" ".join(rng.bytes(6).hex() for _ in range(20_000)) for _ in range(8)]})
    block = bloom_lm.Block(rows, "text")
    tracemalloc.start()
    try:
        keys, counts, _ = block.grams(np.ones(8, bool), 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) == len(counts) > 1_000_000 and (keys[1:] >= keys[:-1]).all()
    assert peak < 75 * len(keys)


def test_base_score_is_exact(docs):
    asked = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)))
    tokens = [(r.doc_id, r.held_out, [*BLANKS.findall(low(r.text)), None]) for r in asked.collect()]
    counts = Counter(w for _, held, ws in tokens if not held for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = Counter((i, len(ws), sum(counts[w] > 0 for w in ws), n, round(sum(math.log10((counts[w] + .5) / (n + .5 * (v + 1))) for w in ws), 6))
                   for i, _, ws in tokens)
    got = bloom_lm.score_texts(asked).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_filter_in_parts_scores_alike(spark):
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("abcdefghij"), 6)) for _ in range(5000)]
    texts = spark.createDataFrame([(i, " ".join(rng.choice(words, 100)), i % 4 == 0) for i in range(200)], "doc_id long, text string, held_out boolean")
    whole, parts = ({r.doc_id: r.score for r in bloom_lm.score_texts(texts, **limit).collect()} for limit in ({}, {"most_bits": 400_000}))
    # A false hit can make an unseen word a known one, in one filter and not in the other; taught texts have none.
    assert len(parts) == 200 and max(abs(parts[i] / whole[i] - 1) for i in whole if i % 4) < 0.003


def test_random_strings_score_below_prose(spark):
    """The strings are made up."""
    rows = [(i, f"{PASSAGE} thirteen{i}", False) for i in range(30)] + [(100, PASSAGE, True), (101, "xq#7 zzkp vv0w qqj! 9x%k wpqz", True), (102, "twelves oneteen", True)]
    scored = {r.doc_id: r.score / r.n_tokens for r in bloom_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scored[100] > scored[102] > scored[101]


def test_word_order_counts(spark):
    """A known sentence is likelier than its words in another order, and new text of known phrases likelier than by its words alone."""
    rows = [(i, f"{PASSAGE} number{i}", False) for i in range(30)] + [(100, PASSAGE, True), (101, " ".join(reversed(PASSAGE.split())), True)]
    scored = {r.doc_id: r for r in bloom_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert scored[100].base_score == pytest.approx(scored[101].base_score)
    assert scored[100].score > scored[101].score + 1 and scored[100].score > scored[100].base_score


def test_surrogates_keep_format_and_identity(spark):
    """The people, numbers and addresses are made up."""
    text = "Mr. John Smith (js@mail.example.org, +1 (212) 555-0100) and 10.1.2.3"
    rows = spark.createDataFrame([(1, text), (2, "JS@mail.example.org wrote"), (3, None), (4, "nothing")], "doc_id int, text string")
    out = {r.doc_id: r for r in pii.replace_personal_data(rows, "k").collect()}
    new = re.fullmatch(r"Mr\. (\w+) (\w+) \((\w\w@\w{4}\.\w{7}\.org), (\+1 \(\d{3}\) \d{3}-\d{4})\) and (\d+\.\d+\.\d+\.\d+)", out[1].text)
    assert new and new[2] != "Smith" and new[3] != "js@mail.example.org" and out[1].n_entities == 4
    assert out[2].text.split()[0].lower() == new[3]
    assert (out[3].text, out[4].text) == (None, "nothing")


def test_numbers_side_by_side_are_replaced_each(spark):
    """The numbers and addresses are made up."""
    phone = "+1 (826) 555-4081"
    others = ["190.137.223.204", "4111 1111 1111 1111", "123-45-6789", "212-555-0100"]
    texts = [phone, *others, *[f"{phone} {other}" for other in others]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    assert not set(out) & set(texts)
    assert out[5:] == [f"{out[0]} {new}" for new in out[1:5]]


def test_short_addresses_are_replaced(spark):
    texts = ["8.8.8.8", "ping 1.2.3.4 failed", "10.0.0.1"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    out = pii.replace_personal_data(rows, "k").collect()
    assert [r.n_entities for r in out] == [1, 1, 1] and not {r.text for r in out} & set(texts)


def test_one_surrogate_for_all_mentions(spark):
    """The people and numbers are made up."""
    texts = ["Mr Smith", "Mr. Smith", "Mr John Smith", "John Smith", "Dr. John F. Smith", "Prof. Dr. Smith's", "Mrs Mary Smith",
             "+1 212 555 0100", "212 555 0100", "(212) 555-0100"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    surname, given, number = out[0].split()[-1], out[3].split()[0], out[8]
    assert surname != "Smith" and given != "John" and number != texts[8]
    assert out[:6] == [f"Mr {surname}", f"Mr. {surname}", f"Mr {given} {surname}", f"{given} {surname}", f"Dr. {given} F. {surname}", f"Prof. Dr. {surname}'s"]
    assert out[6].startswith("Mrs ") and out[6].endswith(f" {surname}") and out[6].split()[1] not in ("Mary", given)
    assert out[7] == f"+1 {number}" and re.sub(r"\D", "", out[9]) == number.replace(" ", "")


def test_short_surnames_do_not_run_out(spark):
    """All surnames of two letters, and some addresses and numbers, made up."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"Mr {a.upper()}{b}" for a in letters for b in letters] + ["3782 822463 10005", "fe80::1", "2001:db8:0:0:0:0:0:17", "at 12:30:45"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = [r.text for r in pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    assert len(set(out)) == len(texts) and set(out) & set(texts) == {"at 12:30:45"}
    assert all(re.fullmatch(r"Mr [A-Z][a-z]+", t) for t in out[:676]) and re.fullmatch(r"\d{4} \d{6} \d{5}", out[676])
