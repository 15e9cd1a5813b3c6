"""One function (spark, base_dir) -> DataFrame per operator, over the corpus tables.

``base_dir`` holds documents (doc_id, text, lang, source), embeddings (vec_id,
embedding), benchmark (item_id, text) and labels (doc_id, quality, toxic) as
Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.llm import bloom_lm, byte_pairs, collocations, decontamination, language_id, mixing, pii, quality, sharding, simhash, top_k, toxicity
from givingpanels.sources.tables import table_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def held_out(parts: int, part: int) -> Column:
    """True for the documents that models must not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one, by exact inner product of quantised vectors."""
    vectors = top_k.quantised(corpus_table(spark, base_dir, "embeddings").select("vec_id", "embedding"), "embedding", 256)
    found = top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5, "vec_id", "embedding")
    return found.withColumnRenamed("item_id", "vec_id")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, corpus_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        decontamination.item_digest("hit_items").alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    groups = simhash.near_groups(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


# Two regions of three racks with four shards each.
SHARDS = sharding.shard_tree(2, 3, 4)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    grown = sharding.shard_of(F.col("doc_id"), sharding.with_shard(SHARDS)).cast("int")
    return sharding.assign_shards(docs, SHARDS).withColumn("grown_shard", grown)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives every source its target weight."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "mix_shard")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = corpus_table(spark, base_dir, "documents")
    model = language_id.train(docs.where(~held_out(4, 2)), "text", "lang")
    found = language_id.identify(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from three quarters of them and of the labels."""
    docs, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    model = toxicity.train(docs.where(~held_out(4, 2)), labels.where(~held_out(4, 2)))
    found = toxicity.score(docs.select("doc_id", "text", held_out(4, 2).alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is accepted."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge(docs, corpus_table(spark, base_dir, "labels"))


def document_lm_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, by exact word counts and by a compact n-gram model."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text", held_out(5, 1).alias("held_out"))
    return bloom_lm.score_texts(docs)


def documents_without_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    # Whoever has the key can link surrogates to guesses of the original: a real run passes a secret one.
    return pii.replace_personal_data(docs, "example-key")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the bytes that they decode to.

    The vocabulary lies in the folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.encode(corpus_table(spark, base_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_pairs.decode(tokens, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.col("token_digest").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return collocations.collocations(corpus_table(spark, base_dir, "documents").select("text", "lang"))
