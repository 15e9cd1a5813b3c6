"""From raw documents to training shards, stage by stage.

Each stage takes (spark, docs, sf_dir), docs being what the stage before kept,
and returns a DataFrame. ``run`` writes every result as Parquet and reads it
again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givingpanels.llm import decontamination, mixing, quality, sharding, simhash
from givingpanels.llm.queries import SHARDS, corpus_table
from givingpanels.llm.storage import apart, back, stored


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is no higher than trusted text in their language allows."""
    rows, names = apart(docs)
    labels = corpus_table(spark, sf_dir, "labels").select(F.col("doc_id").alias(names["doc_id"]), "quality")
    judged = quality.judge(rows, labels, row_id=names["doc_id"], text=names["text"], lang=names["lang"], keep_text=True)
    return back(judged.where("accepted"), names)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    rows, names = apart(docs)
    row_id, text = names["doc_id"], names["text"]
    # Rows that agree in all columns are one document.
    identity = F.xxhash64(*rows.columns)
    groups = simhash.near_groups(rows.select(row_id, text, identity.alias("_row")), row_id, text)
    first = F.min(F.struct(F.col(row_id).isNull(), row_id, "_row"))["_row"].alias("_row")
    kept = stored(groups.groupBy("group_fingerprint").agg(first).select("_row"), "kept")
    return back(rows.withColumn("_row", identity).join(kept, "_row", "left_semi").dropDuplicates(["_row"]), names)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark.

    Items shorter than a window, such as "Yes", are in too many clean documents to tell anything.
    """
    rows, names = apart(docs)
    benchmark = corpus_table(spark, sf_dir, "benchmark")
    found = decontamination.find_contamination(rows, benchmark, text=names["text"], shortest=decontamination.WINDOW_WORDS)
    return back(found.where("n_hit = 0"), names)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that each source has its target weight."""
    rows, names = apart(docs)
    identity = F.xxhash64(*rows.columns)
    sizes = rows.select(names["doc_id"], names["source"], identity.alias("_row"), mixing.count_words(F.col(names["text"])).alias("size"))
    mixed = mixing.mix_sources(stored(sizes, "sizes"), source=names["source"], row_id="_row")
    # Whole documents only: the last one of a quota is rounded. Those without words take no room and stay.
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    taken = mixed.groupBy("_row").agg(F.max(copies).alias("_copies")).where("_copies > 0")
    repeated = rows.withColumn("_row", identity).join(taken, "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return back(repeated, names)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its shard and its slot there."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_fluent),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
