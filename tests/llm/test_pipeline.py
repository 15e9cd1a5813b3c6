"""Every stage of the corpus pipeline on small made-up rows: what stays, and odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

PASSAGE = "seven green boats left the old harbour before sunrise on monday morning"
COLUMNS = "doc_id long, text string, lang string, source string, score string, taken string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up tables; the benchmark has an item of one frequent word."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [f"the weather in town {i} was fine and yes the market of street {i * 7} stayed open until evening {i * 3}" for i in range(60)]
    texts += [texts[0], texts[0], f"so {PASSAGE} they say", None, "", "yes " * 3000]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", "own", None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "yes yes", None, None, None, None)]
    tables = {"documents": spark.createDataFrame(rows, COLUMNS),
              "benchmark": spark.createDataFrame([(1, "Yes"), (2, PASSAGE), (None, None)], "item_id long, text string"),
              "labels": spark.createDataFrame([(i, 1, 0) for i in range(60)] + [(None, None, None)], "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def test_stages_keep_columns_and_stand_empty_tables(spark, corpus, documents):
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, documents, corpus)
        assert stage(spark, documents.limit(0), corpus).count() == 0, name
        if stage is not corpus_pipeline.deal_to_shards:
            assert kept.dtypes == documents.dtypes, name
            assert kept.exceptAll(kept.limit(0)).select(*documents.columns).distinct().join(documents, "doc_id", "left_anti").where("doc_id IS NOT NULL").count() == 0


def test_one_document_of_each_group_of_copies_stays(spark, corpus, documents):
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, documents, corpus).collect()]
    assert 0 in kept and not {60, 61} & set(kept) and kept.count(5) == 1


def test_only_real_passages_count_as_contamination(spark, corpus, documents):
    kept = corpus_pipeline.keep_uncontaminated(spark, documents, corpus)
    assert documents.exceptAll(kept).select("doc_id").collect() == [(62,)]


def test_trusted_documents_stay(spark, corpus, documents):
    kept = {r.doc_id for r in corpus_pipeline.keep_fluent(spark, documents, corpus).collect()}
    assert len(kept & set(range(60))) >= 54


def test_mix_repeats_whole_documents(spark, corpus, documents):
    mixed = corpus_pipeline.mix_to_weights(spark, documents, corpus)
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 6
    assert mixed.join(documents, "doc_id", "left_anti").where("doc_id IS NOT NULL").isEmpty()


def test_every_document_gets_a_shard(spark, corpus, documents):
    dealt = corpus_pipeline.deal_to_shards(spark, documents, corpus)
    assert dealt.count() == documents.count() and dealt.where("shard IS NULL OR slot IS NULL").isEmpty()
