"""Exact top-k search over sparse integer vectors.

Items and queries are cut into blocks and every query block meets every item
block once. In a pair of blocks the query rows are worked off term by term:
each term's postings, weighted by the query, are added to dense arrays of
scores. The best k of each pair are selected by partition and then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
QUERIES_AT_ONCE = 64


def _terms(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; what a shorter one lacks is zero."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, item_ids: np.ndarray, items: np.ndarray, k: int) -> pd.DataFrame:
    """The k best items of one block for each query: highest score, then smallest id, never the query itself."""
    order = np.argsort(item_ids, kind="stable")
    item_ids, postings = item_ids[order], np.ascontiguousarray(items[order].T)
    listed = [np.flatnonzero(p) for p in postings]
    distinct_ids, first = np.unique(item_ids, return_index=True)
    found = []
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        ids, some = query_ids[at:at + QUERIES_AT_ONCE], queries[at:at + QUERIES_AT_ONCE]
        scores = np.zeros((len(some), len(item_ids)), np.int64)
        for term, where in enumerate(listed):
            weights = postings[term, where]
            for q in np.flatnonzero(some[:, term]):
                if len(where) == len(item_ids):
                    scores[q] += some[q, term] * weights
                else:
                    scores[q, where] += some[q, term] * weights
        scores = np.maximum.reduceat(scores, first, axis=1) if len(first) < len(item_ids) else scores
        for q, row in zip(ids, scores):
            others = np.flatnonzero(distinct_ids != q)
            row = row[others]
            if len(row) > k:
                least = np.partition(row, len(row) - k)[len(row) - k]
                above, level = np.flatnonzero(row > least), np.flatnonzero(row == least)
                chosen = np.concatenate((above, level[:k - len(above)]))
            else:
                chosen = np.arange(len(row))
            found.append(pd.DataFrame({"query_id": q, "item_id": distinct_ids[others[chosen]], "score": row[chosen]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "item_id": [], "score": []}, dtype=np.int64)


def top_k(queries: DataFrame, items: DataFrame, k: int, row_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, item_id, score): the k items with the highest inner product for each query.

    Vectors are arrays of long; shorter ones count as ended by zeros. Ties go to the smaller id. An item with
    the query's own id is no candidate. Rows without id or vector take no part; empty tables give no rows.
    Repeated rows count once; of several vectors with one id, the best counts.
    A query has fewer than k rows if there are fewer candidates.
    """
    usable = f"{row_id} IS NOT NULL AND {vector} IS NOT NULL"
    queries = queries.where(usable).select(F.col(row_id).alias("id"), F.col(vector).alias("vector"))
    items = items.where(usable).select(F.col(row_id).alias("id"), F.col(vector).alias("vector"))
    n_items, n_queries = items.count(), queries.count()
    item_blocks, query_blocks = -(-n_items // ITEMS_PER_BLOCK) or 1, -(-n_queries // QUERIES_PER_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Each row once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        width = max((len(v) for side in (left, right) for v in side["vector"]), default=0)
        return best_of_block(left["id"].to_numpy(), _terms(left["vector"], width), right["id"].to_numpy(), _terms(right["vector"], width), k)

    keys = ["query_block", "item_block"]
    pairs = dealt(queries, "query_block", query_blocks, "item_block", item_blocks).groupBy(*keys).cogroup(
        dealt(items, "item_block", item_blocks, "query_block", query_blocks).groupBy(*keys))
    best = pairs.applyInPandas(pair, "query_id long, item_id long, score long")
    best = best.groupBy("query_id", "item_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "item_id", "score")


def quantised(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vector`` as floor(scale * x) per component; vectors that are NULL or have a NULL or non-finite component are left out."""
    x = F.transform(vector, lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return table.where(F.col(vector).isNotNull() & ~odd).withColumn(vector, F.transform(x, lambda v: F.floor(v * scale)))
