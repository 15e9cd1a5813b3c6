"""Documents in blocks, so that what a block asks of a corpus-wide table is asked once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK_BYTES = 16 << 20


def in_blocks(docs: DataFrame, row_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` dealt by ``_block``, a hash of id and text, with about ``block_bytes`` of text in each block."""
    held = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = 1 + held // block_bytes
    return docs.withColumn("_block", F.pmod(F.xxhash64(row_id, text), F.lit(n)).cast("int")).repartition(n, "_block")
