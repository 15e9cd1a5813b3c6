"""Sharding by a hierarchical weighted hash tree.

A row descends from region to rack to shard. At each level every child draws a
hash of the row's key, scaled by the child's weight, and the best draw wins. A
child's weight changes only its own draws, so rows move only into or out of the
subtree whose weight changed. Added shards form a region of their own; then the
only rows that move are those that the new shard takes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from givingpanels.llm.numbering import running_total
from givingpanels.llm.storage import without


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. The name goes into its draws; a shard also has a number."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """An even tree; shards are numbered from 0 in order."""
    numbers = iter(range(regions * racks * shards))
    return Node("all", tuple(
        Node(f"region{r}", tuple(
            Node(f"region{r}/rack{k}", tuple(Node(f"shard{n}", shard=n) for n in (next(numbers) for _ in range(shards))))
            for k in range(racks)))
        for r in range(regions)))


def with_shard(tree: Node, weight: float = 1.0) -> Node:
    """``tree`` and one more shard, in a region of its own."""
    number = 1 + max(_shards(tree))
    return Node(tree.name, (*tree.children, Node(f"region-of-shard{number}", (
        Node(f"rack-of-shard{number}", (Node(f"shard{number}", shard=number, own_weight=weight),)),))))


def _shards(node: Node) -> list[int]:
    return [node.shard] if not node.children else [s for c in node.children for s in _shards(c)]


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that the key descends to. Equal keys (NULL is one) share a shard."""
    if not tree.children:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])

    def draw(child: Node) -> Column:
        # Uniform in (0, 1); -ln(u) / weight is smallest for a child in proportion to its weight.
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11) + 0.5) / float(1 << 53)
        return -F.ln(u) / F.lit(float(child.weight))

    best = F.array_min(F.array(*[F.struct(draw(c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(tree.children)]))
    return F.element_at(F.transform(F.array(best["child"]), lambda chosen: _descend(key, tree, chosen)), 1)


def _descend(key: Column, tree: Node, chosen: Column) -> Column:
    here = F.when(chosen == 0, shard_of(key, tree.children[0]))
    for i, child in enumerate(tree.children[1:], 1):
        here = here.when(chosen == i, shard_of(key, child))
    return here


def assign_shards(docs: DataFrame, tree: Node, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard (gapless from 0).

    The key alone decides the shard: rows with equal keys, or with none, share one. Columns of ``docs``
    named shard or slot are replaced. An empty table stays empty.
    """
    placed = without(docs, "shard", "slot").withColumn("shard", shard_of(F.col(key), tree).cast("int"))
    return running_total(placed, ["shard"], F.xxhash64(F.lit("slot"), F.col(key)), F.lit(1), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, each with files of rows in no fixed order."""
    sharded.write.partitionBy("shard").parquet(path)
