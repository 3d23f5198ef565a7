"""Weighted placement of keys on shards through a tree of regions and racks.

At every level a key draws one value per child from a hash of (key, child) and follows the
child with the best draw. A draw's chance is proportional to the child's weight, and it
depends on that child alone, so changing one weight moves keys only into or out of that
child's subtree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf. ``number`` is the shard's number in the results; ``weight`` its capacity."""

    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class Group:
    """A region (children are racks) or a rack (children are shards)."""

    number: int
    children: tuple

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> tuple[Group, ...]:
    """Regions of equal racks of equally heavy shards, numbered from 0."""
    racks = [
        Group(number, tuple(Shard(s) for s in range(first, min(first + per_rack, shards))))
        for number, first in enumerate(range(0, shards, per_rack))
    ]
    return tuple(
        Group(number, tuple(racks[first : first + racks_per_region]))
        for number, first in enumerate(range(0, len(racks), racks_per_region))
    )


def with_new_shard(tree: tuple[Group, ...], weight: float = 1.0) -> tuple[Group, ...]:
    """The tree with one more shard in a region of its own.

    No existing subtree changes its weight, so keys move only onto the new shard.
    """
    shards = [shard.number for region in tree for rack in region.children for shard in rack.children]
    racks = [rack.number for region in tree for rack in region.children]
    rack = Group(max(racks) + 1, (Shard(max(shards) + 1, weight),))
    return (*tree, Group(max(region.number for region in tree) + 1, (rack,)))


def _children(groups: tuple) -> Column:
    return F.array(*(F.struct(F.lit(g.number).alias("number"), F.lit(float(g.weight)).alias("weight")) for g in groups))


def _drawn(children: Column, level: str, keys: list[str]) -> Column:
    """Number of the child with the smallest exponential draw of its weight's rate."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*keys, F.lit(level), child["number"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("at"), child["number"].alias("number"))

    return F.array_min(F.transform(children, draw))["number"]


def tree_shard(keys: list[str], tree: tuple[Group, ...]) -> Column:
    """Shard number (int) of a row from its key columns and the tree alone.

    A NULL key is a value like any other: all its rows go to one shard. Rows with equal
    keys always share a shard.
    """
    racks = [rack for region in tree for rack in region.children]
    region = _drawn(_children(tree), "region", keys)
    regions = F.create_map(*(x for r in tree for x in (F.lit(r.number), _children(r.children))))
    rack = _drawn(regions[region], "rack", keys)
    shards = F.create_map(*(x for r in racks for x in (F.lit(r.number), _children(r.children))))
    return _drawn(shards[rack], "shard", keys).cast("int")
