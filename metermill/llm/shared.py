"""Intermediate tables in the session's shared folder, connected components, and comparisons within large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder

#: About so many members of a large group are compared with all others first.
HUBS = 16


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps reread the files, so a lost executor costs no recomputation.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): one row (node, root) per linked node, root being the smallest.

    Alternates two steps until nothing changes: hang the larger neighbours of a
    node onto its smallest neighbour, then its smaller ones. Each pass is a
    grouped minimum and a join, and is stored before the next.
    """

    def hung(edges: DataFrame, both_ways: bool) -> DataFrame:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        sides = edges.union(edges.select("b", "a")) if both_ways else edges
        least = sides.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        joined = sides.join(least, "a")
        if both_ways:
            out = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            out = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        return out.where("a <> b").distinct()

    edges, before = links.select("a", "b").where("a <> b"), None
    while True:
        edges = store(hung(hung(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b").distinct().select("b", F.col("b").alias("_b"))
            )
        before = state


def connected_in_groups(members: DataFrame, values: DataFrame, compare: Callable, block: int) -> DataFrame:
    """Connected components (node, root) of the members of groups that ``compare`` finds alike, root being the smallest.

    ``members`` has (group, node), ``values`` has node and what ``compare`` needs. It
    gets whole units (column ``unit``) in ``mapInArrow`` and returns the links of a
    spanning forest of each, preferably links to members that come early in the unit.

    A group of up to ``block`` members is one unit. A larger one is cut into blocks,
    which some of its members, the hubs, all join. Mostly this connects the group, and
    each member was sent once. Where it doesn't, all members outside the group's
    largest connected part are compared with each other and with that part, again in
    blocks. Only pairs that are connected already are left out, so no link is lost.
    """
    # A number from 0 to 1 for each node. The lowest of a group are its hubs, and come first in every unit.
    place = F.shiftrightunsigned(F.xxhash64("node", F.lit("hub")), 11) / 2.0**53

    def compared(units: DataFrame) -> DataFrame:
        units = units.select("unit", "node").join(values, "node").repartition("unit").sortWithinPartitions("unit", place)
        return store(units.mapInArrow(compare, "a long, b long").distinct(), "group-links")

    def dealt(size: str) -> tuple[Column, Column]:
        """Number of blocks for ``size`` members, and the block of this one."""
        blocks = F.ceil(F.col(size) / F.lit(block)).cast("int")
        return blocks, F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")

    def numbers(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    sizes = members.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    sized = store(members.join(sizes, "group").select("group", "node", "members"), "members")
    blocks, own = dealt("members")
    is_hub = (blocks > 1) & (place * F.col("members") < HUBS)
    first = sized.select("group", "node", F.explode(F.when(is_hub, numbers(blocks)).otherwise(F.array(own))).alias("block"))
    connected = components(compared(first.select("node", F.xxhash64("group", "block").alias("unit"))))
    large = sized.where(F.col("members") > block)
    if large.isEmpty():
        return connected

    parts = large.join(connected, "node", "left").select("group", "node", "members", F.coalesce("root", "node").alias("root"))
    of_part = parts.groupBy("group", "root").agg(F.count("*").alias("n"), F.first("members").alias("members"))
    largest = of_part.groupBy("group", "members").agg(F.max(F.struct("n", "root")).alias("largest")).where("largest.n < members")
    largest = store(largest.select("group", F.col("largest.n").alias("inside"), (F.col("members") - F.col("largest.n")).alias("outside"), F.col("largest.root").alias("inside_root")), "unconnected")
    if largest.isEmpty():
        return connected

    (in_blocks, in_own), (out_blocks, out_own) = dealt("inside"), dealt("outside")
    unit = lambda kind, a, b: F.xxhash64("group", F.lit(kind), a, b)
    with_outside = F.transform(numbers(out_blocks), lambda k: unit("across", in_own, k))
    with_inside = F.transform(numbers(in_blocks), lambda k: unit("across", k, out_own))
    among_outside = F.transform(numbers(out_blocks), lambda k: unit("outside", F.least(out_own, k), F.greatest(out_own, k)))
    units = F.when(F.col("root") == F.col("inside_root"), with_outside).otherwise(F.concat(with_inside, among_outside))
    more = compared(parts.join(largest, "group").select("node", F.explode(units).alias("unit")))
    return components(connected.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
