"""Groups of users tied together by shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adquality.operators.rules import flag_blocked
from adquality.session import saved


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the least of each node's others and the node itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("_node"), F.least("node", "least").alias("least"))
    return links.join(least, F.col("node") == F.col("_node")).drop("_node")


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, from ``links`` (node, root).

    Each round ties a node's larger neighbours to its least one, then its smaller
    neighbours too; the number of rounds grows with the logarithm of the longest
    path. Every round is written to the shared folder, so plans stay short.
    Nodes without links don't appear, and roots point to themselves.
    """
    stars = saved(links.where("node != root").selectExpr("greatest(node, root) node", "least(node, root) root").distinct(), job)
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).head()
        if now == state:
            break
        state = now
        both = stars.select("node", F.col("root").alias("other")).union(stars.select("root", "node"))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _with_least(large.where("node != other").distinct())
        tied = small.select("node", F.col("least").alias("root")).union(
            small.where("other != least").select("other", "least")
        )
        stars = saved(tied.where("node != root").distinct(), job)
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def linked_users(clicks: DataFrame, displays: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Each user's group, its users and addresses, and whether one of those is listed.

    Users of one address, in clicks or displays, belong together, and so do users
    linked through others. Every user of an address is tied to the least of them,
    so a shared address makes as many links as it has users, not pairs.
    """
    seen = clicks.select("uid", "ip").unionByName(displays.select("uid", "ip"))
    seen = saved(seen.where(F.col("uid").isNotNull() & F.col("ip").isNotNull()).distinct(), "linked_users")
    addresses = seen.groupBy("ip").agg(F.min("uid").alias("root"))
    links = seen.join(addresses, "ip").select(F.col("uid").alias("node"), "root")
    roots = connected_components(links, "linked_users").select(F.col("node").alias("uid"), F.col("root").alias("group_id"))
    users = seen.select("uid").distinct().join(roots, "uid", "left")
    users = users.select("uid", F.coalesce("group_id", "uid").alias("group_id"))
    owned = flag_blocked(addresses.withColumnRenamed("root", "uid").join(users, "uid"), blocklist, "listed")
    ips = owned.groupBy("group_id").agg(F.count("*").alias("group_ips"), F.max("listed").alias("listed"))
    sizes = users.groupBy("group_id").agg(F.count("*").alias("group_users"))
    return users.join(sizes.join(ips, "group_id"), "group_id").select("uid", "group_id", "group_users", "group_ips", "listed")
