"""A Merkle tree over a dataset, and the proof of every row.

Rows are the leaves of one tree per group; the groups' roots are the leaves
of the tree above them.  A node is the hash of up to three children.  The
trees are built six levels at a time: the rows of up to 729 neighbouring nodes
meet in one group, and each node is stored with the siblings on its way up and
a link to the node above.

A recursive query then climbs from every leaf to the root.  It appends the
siblings to the leaf's proof and folds a possibly changed leaf into the root
that it would give.  Near the root all leaves need the same few nodes, so each
of these is stored once for every block of leaves below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlab.operators.numbering import number_rows
from basketlab.session import stored

CHILDREN = 3
TIER_LEVELS = 6
TIER = CHILDREN**TIER_LEVELS
# Leaves that share one stored copy of a node above them.
LEAVES_PER_COPY = 1 << 14
# Nodes are numbered by their first leaf and their tier.
MAX_TIERS = 64

CLIMB = """
WITH RECURSIVE climb (id, leaf, block, parent, top, proof, folded) AS (
    SELECT row.id, hash, block, parent, top,
           unhex(aggregate(path, '', (s, p) -> concat(s, p.left, p.right))),
           aggregate(path, coalesce(row.changed, hash), (h, p) -> sha2(concat(p.left, h, p.right), 256))
    FROM {leaves}
    UNION ALL
    SELECT c.id, c.leaf, c.block, n.parent, coalesce(c.top, n.top),
           concat(c.proof, unhex(aggregate(n.path, '', (s, p) -> concat(s, p.left, p.right)))),
           aggregate(n.path, c.folded, (h, p) -> sha2(concat(p.left, h, p.right), 256))
    FROM climb c JOIN {nodes} n ON c.parent = n.id AND c.block = n.block
)
SELECT id, leaf, top AS subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE parent IS NULL
"""


def field_text(value: Column) -> Column:
    """A value with its length in bytes, so that neighbouring values cannot run together; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(values: list[Column]) -> Column:
    """Lowercase hex SHA-256 of a row's values."""
    return F.sha2(F.concat(*[field_text(v) for v in values]).cast("binary"), 256)


def _parents(hashes: Column) -> Column:
    """Hashes of every three consecutive nodes; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(hashes, i * CHILDREN + 1, F.lit(CHILDREN)), "").cast("binary"), 256))


def _tier(nodes: DataFrame, tier: int, last: bool) -> tuple[DataFrame, DataFrame]:
    """Build up to six levels above ``nodes``: their rows with the way up, and the nodes on top.

    ``nodes`` has ``(tree, place, size, id, first, last, hash, top, row)``, ``place`` counting
    from 0 to ``size - 1`` in each tree.  With ``last`` the tree's root ends the climb.
    """
    kids = F.sort_array(F.collect_list(F.struct("place", "id", "first", "last", "hash", "top", "row"))).alias("kids")
    group = F.floor(F.col("place") / TIER).alias("group")
    runs = nodes.groupBy("tree", group).agg(kids, F.first("size").alias("size"))
    runs = runs.withColumn("l0", F.transform("kids", lambda k: k["hash"]))
    levels = F.lit(0)
    for n in range(TIER_LEVELS):
        levels = levels + (F.col("size") > CHILDREN**n).cast("int")
    runs = stored(runs.withColumn("levels", levels), "merkle_runs")
    for n in range(TIER_LEVELS):
        runs = runs.withColumn(f"l{n + 1}", F.when(F.col("levels") > n, _parents(F.col(f"l{n}"))).otherwise(F.col(f"l{n}")))
    top = F.col(f"l{TIER_LEVELS}")[0].alias("hash")
    parent = F.col("kids")[0]["first"] * MAX_TIERS + tier + 1

    def path(i: Column) -> Column:
        """Siblings before and after the way up from child ``i``, level by level."""
        steps = []
        for n in range(TIER_LEVELS):
            at = F.floor(i / CHILDREN**n).cast("int")
            run = at - at % CHILDREN
            steps.append(
                F.struct(
                    F.array_join(F.slice(f"l{n}", run + 1, at - run), "").alias("left"),
                    F.array_join(F.slice(f"l{n}", at + 2, run + CHILDREN - 1 - at), "").alias("right"),
                )
            )
        return F.slice(F.array(*steps), F.lit(1), F.col("levels"))

    ended = F.lit(last) & (F.col("size") <= TIER)
    linked = F.transform(
        "kids",
        lambda k, i: F.struct(
            k["id"].alias("id"), k["first"].alias("first"), k["last"].alias("last"), k["hash"].alias("hash"), k["top"].alias("top"),
            k["row"].alias("row"), F.when(~ended, parent).alias("parent"), path(i).alias("path"),
        ),
    )
    above = runs.select(
        "tree", F.col("group").alias("place"), F.ceil(F.col("size") / TIER).alias("size"), parent.alias("id"),
        F.col("kids")[0]["first"].alias("first"), F.element_at("kids", -1)["last"].alias("last"), top,
        F.lit(None).cast("string").alias("top"), F.lit(None).cast(nodes.schema["row"].dataType).alias("row"),
    )
    return runs.select(F.inline(linked)), above


def prove_rows(rows: DataFrame, id_col: str, group_col: str, hash_col: str = "hash", changed_col: str = "changed") -> DataFrame:
    """Build the tree over ``rows`` and prove every row against it.

    ``hash_col`` is a row's hash as stored in the tree, ``changed_col`` its hash
    today or NULL if it is unchanged.  Leaves of a group ascend by ``id_col``, then
    by hash; groups ascend by ``group_col``; NULL comes first in both.  Returns
    ``(<id_col>, leaf, subroot, root, proof_sha256, folded_root, verified)`` per row:
    ``subroot`` is the root of the row's group, ``proof_sha256`` the hash of all
    siblings from leaf to root, ``folded_root`` the root that today's hash gives with
    them, and ``verified`` whether that is the root.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    leaves = stored(
        rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.col(hash_col).alias("hash"), F.col(changed_col).alias("changed")),
        "merkle_leaves",
    )
    numbered = stored(number_rows(leaves, [F.col("group"), F.col("id"), F.col("hash")], "first", 0, "bigint"), "merkle_leaves")
    groups = stored(numbered.groupBy("group").agg(F.min("first").alias("start"), F.count("*").alias("size")), "merkle_groups")
    groups = stored(number_rows(groups, [F.col("start")], "tree", 0, "bigint"), "merkle_groups")
    trees, largest = groups.agg(F.count("*"), F.max("size")).first()
    known = groups.withColumnRenamed("group", "_group")
    nodes = numbered.join(known, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("first") - F.col("start")).alias("place"), "size", (F.col("first") * MAX_TIERS).alias("id"),
        "first", F.col("first").alias("last"), "hash", F.lit(None).cast("string").alias("top"), F.struct("id", "changed").alias("row"),
    )
    linked, roots, tier = [], [], 0
    while (largest or 0) > 1:
        roots.append(nodes.where("size = 1"))
        found, nodes = _tier(nodes.where("size > 1"), tier, last=False)
        linked.append(found)
        largest, tier = -(-largest // TIER), tier + 1
    nodes = nodes.where("size = 1")
    for finished in roots:
        nodes = nodes.unionByName(finished)
    nodes = nodes.select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("bigint").alias("size"), "id", "first", "last", "hash",
        F.col("hash").alias("top"), "row",
    )
    while True:
        found, nodes = _tier(nodes, tier, last=True)
        linked.append(found)
        if trees <= TIER:
            break
        trees, tier = -(-trees // TIER), tier + 1
    # The first tier holds leaves only; leaves that are alone in their group join a later one.
    inner, start = linked[0].limit(0), linked[0]
    for more in linked[1:]:
        more = stored(more, "merkle_nodes")
        inner, start = inner.unionByName(more.where("row is null")), start.unionByName(more.where("row is not null"))
    block = F.floor(F.col("first") / LEAVES_PER_COPY)
    start = start.withColumn("block", block)
    copies = F.explode(F.sequence(block, F.floor(F.col("last") / LEAVES_PER_COPY)))
    above = stored(inner.select("id", "parent", "path", "top", copies.alias("block")), "merkle_nodes")
    root = nodes.first()
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    # The climb has several rows per leaf, and its limit is read when it runs.
    spark.conf.set(limit, "-1")
    try:
        proved = stored(spark.sql(CLIMB, leaves=start, nodes=above), "merkle_proofs")
    finally:
        spark.conf.set(limit, before) if before else spark.conf.unset(limit)
    whole = F.lit(root["hash"] if root else None).cast("string")
    return proved.select(
        F.col("id").alias(id_col), "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified")
    )
