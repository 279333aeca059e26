"""Manifest of a corpus as a Merkle tree, with a proof for every document.

Documents are the leaves. Those of one group (a language, say) form a tree of their own, in order
of their ids; the groups' roots form the tree on top. A change of any byte changes the root, and a
document's proof, the hashes beside its way up, shows without the other documents whether the
document belongs to a given root.

Blocks of neighbouring leaves are hashed on their own. Then the blocks exchange their hashes in
rounds, as in a butterfly network: a block that knows the root of its aligned run of 8^k blocks
hears from its counterparts in the seven runs beside it, and all of them compute the root of the
8^(k+1) blocks. After the last round every block knows all hashes that its proofs need, and
nothing has to be sent back down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesift.llm.texts import broadcast_small
from lakesift.session import stored

FANOUT = 8
# Levels of the tree inside a block, so a block has at most FANOUT**BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; NULL as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _parents(nodes: Column) -> Column:
    """Hashes of every run of FANOUT nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(F.slice(nodes, i * FANOUT + 1, FANOUT)), 256))


def _beside(nodes: Column, at: Column) -> Column:
    """The hashes before and after a node within its run."""
    place = at % FANOUT
    return F.struct(_joined(F.slice(nodes, at - place + 1, place)).alias("before"),
                    _joined(F.slice(nodes, at + 2, FANOUT - 1 - place)).alias("after"))


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Number the rows of each group from 0 (``at``) and count them (``total``).

    Rows are sorted over range partitions; only the number of rows of each partition is summed up.
    """
    keys = [F.asc_nulls_first(c) for c in (group, *order)]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("row", F.monotonically_increasing_id()), "numbered")
    runs = placed.groupBy(F.col(group).alias("of"), F.shiftright("row", 33).alias("part")).agg(
        F.min("row").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.select("of", "part", (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias(
        "shift"), F.sum("size").over(whole).alias("total")), "runs")
    same = F.col(group).eqNullSafe(F.col("of")) & (F.shiftright("row", 33) == F.col("part"))
    return placed.join(broadcast_small(runs), same).withColumn("at", F.col("row") + F.col("shift")).drop(
        "of", "part", "row", "shift")


def _exchange(nodes: DataFrame, tree: str) -> DataFrame:
    """Let the nodes of each tree learn its root and what lies beside their way up to it.

    ``nodes`` has ``at`` (0 to ``total`` - 1 within the tree), ``total`` and ``node``. In the result
    ``node`` is the tree's root and ``path`` the hashes beside the way, lowest first. The last run
    may have fewer members than the runs beside it; its members then speak on several lanes.
    """
    nodes = nodes.withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    widest, span = nodes.agg(F.max("total")).first()[0] or 0, 1
    while span < widest:
        subtree, offset = F.floor(F.col("at") / span), F.col("at") % span
        members = F.least(F.lit(span).cast("bigint"), F.col("total") - subtree * span)
        unfinished = F.col("total") > span
        lanes = F.when(unfinished, F.sequence(offset, F.lit(span - 1).cast("bigint"), members)).otherwise(F.array(offset))
        sent = nodes.withColumn("subtree", subtree).withColumn("lane", F.explode(lanes)).withColumn(
            "run", F.floor(F.col("subtree") / FANOUT))
        heard = F.array_sort(F.collect_list(F.struct("subtree", "node")).over(Window.partitionBy(tree, "run", "lane")))
        sent = sent.withColumn("heard", heard).where(F.col("lane") == offset)
        hashes = F.transform("heard", lambda x: x["node"])
        nodes = stored(sent.select(
            tree, "at", "total", F.when(unfinished, F.sha2(_joined(hashes), 256)).otherwise(F.col("node")).alias("node"),
            F.when(unfinished, F.concat("path", F.array(_beside(hashes, (F.col("subtree") % FANOUT).cast("int")))))
            .otherwise(F.col("path")).alias("path")), "tree-nodes")
        span *= FANOUT
    return nodes


def build_manifest(docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, id_col: str = "doc_id",
                   group_col: str = "lang", received: Mapping[str, str] | None = None) -> DataFrame:
    """Hash a table of documents into one root and prove every document.

    Returns the id, ``leaf`` (``row_hash`` of ``columns``), ``subroot`` (root of the document's
    group), ``root`` and ``proof``: for each level up to the root the joined hashes ``before`` and
    ``after`` the node, empty where there are none. ``received`` names columns that hold values as they
    arrived elsewhere, by the column that they are copies of; ``received_leaf`` is the row's hash
    with them.

    Groups are ordered by name, NULL first, their documents by id, NULL first, then by leaf. NULL
    values, empty texts and repeated rows are leaves like any other; a table without rows gives none.
    """
    received = received or {}
    leaves = stored(docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_hash(columns).alias("leaf"),
        row_hash([received.get(c, c) for c in columns]).alias("received_leaf")), "leaves")
    size = FANOUT**BLOCK_LEVELS
    numbered = _numbered(leaves, "group", ["id", "leaf"])
    blocks = numbered.groupBy("group", "total", F.floor(F.col("at") / size).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "id", "leaf", "received_leaf"))).alias("rows"))
    blocks = blocks.withColumn("level0", F.transform("rows", lambda r: r["leaf"]))
    for k in range(BLOCK_LEVELS):
        below = F.col(f"level{k}")
        # A tree ends where one node is left.
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > FANOUT**k, _parents(below)).otherwise(below))
    blocks = stored(blocks, "blocks")

    tops = _exchange(blocks.select(
        "group", F.col("block").alias("at"), F.ceil(F.col("total") / size).alias("total"),
        F.get(f"level{BLOCK_LEVELS}", F.lit(0)).alias("node")), "group")
    groups = tops.where("at = 0").select(F.lit(0).alias("corpus"), "group", F.col("node").alias("subroot"))
    groups = _numbered(groups, "corpus", ["group"]).withColumn("node", F.col("subroot"))
    names = stored(groups.select("at", "group", "subroot"), "groups")
    roots = _exchange(groups.select("corpus", "at", "total", "node"), "corpus").join(names, "at").select(
        F.col("group").alias("of_group"), "subroot", F.col("node").alias("root"), F.col("path").alias("group_path"))
    tops = stored(tops.select("group", "at", "path").join(broadcast_small(stored(roots, "roots")), F.col("group").eqNullSafe(
        F.col("of_group"))).select("of_group", "at", "subroot", "root", F.concat("path", "group_path").alias("path")), "paths")

    def proof(place: Column) -> Column:
        inside = [F.when(F.col("total") > FANOUT**k, _beside(F.col(f"level{k}"), F.floor(place / FANOUT**k).cast("int")))
                  for k in range(BLOCK_LEVELS)]
        return F.concat(F.array_compact(F.array(*inside)), "path")

    with_paths = blocks.join(broadcast_small(tops), F.col("group").eqNullSafe(F.col("of_group")) & (
        F.col("block") == F.col("at")))
    proved = F.transform("rows", lambda r, i: F.struct(
        r["id"].alias(id_col), r["leaf"].alias("leaf"), F.col("subroot"), F.col("root"), proof(i).alias("proof"),
        r["received_leaf"].alias("received_leaf")))
    result = with_paths.select(F.inline(proved))
    return result if received else result.drop("received_leaf")


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, beside: F.sha2(
        F.concat(beside["before"], node, beside["after"]), 256))


def verify_received(docs: DataFrame, received: Mapping[str, str], columns: Sequence[str] = DOCUMENT_COLUMNS,
                    id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """Tell for every document whether the values received elsewhere are those of the manifest.

    Returns the id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the proof's hashes),
    ``folded_root`` (where the received values lead) and ``verified``, whether that is the root.
    """
    rows = build_manifest(docs, columns, id_col, group_col, received).withColumn(
        "folded_root", folded("received_leaf", "proof"))
    hashes = F.transform("proof", lambda beside: F.concat(beside["before"], beside["after"]))
    return rows.select(id_col, "leaf", "subroot", "root", F.sha2(_joined(hashes), 256).alias("proof_sha256"),
                       "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
