"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

The leaves of each source, by document id, are joined into a tree of runs of three, and the roots
of all sources likewise into one.  Digests travel as in time-forward processing: a node sends its
digest to its parent's label, and a priority queue ordered by label hands a node all its inputs
when its turn comes.  A task sweeps a block of the leaves, seven levels high.  What goes beyond a
block waits in a stored table, which is the part of the queue outside memory, and Spark deals it to
the blocks above.  A second sweep runs backwards, from the root to the leaves: each node hands its
children the rest of their proof.  A large source has many blocks, so no task holds it whole.

A proof is a text: the digests of one run after the other up to the root, separated by blanks, with
``*`` for the node whose parent comes next.  ``folded_root`` follows it up from any leaf digest.

Rows without a source or an id come first.  Rows that repeat an id are leaves of their own, by
digest.  A lone leaf is its own root, and an empty table has no rows.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tianguis.llm.tables import in_order, partition_of, small
from tianguis.session import stored

RUN = 3
HEIGHT = 7  # levels that one task sweeps
BLOCK = RUN ** HEIGHT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf(*fields: Column | str) -> Column:
    """Digest of a row's values: ``-`` for a null, else length in bytes, colon and value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.translate(proof, "* ", ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and a proof."""
    return F.aggregate(F.array_remove(F.split(proof, " "), ""), leaf,
                       lambda digest, run: F.sha2(F.replace(run, F.lit("*"), digest), 256))


def height(nodes: int) -> int:
    """Levels above ``nodes`` siblings up to their root, or up to the edge of a block."""
    levels = 0
    while nodes > 1 and levels < HEIGHT:
        nodes = -(-nodes // RUN)
        levels += 1
    return levels


def sweep_up(digests: list[str], levels: int) -> list[list[str]]:
    """The digests of every level above a row of nodes, that row first.

    A message is the label of the node that it goes to (level and place), the sender's place and a digest.
    """
    queue = [(0, i, 0, d) for i, d in enumerate(digests)]
    nodes: list[list[str]] = [[] for _ in range(levels + 1)]
    while queue:
        level, place = queue[0][:2]
        inputs = []
        while queue and queue[0][:2] == (level, place):
            inputs.append(heappop(queue)[3])
        digest = sha256("".join(inputs).encode()).hexdigest() if level else inputs[0]
        nodes[level].append(digest)
        if level < levels:
            heappush(queue, (level + 1, place // RUN, place % RUN, digest))
    return nodes


def sweep_down(nodes: list[list[str]], above: str) -> list[str]:
    """The proof of every node of the lowest level; ``above`` is the proof of the highest one."""
    proofs = [above]
    for level in reversed(nodes[:-1]):
        runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
        proofs = [f"{''.join(run[:k])}*{''.join(run[k + 1:])} {proof}"
                  for run, proof in zip(runs, proofs, strict=True) for k in range(len(run))]
    return proofs


def _block_above(block: pa.Table) -> pa.Table:
    """The node above a block: its tree, number, siblings and digest."""
    block = block.sort_by("number")
    siblings = block["siblings"][0].as_py()
    top = sweep_up(block["digest"].to_pylist(), height(siblings))[-1][0]
    return pa.table({"tree": block["tree"][:1], "number": pa.array([block["number"][0].as_py() // BLOCK], pa.int64()),
                     "siblings": pa.array([-(-siblings // BLOCK)], pa.int64()), "digest": [top]})


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """The nodes of a block with their proofs, given that of the node above."""
    block = block.sort_by("number")
    nodes = sweep_up(block["digest"].to_pylist(), height(block["siblings"][0].as_py()))
    proofs = sweep_down(nodes, above["proof"][0].as_py())
    return block.append_column("proof", pa.array(proofs, pa.string()))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``number``, their place in their ``tree`` by ``order``, and ``siblings``, how many it has."""
    ordered = in_order(rows, "tree", *order).withColumn("part", partition_of("at"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("tree")).alias("siblings"))
    return ordered.join(small(stored(pieces, "pieces"), 1_000_000), ["tree", "part"]) \
        .withColumn("number", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before")


def _trees(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, and the stored nodes above their blocks, up to one root for each tree."""
    levels = [leaves]
    most = leaves.agg(F.max("siblings")).first()[0] or 1
    while most > 1 or len(levels) == 1:
        blocks = levels[-1].select("tree", "number", "siblings", "digest").groupBy("tree", F.floor(F.col("number") / BLOCK))
        levels.append(stored(blocks.applyInArrow(_block_above, "tree string, number long, siblings long, digest string"),
                             "nodes"))
        most = -(-most // BLOCK)
    return levels


def _with_proofs(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The leaves of ``_trees`` with ``proof``; ``proofs`` has the proof of every root by ``tree`` and ``number``."""
    for nodes in reversed(levels[:-1]):
        schema = T.StructType([*nodes.schema, T.StructField("proof", T.StringType())])
        proofs = nodes.groupBy("tree", F.floor(F.col("number") / BLOCK)).cogroup(
            proofs.select("tree", "number", "proof").groupBy("tree", "number")).applyInArrow(
            _block_proofs, schema)
    return proofs


def manifest(rows: DataFrame) -> DataFrame:
    """``rows`` with ``subroot``, the root of their source, ``root``, that of the dataset, and ``proof``.

    ``rows`` has ``doc_id``, ``source`` and ``leaf``, and should have no wide columns, which would be shuffled.
    """
    rows = stored(rows.drop("subroot", "root", "proof"), "leaves")
    # Null comes before every source, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = _numbered(rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row")),
                       "doc_id", "digest").drop("doc_id")
    sources = _trees(leaves)
    subroots = _numbered(sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "source")
    top = _trees(subroots)
    root = top[-1].first()
    whole = stored(_with_proofs(top, top[-1].withColumn("proof", F.lit(""))).select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("number"), "proof", F.col("digest").alias("subroot")), "subroots")
    proven = _with_proofs(sources, whole).select("tree", "row", "proof")
    return proven.join(small(whole.select("tree", "subroot"), 100_000), "tree") \
        .select("row.*", "subroot", F.lit(root and root["digest"]).alias("root"), "proof")
