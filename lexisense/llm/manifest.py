"""A signed-off dataset: one root checksum over all rows, and for each row a witness.

Rows are leaves of a hash tree for each group; the groups' roots are leaves of one more
tree. Three consecutive nodes make a node of the next level; the last run of a level
may be shorter. A row's witness lists, level by level, the nodes beside it, so anybody
who knows the root can check the row without the others.

The leaves of a group are cut into aligned blocks. Each block appends its leaves one by
one: a leaf joins the open subtree at its end, and whenever a run of siblings is
complete, the witnesses below them grow by one step. The blocks' roots are then appended
in the same way, until one node is left, and their witnesses continue those below.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexisense.llm.numbering import cell_starts, group_key, number_rows
from lexisense.llm.tables import read_documents
from lexisense.session import cut_lineage

ARITY = 3
# A block folds so many levels of the tree.
BLOCK_LEVELS = 6
# A step of a witness: the nodes to the left and to the right, joined.
WITNESS = "array<struct<left string, right string>>"
_WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


class OpenSubtrees:
    """Appends nodes in order; ``witnesses`` has the steps of each one so far."""

    def __init__(self, levels: int) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        # At each level the complete subtrees of the open run, with the witnesses below them.
        self._open: list[list[tuple[str, list[list[tuple[str, str]]]]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> None:
        witness: list[tuple[str, str]] = []
        self.witnesses.append(witness)
        self._complete(0, digest, [witness])

    def finish(self) -> str:
        """Close all open runs; returns the root."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._close(level)
        return self._open[-1][0][0]

    def _complete(self, level: int, digest: str, below: list[list[tuple[str, str]]]) -> None:
        self._open[level].append((digest, below))
        if len(self._open[level]) == ARITY and level < len(self._open) - 1:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._open[level] = self._open[level], []
        digests = [digest for digest, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for witness in below:
                witness.append(step)
        self._complete(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(),
                       [witness for _, below in run for witness in below])


def levels_above(nodes: int) -> int:
    """How many levels fold so many nodes into one."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // ARITY), levels + 1
    return levels


def _append_blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Append the nodes (_tree_group, _tree_place, _tree_size, _tree_node) of every group, block by
    block. Adds each node's witness within its block, and the block's root."""

    def append(block: pa.Table) -> pa.Table:
        block = block.sort_by("_tree_place")
        tree = OpenSubtrees(min(block_levels, levels_above(block["_tree_size"][0].as_py())))
        for digest in block["_tree_node"].to_pylist():
            tree.append(digest)
        root = tree.finish()
        return (block.append_column("_tree_witness", pa.array(tree.witnesses, type=_WITNESS))
                .append_column("_tree_root", pa.array([root] * len(block), type=pa.string())))

    blocks = nodes.withColumn("_tree_block", F.expr(f"_tree_place div {ARITY ** block_levels}"))
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in blocks.schema)
    return cut_lineage(blocks.groupBy("_tree_group", "_tree_block").applyInArrow(
        append, f"{schema}, _tree_witness {WITNESS}, _tree_root string"))


def _fold(nodes: DataFrame, block_levels: int) -> DataFrame:
    """Append all nodes of every group; adds the whole _tree_witness and the group's _tree_root."""
    block = ARITY ** block_levels
    rounds = [_append_blocks(nodes, block_levels)]
    while (rounds[-1].agg(F.max("_tree_size")).first()[0] or 0) > block:
        roots = rounds[-1].where(F.col("_tree_place") % block == 0).select(
            "_tree_group", F.col("_tree_block").alias("_tree_place"),
            F.expr(f"(_tree_size + {block - 1}) div {block}").alias("_tree_size"), F.col("_tree_root").alias("_tree_node"))
        rounds.append(_append_blocks(roots, block_levels))
    whole = rounds.pop()
    while rounds:
        above = whole.select("_tree_group", F.col("_tree_place").alias("_tree_block"),
                             F.col("_tree_witness").alias("_tree_above"), F.col("_tree_root").alias("_tree_top"))
        whole = (rounds.pop().join(above, ["_tree_group", "_tree_block"])
                 .withColumn("_tree_witness", F.concat("_tree_witness", "_tree_above"))
                 .withColumn("_tree_root", F.col("_tree_top")).drop("_tree_above", "_tree_top"))
    return whole


def _place(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add each row's _tree_place in its _tree_group, and the group's _tree_size.

    Rows are dealt into ranges first, so that a large group spans many of them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cut_lineage(rows.repartitionByRange(parts, "_tree_group", *order)
                       .withColumn("_tree_cell", F.spark_partition_id()))
    cells = rows.groupBy("_tree_group", "_tree_cell").agg(F.count("*").alias("_n"))
    sizes = cells.groupBy("_tree_group").agg(F.sum("_n").alias("_tree_size"))
    starts = cell_starts(cells, "_tree_group", "_tree_cell", "_tree_start").drop("_n").join(sizes, "_tree_group")
    return number_rows(rows, starts, "_tree_group", "_tree_cell", order, "_tree_place", "_tree_start").drop("_tree_cell")


def add_witnesses(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id",
                  group_col: str = "source", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add ``witness``, ``subroot`` and ``root`` to rows that have their checksum in ``leaf_col``.

    The leaves of a group are in order of their ids, null first; rows that repeat an id
    are ordered by leaf. Groups are in order of their key, null first. All other columns
    are kept, so pass only those needed. Columns with the added names are replaced;
    names starting with ``_tree`` are reserved. An empty table stays empty.
    """
    kept = [column for column in rows.columns if column not in ("witness", "subroot", "root")]
    # The leaves are stored, so that sorting them doesn't compute them again.
    leaves = cut_lineage(rows.select(*kept, group_key(group_col).alias("_tree_group"), F.col(leaf_col).alias("_tree_node")))
    leaves = _fold(_place(leaves, [F.col(id_col), F.col("_tree_node")]), block_levels)
    subroots = leaves.where("_tree_place = 0").select(F.col("_tree_group").alias("_tree_key"), F.col("_tree_root").alias("_tree_node"))
    groups = _fold(_place(subroots.withColumn("_tree_group", F.lit("")), [F.col("_tree_key")]), block_levels).select(
        F.col("_tree_key").alias("_tree_group"), F.col("_tree_witness").alias("_tree_above"), F.col("_tree_root").alias("root"))
    return leaves.join(groups, "_tree_group").select(
        *kept, F.concat("_tree_witness", "_tree_above").alias("witness"), F.col("_tree_root").alias("subroot"), "root")


def row_checksum(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and itself; ``-`` if null."""
    parts = []
    for value in values:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold_witness(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that follows from a leaf and its witness."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def witness_checksum(witness: str | Column = "witness") -> Column:
    """SHA-256 over all nodes of a witness, level by level."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def document_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the manifest of all documents tells changed ones from unchanged ones.

    Half of the documents, by a checksum of their ids, are checked without their line
    breaks. Columns: doc_id, leaf, subroot, root, proof_sha256 (checksum of the witness),
    folded_root (from the checked document and its witness), verified (whether it is the root).
    """
    others = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    tampered = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 2 == 0
    checked = F.when(tampered & F.contains("text", F.lit("\n")), row_checksum(*others, F.translate("text", "\n", "")))
    leaves = read_documents(spark, data_dir).select(
        "doc_id", "source", row_checksum(*others, F.col("text")).alias("leaf"), checked.alias("checked"))
    return add_witnesses(leaves).select(
        "doc_id", "leaf", "subroot", "root", witness_checksum().alias("proof_sha256"),
        fold_witness(F.coalesce("checked", "leaf")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
