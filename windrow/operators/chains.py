"""Resolve revision chains: each edit's root, depth and cumulative byte diff.

Every edit carries a *link*: the oldest ancestor reached so far (``root_id``), the ``depth`` and
``chain_diff`` up to that ancestor, and ``next_id``, the ancestor's parent if still unresolved.
Parents have lower ids, so much of a chain is resolved inside blocks of neighbouring ids. Pointer
jumping then runs only on the *junctions*, the edits referenced from another block, and needs about
log2(blocks) passes regardless of chain length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.operators.edits import first_receipts, byte_diff_as_long
from windrow.operators.joins import lookup_join
from windrow.scratch import ScratchTable, materialize

_LINK_SCHEMA = (
    "edit_id BIGINT, root_id BIGINT, depth BIGINT, chain_diff BIGINT, next_id BIGINT"
)


def resolve_revision_chains(edits: DataFrame, block_rows: int = 2_000_000) -> DataFrame:
    """Return one row per edit with ``root_id``, ``depth`` and ``chain_diff``.

    An edit is linked to its parent if the parent is in ``edits`` and has a lower id; otherwise it
    is a root. A task holds about ``block_rows`` edits in memory at a time.
    """
    sorted_edits = (
        first_receipts(edits)
        .select(
            "edit_id",
            F.least("parent_id", "edit_id").alias("parent_or_self"),
            byte_diff_as_long(),
        )
        .repartitionByRange("edit_id")
        .sortWithinPartitions("edit_id")
    )
    links = materialize(
        sorted_edits.mapInArrow(_make_block_linker(block_rows), _LINK_SCHEMA), "links"
    ).rows

    junction_ids = links.select(F.col("next_id").alias("edit_id")).distinct()
    junctions = _materialize_junctions(links.join(junction_ids, "edit_id", "left_semi"))
    while junctions.measures["unresolved"]:
        with junctions as previous:
            junctions = _materialize_junctions(_jump_pointers(previous.rows, previous))
    return _jump_pointers(links, junctions).drop("next_id")


def _materialize_junctions(links: DataFrame) -> ScratchTable:
    return materialize(links, "junctions", unresolved=F.count("next_id"))


def _jump_pointers(links: DataFrame, junctions: ScratchTable) -> DataFrame:
    """Extend each unresolved link by its next ancestor's link; a missing ancestor ends it."""
    ancestors = junctions.rows.select(
        F.col("edit_id").alias("next_id"),
        F.struct("root_id", "depth", "chain_diff", "next_id").alias("above"),
    )
    is_unresolved = F.isnotnull("next_id")
    extended = lookup_join(
        links.filter(is_unresolved), ancestors, ["next_id"], junctions.size
    ).select(
        "edit_id",
        F.coalesce("above.root_id", "root_id").alias("root_id"),
        (F.col("depth") + F.zeroifnull(F.col("above.depth") + 1)).alias("depth"),
        (F.col("chain_diff") + F.zeroifnull("above.chain_diff")).alias("chain_diff"),
        "above.next_id",
    )
    return links.filter(~is_unresolved).unionByName(extended)


def _make_block_linker(block_rows: int):
    """Build the ``mapInArrow`` function that links sorted edits block by block.

    It is a closure so that it is serialized by value and executors don't need this package.
    """

    def link_block(batches):
        import numpy as np
        import pyarrow as pa

        ids, parents, diffs = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        row_idx = np.arange(len(ids))
        parent_idx = np.searchsorted(ids, parents)
        ancestor_idx = np.where(ids[parent_idx] == parents, parent_idx, row_idx)
        depth = (ancestor_idx != row_idx).astype(np.int64)
        path_diff = diffs * depth
        while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
            depth = depth + depth[ancestor_idx]
            path_diff = path_diff + path_diff[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        next_id = pa.array(parents[ancestor_idx], mask=parents[ancestor_idx] >= ids[0])
        return pa.record_batch(
            [ids, ids[ancestor_idx], depth, path_diff + diffs[ancestor_idx], next_id],
            names=["edit_id", "root_id", "depth", "chain_diff", "next_id"],
        )

    def link_blocks(batches):
        block, row_count = [], 0
        for batch in batches:
            block.append(batch)
            row_count += batch.num_rows
            if row_count >= block_rows:
                yield link_block(block)
                block, row_count = [], 0
        if row_count:
            yield link_block(block)

    return link_blocks
