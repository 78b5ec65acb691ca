"""Exact Jaccard self-join on word shingles using a grouped prefix join (Bouros et al., 2012).

With shingles sorted by ascending frequency, two similar sets must share one of their first few
shingles, the *prefix*. Shingles unique to one document sort first and never match, so only their
count is needed, and a document whose prefix has only unique shingles is a singleton. The remaining
documents are collapsed into *groups* with the same size and prefix. Group pairs that share a prefix
shingle are filtered by size and position, then expanded into candidate member pairs and verified.

A cluster of near-duplicates has a quadratic number of edges, most of which are redundant for
connected components. To find components, each member is first verified against its group's leader
and one anchor per prefix shingle, which connects a cluster in linear work. The full join then skips
pairs that are already connected, as they cannot change any component.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.components import find_connected_components
from windrow.llm.shingles import ranked_shingles
from windrow.llm.shuffles import salted_join, store
from windrow.llm.tables import deduplicate_documents
from windrow.operators.joins import is_broadcastable
from windrow.scratch import ScratchTable

# A shingle's unmerged count is the number of its documents outside its largest component. New
# anchors are tried while both the maximum count and its drop in the last round exceed this value.
CROWD = 256

_PAIR_COLUMNS = ("doc_id", "other_doc_id", "component", "other_component")


def find_similar_components(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least
    ``percent``. Each shingle has ``words`` words, with ASCII letters lowercased. A shorter text is
    a single shingle. A text that is null or has no words has no shingles and never matches. Rows
    with a null id are dropped, and duplicate rows count as one document.
    """
    sizes, prefix_join = _prepare_prefix_join(docs, words, percent)
    return sizes.join(prefix_join.least_reachable(), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs, as defined in :func:`find_similar_components`, and the duplicates.

    Documents with identical shingle sets are represented by their smallest id. The first DataFrame
    has one row per similar pair of representatives: ``doc_id``, the larger ``other_doc_id``, and
    their ``similarity``. The second maps each duplicate ``doc_id`` to its representative,
    ``copy_of``.
    """
    _, prefix_join = _prepare_prefix_join(docs, words, percent)
    return prefix_join.links_and_copies()


def _prepare_prefix_join(
    docs: DataFrame, words: int, percent: int
) -> tuple[DataFrame, "_PrefixJoin"]:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and a similarity from 1 to 100 percent"
        )
    docs = deduplicate_documents(docs.select(F.col("doc_id").cast("long"), "text"))
    with ranked_shingles(docs, words, percent) as (sizes, shingle_sets):
        return sizes, _PrefixJoin.of(shingle_sets, percent)


def _digest(value: Column) -> Column:
    return F.unhex(F.sha2(F.to_json(value), 224))


def _expand_group_pairs(
    members: DataFrame, group_pairs: DataFrame, keys: list[str]
) -> DataFrame:
    """Expand group pairs into all member pairs, salting the join on each side to limit skew."""
    other_keys = [f"other_{key}" for key in keys]
    distinct_pairs = group_pairs.select(*keys, *other_keys).distinct()
    left_expanded = store(salted_join(members, distinct_pairs, keys), "group-pairs")
    return salted_join(left_expanded.rows, _with_other_prefix(members), other_keys)


def _with_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    """Prefix all columns not in ``exclude`` with ``other_``, for the right side of a self-join."""
    return df.toDF(
        *(name if name in exclude else f"other_{name}" for name in df.columns)
    )


def _max_posting_list_size(postings: DataFrame) -> int:
    counts = postings.groupBy("shingle", "component").agg(
        F.sum("members").alias("members")
    )
    unmerged = counts.groupBy("shingle").agg(
        (F.sum("members") - F.max("members")).alias("crowd")
    )
    return unmerged.agg(F.max("crowd")).first()[0] or 0


@dataclass(frozen=True)
class _PrefixJoin:
    """Grouped prefix join over the documents with enough shared shingles to possibly match.

    A *label* maps a member to its ``group`` and current ``component``. A *posting* is an inverted
    index entry for the members of one group and component under one prefix ``shingle``. It holds
    their smallest ``doc_id``, their set ``size``, and ``left``, the number of shingles from that
    position onward.
    """

    members: ScratchTable
    groups: DataFrame
    percent: int

    @classmethod
    def of(cls, shingle_sets: DataFrame, percent: int) -> Self:
        n_shared = F.size("shared").cast("long")
        prefix_length = (n_shared - F.ceil(F.col("size") * percent / 100) + 1).cast(
            "int"
        )
        signature = F.struct(
            "size",
            n_shared.alias("n_shared"),
            F.slice("shared", 1, prefix_length).alias("prefix"),
        )
        hashed_sets = shingle_sets.withColumns(
            {"group": _digest(signature), "content": F.xxhash64("shared")}
        )
        members = store(hashed_sets, "sets")
        groups = members.rows.groupBy("group").agg(
            F.min("doc_id").alias("leader"),
            F.min_by("content", "doc_id").alias("content"),
            F.any_value(signature).alias("outline"),
        )
        stored = store(
            groups.select("group", "leader", "content", "outline.*"), "groups"
        )
        return cls(members, stored.rows, percent)

    def least_reachable(self) -> DataFrame:
        """Return each member with the smallest id in its connected component as ``least``."""
        with self.members:
            labels = self.members.rows.select(
                "doc_id", "group", F.col("doc_id").alias("component")
            )
            labels, max_unmerged = (
                self._merge(labels, self._leader_pairs(), F.col("is_twin")),
                math.inf,
            )
            for seed in count():
                postings = self._contested_postings(labels)
                previous_max, max_unmerged = max_unmerged, _max_posting_list_size(
                    postings
                )
                if min(max_unmerged, previous_max - max_unmerged) <= CROWD:
                    break
                anchor_pairs = self._anchored(
                    postings, F.xxhash64("doc_id", F.lit(seed))
                )
                labels = self._merge(
                    labels, anchor_pairs.select(*_PAIR_COLUMNS).distinct()
                )
            if max_unmerged:
                labels = self._merge(labels, self._remaining_pairs(labels, postings))
            min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("least"))
            components = salted_join(labels, min_ids, ["component"]).select(
                "doc_id", "least"
            )
            return store(components, "components").rows

    def links_and_copies(self) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct sets, and the members whose set is a duplicate."""
        with self.members:
            # A set containing a unique shingle cannot be a duplicate.
            all_shared = self.members.rows.filter(F.col("size") == F.size("shared"))
            digests = all_shared.select("doc_id", _digest(F.col("shared")).alias("set"))
            min_ids = digests.groupBy("set").agg(F.min("doc_id").alias("copy_of"))
            duplicate_sets = salted_join(digests, min_ids, ["set"]).filter(
                F.col("doc_id") != F.col("copy_of")
            )
            duplicates = store(duplicate_sets.drop("set"), "copies").rows

            postings = self._postings(self._leaders(), "group")
            prefix_index = _with_other_prefix(
                postings.filter(self._in_short_prefix()), "shingle"
            )
            group_pairs = salted_join(postings, prefix_index, ["shingle"]).filter(
                self._passes_as_larger()
            )
            deduplicated = self.members.rows.select("doc_id", "group").join(
                duplicates, "doc_id", "anti"
            )
            ids = F.array("doc_id", "other_doc_id")
            is_canonical = (F.col("group") != F.col("other_group")) | (ids[0] < ids[1])
            with store(
                _expand_group_pairs(deduplicated, group_pairs, ["group"]).filter(
                    is_canonical
                ),
                "candidates",
            ) as pairs:
                union_size = F.col("size") + F.col("other_size") - F.col("overlap")
                similar_pairs = self._verified(pairs.rows, pairs.size).select(
                    F.array_min(ids).alias("doc_id"),
                    F.array_max(ids).alias("other_doc_id"),
                    (F.col("overlap") / union_size).alias("similarity"),
                )
                return store(similar_pairs, "links").rows, duplicates

    def _suffices(self, overlap: Column, other_size: str = "other_size") -> Column:
        """Check whether ``overlap`` meets the Jaccard threshold for ``size`` and ``other_size``."""
        return (
            overlap * (100 + self.percent)
            >= (F.col("size") + F.col(other_size)) * self.percent
        )

    def _may_link(self) -> Column:
        """Build the size and position filter.

        The overlap is bounded by the number of shingles remaining from the first common one.
        """
        return self._suffices(F.least("left", "other_left"))

    def _passes_as_larger(self) -> Column:
        """Build the size and position filter, accepting each pair only with the larger set first."""
        is_larger = F.array("size", "doc_id") >= F.array("other_size", "other_doc_id")
        return is_larger & self._may_link()

    def _in_short_prefix(self) -> Column:
        """Check whether a posting is in the indexing prefix.

        Only these postings can be the first one shared with a similar set of equal or larger size.
        """
        return self._suffices(F.col("left"), other_size="size")

    @staticmethod
    def _postings(signatures: DataFrame, *columns: Column | str) -> DataFrame:
        exploded = signatures.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        )
        n_remaining = (F.col("n_shared") - F.col("place")).cast("long").alias("left")
        return exploded.select(
            "shingle", "doc_id", "component", "size", n_remaining, *columns
        )

    def _leaders(self) -> DataFrame:
        return self.groups.withColumns(
            {"doc_id": F.col("leader"), "component": F.col("leader")}
        )

    def _leader_pairs(self) -> DataFrame:
        """Pair each member with its group leader and with the anchor of each prefix shingle.

        The anchor is the leader in which the shingle appears earliest. It has the fewest rarer
        shingles, which makes it central to its cluster. ``is_twin`` flags members whose shared
        shingles are identical to their leader's and sufficient to meet the threshold.
        """
        postings = self._postings(self._leaders(), "group")
        anchor_pairs = self._anchored(postings, F.col("size") - F.col("left"))
        match_hash = F.when(
            self._suffices(F.col("n_shared"), "size"), F.col("content")
        ).alias("twins")
        leaders = self.groups.select(
            "group", F.col("leader").alias("other_doc_id"), match_hash
        )
        anchors = anchor_pairs.select("group", "other_doc_id").distinct()
        candidates = leaders.unionByName(anchors, allowMissingColumns=True)
        pairs = salted_join(self.members.rows, candidates, ["group"])
        return pairs.filter(F.col("doc_id") != F.col("other_doc_id")).withColumns(
            {
                "component": F.col("doc_id"),
                "other_component": F.col("other_doc_id"),
                "is_twin": F.equal_null("content", "twins"),
            }
        )

    def _anchored(self, postings: DataFrame, rank: Column) -> DataFrame:
        """Pair each posting with its shingle's anchor, the posting with the lowest ``rank``.

        Only cross-component pairs that pass the size and position filter are returned.
        """
        anchor = F.min(
            F.struct(rank.alias("rank"), "doc_id", "component", "size", "left")
        )
        anchors = (
            postings.groupBy("shingle")
            .agg(anchor.alias("first"))
            .select("shingle", "first.*")
        )
        pairs = salted_join(
            postings, _with_other_prefix(anchors, "shingle"), ["shingle"]
        )
        return pairs.filter(
            (F.col("component") != F.col("other_component")) & self._may_link()
        )

    def _contested_postings(self, labels: DataFrame) -> DataFrame:
        """Return the postings of shingles that span multiple components.

        Postings that cannot match the shingle's smallest indexed set are pruned.
        """
        subgroups = labels.groupBy("group", "component").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("members")
        )
        signatures = salted_join(subgroups, self.groups, ["group"], keys_from=labels)
        with store(signatures, "parts") as stored:
            postings = self._postings(stored.rows, "group", "members")
            shingle_stats = postings.groupBy("shingle").agg(
                F.min(F.when(self._in_short_prefix(), F.col("size"))).alias(
                    "least_size"
                ),
                (F.min("component") < F.max("component")).alias("is_contested"),
            )
            cross_component = salted_join(
                postings, shingle_stats.filter("is_contested"), ["shingle"]
            )
            candidates = cross_component.filter(
                self._suffices(F.col("left"), "least_size")
            )
            return store(candidates.select(*postings.columns), "postings").rows

    def _remaining_pairs(self, labels: DataFrame, postings: DataFrame) -> DataFrame:
        """Return all cross-component member pairs whose groups pass the filters.

        Each posting is joined to the other components for its shingle before being joined to their
        postings, so pairs within a component are never generated.
        """
        postings = postings.drop("members")
        prefix_index = _with_other_prefix(
            postings.filter(self._in_short_prefix()), "shingle"
        )
        join_keys = ["shingle", "other_component"]
        joined = salted_join(
            postings, prefix_index.select(*join_keys).distinct(), ["shingle"]
        )
        cross_component = joined.filter(F.col("component") != F.col("other_component"))
        with store(cross_component, "meetings") as probes:
            group_pairs = salted_join(probes.rows, prefix_index, join_keys).filter(
                self._passes_as_larger()
            )
            return _expand_group_pairs(labels, group_pairs, ["group", "component"])

    def _merge(
        self,
        labels: DataFrame,
        candidates: DataFrame,
        is_known_match: Column | bool = False,
    ) -> DataFrame:
        """Merge the components of matching pairs, skipping verification for known matches."""
        with store(
            candidates.select(*_PAIR_COLUMNS, F.lit(is_known_match).alias("sure")),
            "candidates",
        ) as pairs:
            if not pairs.measures["rows"]:
                return labels
            edge_cols = ["component", "other_component"]
            verified = self._verified(pairs.rows.filter(~F.col("sure")), pairs.size)
            edges = (
                pairs.rows.filter("sure")
                .select(edge_cols)
                .union(verified.select(edge_cols))
            )
            roots = find_connected_components(edges).toDF("component", "root")
        merged = salted_join(labels, roots, ["component"], "left").select(
            "doc_id", "group", F.coalesce("root", "component").alias("component")
        )
        return store(merged, "labels").rows

    def _verified(self, pairs: DataFrame, size: int) -> DataFrame:
        """Return the pairs that meet the Jaccard threshold, with their ``overlap``.

        ``size`` is the stored size of ``pairs`` in bytes, used to decide whether to broadcast them.
        """
        sets = self.members.rows.select("doc_id", "size", "shared")
        other_sets = _with_other_prefix(sets)
        if is_broadcastable(pairs, size):
            with_left_set = sets.join(F.broadcast(pairs), "doc_id")
            other_sets = other_sets.join(
                F.broadcast(pairs), "other_doc_id", "left_semi"
            )
        else:
            with_left_set = salted_join(
                pairs, sets, ["doc_id"], spread_by=["other_doc_id"]
            )
        with_both_sets = salted_join(
            with_left_set, other_sets, ["other_doc_id"], keys_from=pairs
        )
        overlap = F.size(F.array_intersect("shared", "other_shared")).cast("long")
        return with_both_sets.withColumn("overlap", overlap).filter(
            self._suffices(F.col("overlap"))
        )
