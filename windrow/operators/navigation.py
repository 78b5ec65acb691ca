"""Rank keys with PageRank over the graph of client transitions between keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.frames import cached, hash_prefixed_window
from windrow.functions.times import DAY, floor_to_window
from windrow.operators.batches import ARRIVAL_ORDER
from windrow.operators.joins import lookup_join
from windrow.operators.sessions import DEFAULT_GAP_SECONDS
from windrow.scratch import ScratchTable, materialize
from windrow.settings import session_settings

_EDGE_BYTES_PER_TASK = 8 * 2**20

# Keys with a higher out-degree than this are salted to spread their edges across tasks.
_EDGES_PER_PART = 1024

# Each iteration is materialized, so its shuffle files are safe to delete afterwards.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def count_key_transitions(
    hits: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Count ``source`` to ``target`` key transitions (``moves``) in each client's consecutive hits.

    Adjacent hits are first paired within each second, which spreads a crawler over many tasks.
    Only the first and last hit of each second are then sorted per client and day to find
    transitions across seconds. Hits within ``gap_seconds`` of the next day are also replicated
    into it to capture transitions across the day boundary.
    """
    order = ["event_s", *ARRIVAL_ORDER]
    per_second_window = hash_prefixed_window("client_ip", "event_s").orderBy(
        *ARRIVAL_ORDER
    )
    previous_key = F.lag("key").over(per_second_window)
    next_key = F.lead("key").over(per_second_window)
    sequenced_hits = hits.filter(F.isnotnull("client_ip")).select(
        "client_ip",
        *order,
        "key",
        previous_key.alias("before"),
        next_key.alias("after")
    )

    # Interior hits stay partitioned by second; boundary hits get a null here and share a partition.
    interior_second = F.when(
        F.isnotnull("before") & F.isnotnull("after"), F.col("event_s")
    )
    period = max(DAY, gap_seconds)
    event_day = floor_to_window("event_s", period)
    lookahead_s = F.when(F.isnull("after"), gap_seconds).otherwise(0)
    lookahead_day = floor_to_window(F.col("event_s") + lookahead_s, period)
    by_day = sequenced_hits.withColumn(
        "day_s", F.explode(F.sequence(event_day, lookahead_day, F.lit(period)))
    )
    boundary_window = hash_prefixed_window(
        "client_ip", "day_s", interior_second
    ).orderBy(*order)
    elapsed_s = F.col("event_s") - F.lag("event_s").over(boundary_window)
    source = F.coalesce(
        "before", F.when(elapsed_s <= gap_seconds, F.lag("key").over(boundary_window))
    )
    return (
        by_day.withColumns({"source": source, "target": F.col("key")})
        .filter((F.col("source") != F.col("target")) & (F.col("day_s") == event_day))
        .groupBy("source", "target")
        .agg(F.count("*").alias("moves"))
    )


def rank_keys(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and ``moves_in`` of each key in :func:`count_key_transitions`.

    Dangling nodes (keys with no outgoing edges) distribute their score uniformly to all keys.
    Their total score is the only value collected per iteration. Edges are partitioned once and
    cached, and the scores are shuffled to them, because a broadcast would collect all scores on
    the driver in every iteration.
    """
    with materialize(transitions, "moves") as transitions_table:
        keys = _materialize_keys(transitions_table.rows)
        uniform_score = 1 / max(keys.measures["keys"], 1)
        scores = keys.rows.withColumn("score", F.lit(uniform_score))
        dangling_mass = keys.measures["dead_ends"] * uniform_score
        dangling_mass_agg = F.zeroifnull(
            F.sum(F.when(F.col("moves_out") == 0, F.col("score")))
        )

        num_partitions = 1 + transitions_table.size // _EDGE_BYTES_PER_TASK
        edges = _with_edge_salt(transitions_table.rows, keys.rows).repartition(
            num_partitions, "source", "part"
        )
        settings = _SHUFFLE_CLEANUP_CONF | {
            "spark.sql.shuffle.partitions": str(num_partitions)
        }
        with cached(edges):
            # Spark only knows a cached DataFrame's partitioning once the cache is populated.
            edges.count()
            checkpoint = None
            for _ in range(iterations):
                base_score = (1 - damping + damping * dangling_mass) * uniform_score
                scores = keys.rows.join(
                    _sum_contributions(edges, scores).hint("merge"), "key", "left"
                )
                score = base_score + damping * F.zeroifnull("received")
                scores = scores.withColumn("score", score).drop("received")
                with session_settings(transitions.sparkSession, settings):
                    previous_checkpoint, checkpoint = checkpoint, materialize(
                        scores, "scores", pool=dangling_mass_agg
                    )
                scores, dangling_mass = checkpoint.rows, checkpoint.measures["pool"]
                if previous_checkpoint:
                    previous_checkpoint.discard()
    return scores.select("key", "score", "moves_in")


def _materialize_keys(transitions: DataFrame) -> ScratchTable:
    """Materialize each key's ``moves_out``, ``moves_in`` and ``parts``, and count dangling nodes."""
    endpoints = transitions.unpivot("moves", ["source", "target"], "end", "key")
    is_source = F.col("end") == "source"
    out_weight = F.when(is_source, F.col("moves")).otherwise(0)
    keys = endpoints.groupBy("key").agg(
        F.sum(out_weight).alias("moves_out"),
        F.sum(F.col("moves") - out_weight).alias("moves_in"),
        F.ceil(F.count_if(is_source) / _EDGES_PER_PART).cast("int").alias("parts"),
    )
    dangling_count = F.count_if(F.col("moves_out") == 0)
    return materialize(keys, "keys", keys=F.count("*"), dead_ends=dangling_count)


def _with_edge_salt(transitions: DataFrame, keys: DataFrame) -> DataFrame:
    """Add the salt column ``part`` to split the edges of high-degree keys. Most keys use only 0."""
    high_degree_keys = keys.filter(F.col("parts") > 1).select(
        F.col("key").alias("source"), "parts"
    )
    salt = F.pmod(F.hash("target"), F.coalesce("parts", F.lit(1)))
    return lookup_join(transitions, high_degree_keys, ["source"]).select(
        "source", salt.alias("part"), "target", "moves"
    )


def _sum_contributions(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """Split each score across outgoing edges by weight, and sum per target ``key`` as ``received``."""
    normalized_scores = scores.filter(F.col("moves_out") > 0).select(
        F.col("key").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        (F.col("score") / F.col("moves_out")).alias("share"),
    )
    contributions = edges.join(
        normalized_scores.hint("shuffle_hash"), ["source", "part"]
    )
    incoming_score = F.sum(F.col("moves") * F.col("share")).alias("received")
    return contributions.groupBy(F.col("target").alias("key")).agg(incoming_score)
