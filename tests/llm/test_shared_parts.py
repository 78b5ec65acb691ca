"""Tests for word hashing, batching, salted joins, connected components and deduplication by ID."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text_batch,
    split_words,
)
from windrow.llm import batches, components
from windrow.llm.shuffles import find_count_threshold, salted_join
from windrow.llm.tables import deduplicate_documents
from windrow.llm.words import Words, count_words
from windrow.settings import session_settings

TEXT_FRAGMENTS = ["a", "A", "é", "\0", " ", "\n", "\v", "\x1c", "abcdefgh", "z" * 60]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    texts = make_text_batch(strings + EDGE_CASE_TEXTS)
    expected = [split_words(text) for text in strings + EDGE_CASE_TEXTS]
    assert count_words(texts).tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = Words.of(texts).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_batch_chunking_preserves_whole_texts_and_order():
    strings = ["a" * 5, None, "b" * 50, "", "c" * 6, "d" * 6, "é"]
    batch = pa.record_batch({"text": ["skipped", *strings]}).slice(1)
    chunks = [
        texts.strings()
        for _, texts in batches.pieces([batch, batch.slice(0, 0)], limit=10)
    ]
    assert sum(chunks, []) == [text or "" for text in strings]
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)


def test_broadcast_rejects_model_over_size_limit(spark, monkeypatch):
    monkeypatch.setattr(batches, "SHARED_BYTE_LIMIT", 1000)
    with pytest.raises(ValueError, match="too large"):
        batches.BroadcastModel(spark, np.zeros(1000))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_skewed_key(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id"))
    left_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), join_key.alias("key")
    )
    right_df = spark.range(40_000).select((F.col("id") % 20_000).alias("key"), "id")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = salted_join(left_df, right_df, ["key"], how)
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key", how)
        )
        partition_sizes = (
            joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert max(partition_sizes) < 1.5 * np.mean(partition_sizes)


def test_salted_join_rejects_mismatched_key_types(spark):
    left_df = spark.range(1).selectExpr("id AS doc_id", "0 AS key")
    with pytest.raises(TypeError, match="different types"):
        salted_join(left_df, spark.range(1).toDF("key"), ["key"])


def test_count_threshold_selects_at_most_limit_rows(spark):
    counts_df = spark.range(1, 101).toDF("count")
    assert [
        find_count_threshold(counts_df, limit) for limit in (100, 99, 69, 68, 0)
    ] == [1, 2, 32, 64, 128]


@pytest.mark.parametrize("links_per_block", [2**20, 60])
def test_connected_components_of_ascending_chain_star_and_cycles(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", links_per_block)
    edges = [*pairwise(range(-100, 100)), *((500, leaf) for leaf in range(100, 400))]
    edges += [(900, 900), (901, 902), (902, 901)]
    Random(1).shuffle(edges)
    roots_df = components.find_connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    actual = collect_sorted_rows(
        roots_df.groupBy("root").agg(F.sort_array(F.collect_list("node"))).drop("root")
    )
    expected = [range(-100, 100), [*range(100, 400), 500], [900], [901, 902]]
    assert actual == [(list(nodes),) for nodes in expected]


def test_deduplicate_documents_returns_one_row_per_non_null_id(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (2, "b"), (3, None), (None, "c")]
    docs_df = make_documents_df(spark, rows).select("doc_id", "text")
    assert collect_sorted_rows(deduplicate_documents(docs_df)) == [
        (1, "a"),
        (2, "b"),
        (3, None),
    ]
