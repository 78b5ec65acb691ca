"""Tests for each pipeline stage, using a corpus with one injected case per drop reason."""

from base64 import b64encode
from random import Random

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_df, random_text
from windrow.llm.tables import DOCUMENT_COLUMNS, SCHEMAS

BENCHMARK_ITEM = random_text(Random(9), 40, "abcdeé")


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    clean = [make_document(n, random_text(rng, 100 + n, "abcdeé")) for n in range(10)]
    clean += [
        make_document(n, random_text(rng, 100, "fghijü"), "bb", None)
        for n in range(10, 20)
    ]
    clean += [make_document(20, random_text(rng, 200_000, "abcdeé"), None, "books")]
    dirty = [
        make_document(30, None),
        make_document(31, "", None),
        make_document(32, "12345 !!!"),
        make_document(33, random_text(Random(2), 100, "абвгде"), None),
        make_document(40, clean[0][1].replace(" ", "\n")),
        make_document(50, f"{clean[1][1]} added"),
        make_document(60, f"{random_text(rng, 50, 'abcdeé')} {BENCHMARK_ITEM.upper()}"),
    ]
    return [*clean, *dirty, clean[2], make_document(None, "no id")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_df(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents_from_upstream_output(
    spark, folder, monkeypatch
):
    input_ids = []

    def spy_on(stage):
        def run(spark, docs, sf_dir):
            assert tuple(docs.columns) == DOCUMENT_COLUMNS
            input_ids.append(
                {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
            )
            return stage(spark, docs, sf_dir)

        return run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed = collect_sorted_rows(corpus_pipeline.run(spark, folder), "doc_id", "copy")

    dropped_ids = [
        before - after for before, after in zip(input_ids, input_ids[1:], strict=False)
    ]
    assert dropped_ids == [{None, 30, 31, 32, 33}, {40}, {50}, {60}]
    assert mixed == [
        *((doc_id, copy) for doc_id in range(20) for copy in (1, 2)),
        (20, 1),
    ]


def test_language_filter_drops_mislabelled_foreign_and_base64_text(spark, rows, folder):
    # Synthetic test data: random Cyrillic words and random bytes (not a key or secret).
    cyrillic_text = random_text(Random(3), 300, "абвгде")
    base64_text = b64encode(Random(4).randbytes(1500)).decode()
    mislabelled = [
        make_document(70, cyrillic_text),
        make_document(71, cyrillic_text),
        make_document(72, base64_text, "bb"),
    ]
    rare_language = [make_document(80, random_text(Random(5), 100, "ζηθικ"), "cc")]
    rare_language += [make_document(n, str(n), "cc") for n in range(81, 90)]
    docs_df = make_df(
        spark, [*rows[:20], *mislabelled, *rare_language], SCHEMAS["documents"]
    )
    retained = collect_sorted_rows(
        corpus_pipeline.keep_identified(spark, docs_df, folder), "doc_id"
    )
    assert retained == [(doc_id,) for doc_id in (*range(20), 80)]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [3, 4]),
        ("exact_dedup", [1, 3]),
        ("jaccard_join", [1, 2, 3]),
        ("decontamination", [1, 2, 3, 4]),
        ("source_mix", [3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [
        (1, None),
        (2, ""),
        (3, "a tie"),
        (3, "a tie"),
        (4, "a tie"),
        (None, "no id"),
    ]
    edge_case_rows = [make_document(doc_id, text, None, None) for doc_id, text in texts]
    result_df = stage(
        spark, make_df(spark, edge_case_rows, SCHEMAS["documents"]), folder
    )
    assert tuple(result_df.columns[:5]) == DOCUMENT_COLUMNS
    first_copies_df = (
        result_df.filter("copy = 1") if "copy" in result_df.columns else result_df
    )
    assert collect_sorted_rows(first_copies_df, "doc_id") == [
        (doc_id,) for doc_id in kept
    ]
    assert stage(spark, make_df(spark, [], SCHEMAS["documents"]), folder).isEmpty()
