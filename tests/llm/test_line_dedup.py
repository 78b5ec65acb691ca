"""Tests for line-level deduplication against a brute-force pairwise reference."""

from collections import Counter
from random import Random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from windrow.llm import line_dedup
from windrow.llm.line_dedup import (
    RepeatedRunRule,
    drop_repeated_runs,
    find_repeated_runs,
)
from windrow.operators import joins


def brute_force_line_dedup(
    texts: list[str | None], rule: RepeatedRunRule
) -> list[tuple]:
    """Extend each pair of equal lines to its longest match and drop the later run if it qualifies."""
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    lines = [
        (doc_id, line_no, line.strip(" \t\r"))
        for doc_id, doc_lines in enumerate(lines_by_doc)
        for line_no, line in enumerate(doc_lines)
        if line.strip(" \t\r")
    ]
    removed, line_counts = set(), Counter(doc_id for doc_id, _, _ in lines)
    for later, (doc_id, start_line, _) in enumerate(lines):
        for earlier in range(later):
            run = []
            for original, repeat in zip(lines[earlier:], lines[later:], strict=False):
                if (original[0], repeat[0]) != (lines[earlier][0], doc_id) or original[
                    2
                ] != repeat[2]:
                    break
                run.append(repeat)
            is_duplicate_doc = (
                len(run) == line_counts[doc_id] == line_counts[lines[earlier][0]]
            )
            run_chars = sum(len(repeat[2]) for repeat in run)
            if (
                is_duplicate_doc
                or len(run) >= rule.min_lines
                or run_chars >= rule.min_chars
            ):
                removed |= {
                    (doc_id, line_no) for line_no in range(start_line, run[-1][1] + 1)
                }

    def build_row(doc_id, text, doc_lines):
        retained = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in removed
        ]
        deduped = text and "\n".join(retained)
        return (
            doc_id,
            deduped,
            len(doc_lines),
            len(doc_lines) - len(retained),
            len(text or "") - len(deduped or ""),
        )

    return [
        build_row(doc_id, texts[doc_id], doc_lines)
        for doc_id, doc_lines in enumerate(lines_by_doc)
    ]


@pytest.mark.parametrize(
    "rule", [RepeatedRunRule(), RepeatedRunRule(1, 1), RepeatedRunRule(5, 70)], ids=str
)
def test_drop_repeated_runs_matches_brute_force(spark, rule):
    rng = Random(3)
    line_pool = [
        "a",
        "a",
        " a\r",
        "b",
        "c",
        "",
        " ",
        *(random_text(rng, n) for n in (6, 20, 20, 50)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(50)]
    texts += [*EDGE_CASE_TEXTS, texts[5], "same\n" * 9]
    result_df = drop_repeated_runs(
        make_documents_df(spark, reversed(list(enumerate(texts)))), rule
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(texts, rule)


def test_finds_run_whose_lines_first_appear_separately(spark):
    texts = ["c\nx\nb\ny\na\nz\nd", "a\nb\nc\nd", "new\na\n\nb\nc\nd\nnew too\nb\nc\nd"]
    (row,) = find_repeated_runs(make_documents_df(spark, enumerate(texts))).collect()
    assert (row.doc_id, list(map(tuple, row.runs))) == (2, [(1, 5), (7, 9)])


def test_duplicate_document_is_emptied_regardless_of_length(spark):
    texts = ["a", "a\nb", "a", "a\nb", " a\r\n\nb\n", "b", "b\na", "a\nb\nc"]
    result = collect_sorted_rows(
        drop_repeated_runs(make_documents_df(spark, enumerate(texts))), "doc_id", "text"
    )
    assert result == list(enumerate(["a", "a\nb", "", "", "", "b", "b\na", "a\nb\nc"]))


def test_handles_long_texts_skew_and_null_or_duplicate_ids_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    long_text = "\n".join(f"line {line_no}" for line_no in range(60_000))
    rows = [(1, long_text), (1, long_text), (2, f"own\n{long_text}"), (None, long_text)]
    rows += [(doc_id, "a\nb\nc") for doc_id in range(10, 500)]
    result = collect_sorted_rows(
        drop_repeated_runs(make_documents_df(spark, rows)), "doc_id", "text"
    )
    assert result == [
        (1, long_text),
        (2, "own"),
        (10, "a\nb\nc"),
        *((n, "") for n in range(11, 500)),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_store(df, *args, **metrics):
        df.explain()
        return original_store(df, *args, **metrics)

    original_store = line_dedup.store
    monkeypatch.setattr(line_dedup, "store", explain_and_store)
    empty_df = original_store(
        make_documents_df(spark, []).select("doc_id", "text"), "nothing"
    ).rows
    assert (
        explain_and_store(drop_repeated_runs(empty_df), "result").measures["rows"] == 0
    )
    plans = capsys.readouterr().out
    assert "Generate" in plans and "Python" not in plans and "Arrow" not in plans
