"""Finding benchmark passages, against a full alignment. The items are made up for the tests."""

from random import Random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_df, random_text
from windrow.llm import decontamination, qgram_search, queries
from windrow.llm.decontamination import LeakRule, find_leaks, flag_leaks
from windrow.llm.qgram_search import PassageIndex, to_code_points
from windrow.llm.tables import read_table

QUESTION = "Which river flows past the café at Überlingen, and why?"


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id BIGINT, text STRING")


def substring_edit_distance(passage: str, text: str) -> int:
    """Return a passage's minimum edit distance to any substring of text, using the full DP table."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (text_char != passage_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng: Random, text: str, num_edits: int, letters: str) -> str:
    edit_types = rng.choice([[(0, 1)], [(1, 0)], [(0, 1), (1, 0), (1, 1)]])
    for num_deleted, num_inserted in rng.choices(edit_types, k=num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(letters) * num_inserted + text[pos + num_deleted :]
        )
    return text


@pytest.mark.parametrize("percent", [0, 10, 25])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aš"])
def test_qgram_filter_is_lossless_and_banded_alignment_is_optimal(
    monkeypatch, letters, percent
):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 200)
    rng = Random(percent)
    passages = [
        "".join(rng.choices(letters, k=length)) for length in (12, 20, 33, 40, 40)
    ]
    index = PassageIndex.of(passages, percent)
    for _ in range(60):
        passage = rng.choice(passages)
        num_edits = len(passage) * percent // 100 + rng.randrange(3)
        mutated = apply_random_edits(rng, passage, num_edits, letters)
        prefix, suffix = (
            "".join(rng.choices(letters, k=rng.randrange(25))) for _ in range(2)
        )
        text, min_edits = prefix + mutated + suffix, {}
        for passage_ids, edits, _ in index.matches(to_code_points(f"\0{text}\0")):
            for passage_id, distance in zip(
                passage_ids.tolist(), edits.tolist(), strict=True
            ):
                min_edits[passage_id] = min(
                    distance, min_edits.get(passage_id, distance)
                )
        distances = enumerate(
            substring_edit_distance(passage, text) for passage in passages
        )
        assert min_edits == {
            n: edits for n, edits in distances if edits <= index.budgets[n]
        }


@pytest.mark.parametrize("passages_per_block", [50_000, 4])
def test_flags_fuzzy_and_partial_leaks_but_not_clean_rows(
    spark, monkeypatch, passages_per_block
):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_BLOCK", passages_per_block)
    rng = Random(1)
    essay = random_text(rng, 70)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, essay),
        (3, essay),
        (4, None),
        (5, "x"),
        (6, ""),
    ]
    leaks = [
        (1, 0, QUESTION.upper().replace(" ", "!!\n ")),
        (1, 4, QUESTION.replace("river", "reevr").replace("why", "wy")),
        (2, 0, f"{random_text(rng, 30)} {essay[130:260]}"),
        (1, 0, f"{random_text(rng, 1000) * 400} {QUESTION}"),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        QUESTION[:30],
        QUESTION[30:],
        essay[:60],
        random_text(rng, 500),
    ]
    rows = list(enumerate([*(text for _, _, text in leaks), *clean_texts]))
    docs = make_documents_df(spark, [*rows, rows[0], (None, QUESTION)]).coalesce(1)
    flagged_df = flag_leaks(docs, make_benchmark_df(spark, items))
    expected = [(True, 1, item_id, edits) for item_id, edits, _ in leaks]
    expected += [(False, 0, None, None)] * len(clean_texts)
    actual = collect_sorted_rows(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "edits"
    )
    assert actual == [(doc_id, *row) for doc_id, row in enumerate(expected)]


@pytest.mark.parametrize("percent", [0, 10, 25])
@pytest.mark.parametrize("letters", ["ab", "abcdefgh", "aš"])
def test_searches_every_passage_in_excerpt(monkeypatch, letters, percent):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", 200)
    rng = Random(percent)
    excerpts = [
        "".join(rng.choices(letters, k=length)) for length in (21, 12, 45, 20, 30)
    ]
    passages_by_excerpt = [
        [e[pos : pos + 20] for pos in range(max(len(e) - 19, 1))] for e in excerpts
    ]
    index = PassageIndex.of(excerpts, percent, 20)
    for start in range(0, 110, 3):
        mutated = apply_random_edits(
            rng, "".join(excerpts)[start : start + 22], start % 4, letters
        )
        prefix, suffix = (
            "".join(rng.choices(letters, k=rng.randrange(9))) for _ in range(2)
        )
        text, min_edits = prefix + mutated + suffix, {}
        for excerpt_ids, edits, _ in index.matches(to_code_points(f"\0{text}\0")):
            for excerpt_id, distance in zip(
                excerpt_ids.tolist(), edits.tolist(), strict=True
            ):
                min_edits[excerpt_id] = min(
                    distance, min_edits.get(excerpt_id, distance)
                )
        distances = enumerate(
            min(substring_edit_distance(p, text) for p in passages)
            for passages in passages_by_excerpt
        )
        assert min_edits == {
            n: edits for n, edits in distances if edits <= index.budgets[n]
        }


def test_finds_quotes_at_every_offset_within_max_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES_PER_BLOCK", 4)
    rng = Random(2)
    item = "".join(rng.choices("abcdefghijklmnopé\N{DESERET SMALL LETTER BEE}", k=1200))
    rows, expected = [], []
    for start in range(len(item) - 79):
        for edits in (0, 8, 9):
            # The item contains no "z", so each one adds exactly 1 to the edit distance.
            quote = list(item[start : start + 80])
            for pos in rng.sample(range(80), edits):
                quote[pos] = "z"
            if edits <= 8:
                expected.append((len(rows), 1, edits))
            rows.append(
                (len(rows), f"{random_text(rng, 5, 'xyz')} {''.join(quote)} xyz")
            )
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, [(1, item)])
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "edits") == expected


def test_attributes_shared_passage_to_lowest_item_id_regardless_of_offset(spark):
    rng = Random(3)
    shared, a, b, c = (
        "".join(rng.choices("abcdefghij", k=n)) for n in (100, 13, 27, 90)
    )
    items = [(None, shared), (2, a + shared), (3, b + shared + c), (3, c[::-1])]
    texts = [shared[10:90], shared[60:] + c[:40], c[::-1][5:85]]
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "edits") == [
        (0, 2, 0),
        (1, 3, 0),
        (2, 3, 0),
    ]


def test_span_uses_original_code_point_offsets_and_item_id_is_nullable(spark):
    text = f"\N{GRINNING FACE} İ --- {QUESTION.replace(' ', '   ')} The end."
    docs = make_documents_df(spark, [(1, "before"), (2, text)]).coalesce(1)
    (leak,) = find_leaks(docs, make_benchmark_df(spark, [(None, QUESTION)])).collect()
    assert (leak.doc_id, leak.item_id) == (2, None)
    assert text[leak.span_start : leak.span_end].split() == QUESTION.rstrip("?").split()


def test_handles_empty_tables(spark):
    assert flag_leaks(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()
    result_df = flag_leaks(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == [(1, False)]


def test_leak_rule_rejects_excessive_edit_percent():
    with pytest.raises(ValueError, match="edit_percent"):
        LeakRule(edit_percent=50)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def read_normalized_texts(table, *columns):
        rows = collect_sorted_rows(read_table(spark, sample_dir, table), *columns)
        return [
            (key, "".join(filter(str.isalnum, text.casefold()))) for key, text in rows
        ]

    items = [item for _, item in read_normalized_texts("benchmark", "item_id", "text")]
    docs = read_normalized_texts("documents", "doc_id", "text")
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        collect_sorted_rows(
            queries.decontamination(spark, sample_dir), "doc_id", "contaminated"
        )
        == expected
    )
