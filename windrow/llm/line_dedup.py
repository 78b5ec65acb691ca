"""Deduplication of repeated runs of lines using winnowing (Schleimer et al., 2003).

A *window* is a sequence of lines just long enough to qualify for removal, and its *fingerprint* is
the line with the minimum hash. Identical windows select the same line, so every repeated run is
guaranteed to share a fingerprint with its first occurrence. A join finds the positions of repeated
fingerprints, each is extended left and right over the windows that selected it, and overlapping or
adjacent matches are merged into runs.

Extending all pairs of positions would be quadratic in a boilerplate line's frequency. Instead, each
extension is matched with its earliest occurrence, which removes exactly the same lines.
Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrow.llm.shuffles import salted_join, store
from windrow.llm.tables import deduplicate_documents
from windrow.operators.joins import broadcast_if_small

_RUNS_TYPE = "ARRAY<STRUCT<first_line: INT, last_line: INT>>"
_BYTES_PER_RUN = 64


@dataclass(frozen=True)
class RepeatedRunRule:
    """Thresholds for removing a repeated run: ``min_lines`` lines or ``min_chars`` characters.

    A text whose lines exactly match those of an earlier text is removed regardless of length.
    """

    min_lines: int = 3
    min_chars: int = 200

    def __post_init__(self) -> None:
        if self.min_lines < 1 or self.min_chars < 1:
            raise ValueError("a run needs at least one line and one character")


def find_repeated_runs(
    docs: DataFrame, rule: RepeatedRunRule = RepeatedRunRule()
) -> DataFrame:
    """Return ``doc_id`` and the ``runs`` to remove (0-based line ranges) for affected documents.

    A run is repeated if the same lines start earlier, either in a document with a lower id or in
    the same document. Lines are split on LF, trimmed of spaces, tabs and CR, and compared using
    128 bits of hash. Blank lines are ignored, so they neither count towards a run nor break one.
    Rows with a null id are dropped, and duplicate rows are treated as one document.
    """
    return _compute_runs(deduplicate_documents(docs.select("doc_id", "text")), rule)


def drop_repeated_runs(
    docs: DataFrame, rule: RepeatedRunRule = RepeatedRunRule()
) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs` from each document's ``text``.

    Also returns ``doc_id``, ``n_lines`` (before removal), ``removed_lines`` and ``removed_chars``.
    Texts with no repeated runs are unchanged, including nulls. A duplicate of an earlier text
    becomes empty, apart from any leading or trailing blank lines.
    """
    docs = deduplicate_documents(docs.select("doc_id", "text"))
    runs = store(_compute_runs(docs, rule), "runs", runs=F.sum(F.size("runs")))
    estimated_bytes = runs.size + _BYTES_PER_RUN * (runs.measures["runs"] or 0)

    run_indices = F.transform(
        "runs", lambda run: F.sequence(run.first_line, run.last_line)
    )
    removed_indices = F.flatten(run_indices)
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    cleaned = (
        docs.join(broadcast_if_small(runs.rows, estimated_bytes), "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn(
            "rest", F.when(F.isnull("runs"), F.col("text")).otherwise(cleaned_text)
        )
    )

    def zero_if_null(column: Column) -> Column:
        return F.coalesce(column, F.lit(0)).cast("long")

    return cleaned.select(
        "doc_id",
        F.col("rest").alias("text"),
        zero_if_null(F.array_size("lines")).alias("n_lines"),
        zero_if_null(F.array_size(removed_indices)).alias("removed_lines"),
        zero_if_null(F.length("text") - F.length("rest")).alias("removed_chars"),
    )


def _compute_runs(docs: DataFrame, rule: RepeatedRunRule) -> DataFrame:
    with store(_compute_fingerprints(docs, rule), "fingerprints") as fingerprints:
        repeated = (
            fingerprints.rows.groupBy("fingerprint").count().filter(F.col("count") > 1)
        )
        anchors = salted_join(
            fingerprints.rows,
            repeated.drop("count"),
            ["fingerprint"],
            spread_by=["doc_id", "line"],
        )
        extensions = store(_extend_anchors(anchors), "extensions").rows

    position = F.struct("doc_id", "first_line")
    join_keys = ["fingerprint", "surroundings"]
    first_seen = extensions.groupBy(*join_keys).agg(F.min(position).alias("origin"))
    matches = salted_join(
        extensions, first_seen, join_keys, spread_by=["doc_id", "first_line"]
    )
    duplicates = matches.filter(position > F.col("origin"))
    spans = F.sort_array(F.collect_set(F.struct("first_line", "last_line")))
    return duplicates.groupBy("doc_id").agg(spans.alias("spans")).transform(_merged)


def _compute_fingerprints(docs: DataFrame, rule: RepeatedRunRule) -> DataFrame:
    """Return one row per line that has the minimum hash in at least one window.

    ``near`` holds the line and its neighbours on both sides. ``windows`` lists the slices of
    ``near``, as ``start`` and ``length``, that selected this line. Ties go to the first line.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            line_number.alias("number"),
            F.xxhash64(F.lit(1), line).alias("check"),
            F.length(line).alias("chars"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line.chars > 0
    )
    # Always allow two-line windows: they overlap, so they also cover blank lines within a run.
    radius = max(rule.min_lines - 1, 1)

    def get_line_context(line: Column, index: Column) -> Column:
        num_before = F.least(index, F.lit(radius))
        # Avoid slice here: inside a lambda, it would copy all of the document's lines per line.
        indices = F.sequence(
            index - num_before, F.least(index + radius, F.size("lines") - 1)
        )
        context = F.transform(indices, lambda i: F.col("lines")[i])
        return F.struct(
            line.alias("own"), num_before.alias("before"), context.alias("near")
        )

    def selects_current_line(window: Column) -> Column:
        window_lines = F.slice("near", window.start, window.length)
        num_chars = F.aggregate(
            window_lines, F.lit(0), lambda acc, line: acc + line.chars
        )
        in_bounds = (window.start >= 1) & (
            window.start + window.length <= F.size("near") + 1
        )
        # The context has fewer than ``min_lines`` lines only if it covers the entire text.
        required_lines = F.least(F.size("near"), F.lit(rule.min_lines))
        meets_threshold = (window.length >= required_lines) | (
            num_chars >= rule.min_chars
        )
        return F.when(
            in_bounds, (F.array_min(window_lines) == F.col("own")) & meets_threshold
        )

    candidate_windows = [
        F.struct(
            (F.col("before") + 1 - offset).alias("start"), F.lit(length).alias("length")
        )
        for length in range(1, radius + 2)
        for offset in range(length)
    ]
    fingerprint_struct = F.struct(
        F.col("own.hash").alias("fingerprint"),
        F.col("own.number").alias("line"),
        "near",
        F.filter(F.array(*candidate_windows), selects_current_line).alias("windows"),
    )
    return (
        docs.select("doc_id", lines.alias("lines"))
        .select("doc_id", F.inline(F.transform("lines", get_line_context)))
        .select("doc_id", F.inline(F.array(fingerprint_struct)))
        .filter(F.size("windows") > 0)
    )


def _extend_anchors(anchors: DataFrame) -> DataFrame:
    """Extend each anchor in both directions, producing one row per window that selected it."""
    slices = F.transform(
        "windows", lambda window: F.slice("near", window.start, window.length)
    )
    return anchors.select(
        "doc_id", "fingerprint", F.explode(slices).alias("lines")
    ).select(
        "doc_id",
        "fingerprint",
        F.xxhash64("lines.check").alias("surroundings"),
        F.array_min("lines.number").alias("first_line"),
        F.array_max("lines.number").alias("last_line"),
    )


def _merged(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent line ``spans`` into contiguous ``runs``."""
    span_lines = F.transform(
        "spans", lambda span: F.sequence(span.first_line, span.last_line)
    )
    line_nums = F.col("numbers")

    def find_bounds(step: int) -> Column:
        return F.filter(
            line_nums, lambda n, i: ~F.get(line_nums, i + step).eqNullSafe(n + step)
        )

    return matches.select(
        "doc_id", F.sort_array(F.array_distinct(F.flatten(span_lines))).alias("numbers")
    ).select(
        "doc_id",
        F.arrays_zip(find_bounds(-1), find_bounds(1)).cast(_RUNS_TYPE).alias("runs"),
    )
