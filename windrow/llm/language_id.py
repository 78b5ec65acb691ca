"""Language identification using prediction by partial matching (PPM).

A byte-level context tree is trained for each language on all of its labelled texts. The trees are
then frozen, and a text is assigned to the language whose tree compresses it into the fewest bits.

A text in an unknown language still has a best match. Such texts can be detected by their low
*familiarity*: the fraction of letters encoded in fewer than the eight bits of an uncompressed byte.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrow.llm.batches import (
    Columns,
    BroadcastModel,
    TextBatch,
    map_text_batches,
    pieces,
    segment_sums,
)
from windrow.llm.context_trees import MAX_ORDER, ContextTree, gram_mask, iter_ngrams
from windrow.llm.shuffles import store

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
MIN_LETTERS_FOR_FAMILIARITY = 256

_PREDICTION_SCHEMA = """
    lang_pred STRING, score DOUBLE, code_bits DOUBLE, has_letter BOOLEAN, familiarity DOUBLE
"""
_IS_LETTER_BYTE = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
_COUNT_CHUNK_BYTES = 8 * 2**20
_SCORE_CHUNK_BYTES = 2 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: TextBatch) -> np.ndarray:
        """Return the code length in bits of each full text (rows) for each language (columns)."""
        return self._code(texts)[0]

    def _code(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths and familiarity ratios, both with shape (texts, languages)."""
        bits, familiar_counts = np.zeros((2, len(texts), len(self.trees)))
        letter_counts = np.zeros(len(texts))
        for ngrams, offsets in iter_ngrams(texts, self.order):
            encoded = pc.dictionary_encode(pa.array(ngrams))
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            indices = encoded.indices.to_numpy().astype(np.intp)
            is_letter = _IS_LETTER_BYTE[unique_ngrams & 0xFF][inverse]
            letter_counts += segment_sums(is_letter[indices], offsets)
            for i, tree in enumerate(self.trees.values()):
                lengths = tree.code_lengths(unique_ngrams)[inverse]
                bits[:, i] += segment_sums(lengths[indices], offsets)
                familiar_counts[:, i] += segment_sums(
                    (is_letter & (lengths < 8))[indices], offsets
                )
        return bits, familiar_counts / np.maximum(letter_counts, 1)[:, None]

    def predict(self, texts: TextBatch) -> Columns:
        """Compute the prediction columns for :func:`identify_languages`."""
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts.strings()])
        if not self.trees:
            zeros = np.zeros(len(texts))
            return (
                [UNDETERMINED] * len(texts),
                zeros,
                [None] * len(texts),
                has_letter,
                zeros,
            )
        bits, familiar_ratios = self._code(texts)
        min_bits = bits.min(axis=1)
        best_idx = bits.argmin(axis=1)
        language = np.where(
            has_letter, np.array(list(self.trees), object)[best_idx], UNDETERMINED
        )
        score = has_letter / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        familiarity = has_letter * familiar_ratios[np.arange(len(texts)), best_idx]
        return language, score, min_bits, has_letter, familiarity


def learn_languages(
    docs: DataFrame, order: int = 4, max_grams: int = 2**20
) -> LanguageModel:
    """Train on every ``text`` with a ``lang`` label, using contexts of up to ``order`` bytes.

    Rows are not deduplicated. To limit model size, the budget of ``max_grams`` n-grams per order is
    split evenly across languages: an n-gram is kept if its relative frequency in its language is at
    least ``num_languages / max_grams``. Rarer n-grams are encoded by escaping to a shorter context.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")
    with store(_count_highest_order_ngrams(docs, order), "grams") as ngrams:
        totals = ngrams.rows.groupBy("lang").agg(F.sum("count").alias("size"))
        num_languages = totals.count()
        if num_languages > MAX_LANGUAGES:
            raise ValueError(
                f"{num_languages} different labels cannot all be languages"
            )
        counts = _with_lower_order_ngrams(ngrams.rows, order).join(
            F.broadcast(totals), "lang"
        )
        frequent = counts.filter(
            F.col("count") >= F.col("size") * (num_languages / max_grams)
        )
        ngram_table = frequent.drop("size").toArrow()

    def get_ngram_counts(language: str, depth: int) -> tuple[np.ndarray, np.ndarray]:
        level = ngram_table.filter(
            (pc.field("lang") == language) & (pc.field("order") == depth)
        )
        sorted_level = level.sort_by("gram")
        return sorted_level["gram"].to_numpy(), sorted_level["count"].to_numpy()

    trees = {
        language: ContextTree.from_counts(
            [get_ngram_counts(language, n) for n in range(order + 1)]
        )
        for language in sorted(ngram_table["lang"].unique().to_pylist())
    }
    return LanguageModel(order, trees)


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Predict the language of each row's full ``text``, passing through the ``keep`` columns.

    ``lang_pred`` is the language with the shortest code length, ``code_bits``, with ties broken
    alphabetically. ``score`` is its posterior probability under a uniform prior over the trained
    languages. ``familiarity`` is the fraction of letter bytes it encodes in under eight bits.
    All non-ASCII bytes count as letters; ASCII digits and punctuation are language-neutral.

    The prediction is ``und``, with ``score`` and ``familiarity`` of 0, if the model has no
    languages or the text is null or has no letters (see ``has_letter``). Every row is scored,
    including duplicates and rows with a null id.
    """
    bc_model = BroadcastModel(docs.sparkSession, model)
    return map_text_batches(
        docs,
        lambda: bc_model.load().predict,
        _PREDICTION_SCHEMA,
        keep,
        _SCORE_CHUNK_BYTES,
    )


def cross_fit_models(docs: DataFrame) -> list[tuple[DataFrame, LanguageModel]]:
    """Split the rows into two folds and pair each with a model trained on the other fold.

    A tree gives its own training texts high familiarity regardless of script, so they must be
    scored out of fold. Identical texts go to the same fold. To avoid losing rare languages, a fold
    uses its own tree for a language if the other fold has fewer than
    ``MIN_LETTERS_FOR_FAMILIARITY`` letters in that language and no more than this fold has.
    """
    in_first_fold = F.xxhash64("text") % 2 == 0
    folds = [docs.filter(in_first_fold), docs.filter(~in_first_fold)]
    model_0, model_1 = map(learn_languages, folds)
    return [
        (folds[0], _fill_missing_languages(model_1, model_0)),
        (folds[1], _fill_missing_languages(model_0, model_1)),
    ]


def _fill_missing_languages(
    model: LanguageModel, fallback: LanguageModel
) -> LanguageModel:
    def count_letters(tree: ContextTree) -> int:
        return tree.levels[0].counts[_IS_LETTER_BYTE[tree.levels[0].grams]].sum()

    trees = dict(model.trees)
    for language, tree in fallback.trees.items():
        num_letters = count_letters(trees[language]) if language in trees else 0
        if num_letters < MIN_LETTERS_FOR_FAMILIARITY and num_letters <= count_letters(
            tree
        ):
            trees[language] = tree
    return LanguageModel(model.order, dict(sorted(trees.items())))


def _count_highest_order_ngrams(docs: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _ in pieces(batches, _COUNT_CHUNK_BYTES):
            for language in chunk["lang"].unique():
                texts = TextBatch.of(
                    chunk["text"].filter(pc.equal(chunk["lang"], language))
                )
                for ngrams, _ in iter_ngrams(texts, order):
                    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                    labels = pa.repeat(language, len(unique_ngrams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": unique_ngrams, "count": counts}
                    )

    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        count_partition, "lang STRING, gram BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _with_lower_order_ngrams(counts: DataFrame, order: int) -> DataFrame:
    suffixes = [
        F.col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1)
    ]
    ngrams = counts.select(
        "lang", F.posexplode(F.array(*suffixes)).alias("order", "gram"), "count"
    )
    return ngrams.groupBy("lang", "order", "gram").agg(F.sum("count").alias("count"))
