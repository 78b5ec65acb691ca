"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
those matches tracks two values per position, the best score so far and the number of pieces on
that path, so it needs neither backpointers nor token ids.

Tie-breaking matches the Unigram model of the ``tokenizers`` library: scores are summed in double
precision, and among equal-scoring paths to a position the one with the longest last piece wins. An
out-of-vocabulary character scores ten below the lowest-scoring piece. With byte fallback it counts
as one token per UTF-8 byte; otherwise each run of such characters is one unknown token.
"""

import math
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from windrow.llm.batches import (
    Columns,
    BroadcastModel,
    TextBatch,
    map_text_batches,
    segment_sums,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_PATTERN = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
_COUNT_BATCH_SIZE = 2 * 2**20
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64


class PieceCounter(dict):
    """Counts the pieces in normalised texts, caching the count for each word."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        # If no piece spans a word boundary, words can be tokenized independently.
        self._words_are_apart = (
            all(map(_WORD_PATTERN.fullmatch, scores)) and SPACE_MARK in scores
        )

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """Return the number of pieces in the best segmentation of each text."""
        batch = TextBatch.of(pa.array(texts, pa.string()))
        data = batch.data
        is_boundary = np.zeros(len(batch.data) + 1, bool)
        if self._words_are_apart:
            first, second, third = SPACE_MARK.encode()
            marks = np.flatnonzero(data == first)
            marks = marks[(data[marks + 1] == second) & (data[marks + 2] == third)]
            is_boundary[marks] = True
            is_boundary[marks + 3] = False
        is_boundary[batch.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self.__getitem__, distinct), np.int64)[
            encoded.indices.to_numpy()
        ]
        return segment_sums(counts, np.searchsorted(offsets, batch.offsets), np.int64)

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, then longest first.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown_characters(text)], key=itemgetter(0)
            )
        # Entry i is the state after character i; the initial state is stored at index -1.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for end, (length, score, n_pieces) in matches:
            if (total := scores[end - length] + score) > scores[end]:
                if not n_pieces:
                    n_pieces = last_unknown != end - 1
                    last_unknown = end
                scores[end] = total
                counts[end] = counts[end - length] + n_pieces
        return counts[len(text) - 1]

    def _unknown_characters(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Yield a match for each out-of-vocabulary character.

        Its piece count is its UTF-8 length with byte fallback, or else 0, meaning one per run.
        """
        for position, char in enumerate(text):
            if char not in self._characters:
                yield position, (
                    1,
                    self._unknown_score,
                    self._byte_fallback * len(char.encode()),
                )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, by default ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(directory, name)


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map pieces to their scores, excluding control, unknown, byte and unused pieces."""
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = (
        n for n in range(len(model)) if not any(check(n) for check in reserved_checks)
    )
    return {model.id_to_piece(n): model.get_score(n) for n in piece_ids}


def count_tokens(
    docs: DataFrame, model_file: str | Path, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_cols`` and the token count of its full ``text`` as ``n_tokens``.

    The SentencePiece model in ``model_file``, which only needs to exist on the driver, supplies the
    normalisation, pieces and scores. It is always treated as a unigram model. Null and empty texts
    have no tokens, and strings such as ``</s>`` are treated as plain text. Every row is counted,
    including duplicates and rows with a null id.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, Path(model_file).read_bytes())

    def create_batch_counter():
        model = SentencePieceProcessor(model_proto=broadcast_model.load())
        counter = PieceCounter(
            get_piece_scores(model), any(map(model.is_byte, range(len(model))))
        )

        def count_batch(texts: TextBatch) -> Columns:
            return [counter.count([model.normalize(text) for text in texts.strings()])]

        return count_batch

    return map_text_batches(
        docs, create_batch_counter, "n_tokens BIGINT", keep_cols, _COUNT_BATCH_SIZE
    )
