"""Count the pieces a unigram tokenizer produces for a text without materializing them.

An Aho-Corasick automaton finds the vocabulary matches, and a Viterbi pass tracks only the best score
and its piece count at each position. Texts are first split at boundaries that no piece can span, so
that each distinct segment is processed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from kernelframe.llm.chunks import TokenizedTexts, chunked_udf, lengths_to_offsets
from kernelframe.llm.columns import text_or_empty

SPACE_MARK = "▁"
# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
# Sums of multiples of this step are exact, so ties do not depend on the order of addition.
SCORE_STEP = 2.0**-16
CACHED_SEGMENTS = 1 << 18
MAX_CACHED_SEGMENT_LENGTH = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, with spaces encoded as U+2581.

    With ``byte_fallback``, an unknown character counts as one piece per UTF-8 byte; otherwise, consecutive
    unknown characters count as one piece. ``normalizer`` is an optional serialized SentencePiece model
    used to normalize the text first.
    """

    scores: dict[str, float]
    byte_fallback: bool = True
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str | Path, by_rank: bool = False) -> UnigramVocabulary:
        """Load a SentencePiece model. The file does not need to be available on executors.

        The scores in a BPE model are merge priorities, not log-probabilities. For such a model, use ``by_rank``
        to derive each piece's probability from its vocabulary rank using Zipf's law.
        """
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        if by_rank:
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = (
                np.round(np.log(weights / weights.sum()) / SCORE_STEP) * SCORE_STEP
            ).tolist()
        else:
            scores = [model.get_score(piece_id) for piece_id in ids]
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(i): scores[i]
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(pieces, any(map(model.is_byte, ids)), serialized)

    def count(self, text: Column | str) -> Column:
        """Count the pieces in a text's best segmentation, returning 0 for null or empty text.

        Ties at each position are broken in favour of the longest last piece, as in
        SentencePiece and ``tokenizers``. Control strings such as ``<s>`` are treated as plain text.
        """
        return chunked_udf(lambda: PieceCounter(self).count_texts, "BIGINT")(
            text_or_empty(text)
        )


class PieceCounter:
    """Per-task piece counter with an LRU cache of segment counts."""

    def __init__(self, vocabulary: UnigramVocabulary):
        scores = {
            piece.replace(SPACE_MARK, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score, 1))
        self.automaton.make_automaton()
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        self.normalizer = vocabulary.normalizer and SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        )
        self.may_cut = _build_safe_split_table([piece.encode() for piece in scores])
        self.cached_count = lru_cache(CACHED_SEGMENTS)(self.count_segment)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the pieces in each text of a chunk."""
        normalized = (
            map(self.normalizer.normalize, texts.to_pylist())
            if self.normalizer
            else texts.to_pylist()
        )
        encoded = [text.replace(SPACE_MARK, " ").encode() for text in normalized]
        data = b"".join(encoded)
        offsets = lengths_to_offsets(list(map(len, encoded)))
        byte_values = np.frombuffer(data, np.uint8)
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self.may_cut[byte_values[:-1], byte_values[1:]]
        is_start[offsets] = True
        segments = TokenizedTexts.cut_at(data, np.flatnonzero(is_start[:-1]), offsets)
        counts = [
            (
                self.cached_count(segment)
                if len(segment) <= MAX_CACHED_SEGMENT_LENGTH
                else self.count_segment(segment)
            )
            for segment in segments.distinct.to_numpy(zero_copy_only=False)
        ]
        return pa.array(
            np.diff(
                lengths_to_offsets(np.array(counts, np.int64)[segments.codes])[
                    segments.offsets
                ]
            )
        )

    def count_segment(self, segment: bytes) -> int:
        """Count the pieces in one segment using the Viterbi algorithm.

        Matches are ordered by end position, then longest first, which determines how ties are broken.
        """
        text = segment.decode()
        matches = self.automaton.iter(text)
        if not self.characters.issuperset(text):
            unknown_matches = [
                (
                    end,
                    (
                        1,
                        self.unknown_score,
                        len(character.replace(" ", SPACE_MARK).encode())
                        * self.byte_fallback,
                    ),
                )
                for end, character in enumerate(text)
                if character not in self.characters
            ]
            matches = sorted([*matches, *unknown_matches], key=itemgetter(0))
        best_scores = [0.0] + [-np.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_run_end = None
        for last_index, (length, score, n_pieces) in matches:
            end = last_index + 1
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not n_pieces:
                    n_pieces = int(unknown_run_end != last_index)
                    unknown_run_end = end
                best_scores[end], counts[end] = score, counts[end - length] + n_pieces
        return counts[-1]


def _build_safe_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that can be split without changing the piece count.

    A split is safe if no piece contains the pair and at least one of the bytes is itself a piece. This
    avoids splitting a multi-byte character or a run of unknown characters.
    """
    is_piece = np.zeros(256, bool)
    is_piece[[piece[0] for piece in pieces if len(piece) == 1]] = True
    is_safe = is_piece[:, None] | is_piece
    # Use 0xFF as the separator because it never occurs in valid UTF-8.
    joined = np.frombuffer(b"\xff".join(pieces), np.uint8)
    is_safe[joined[:-1], joined[1:]] = False
    return is_safe
