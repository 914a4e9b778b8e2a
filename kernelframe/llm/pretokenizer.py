r"""Vectorized pre-tokenization for byte-level BPE, applied to a whole chunk of texts at once.

Produces the same word boundaries as this pattern, several times faster than a regex engine::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
from tokenizers import Regex, pre_tokenizers

from kernelframe.llm.chunks import TokenizedTexts, code_points, lengths_to_offsets

NOTHING, OTHER, LETTER, NUMBER, WHITE, BLANK = range(6)
CHARACTER_CLASSES = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", WHITE: r"\s+", BLANK: " "}
# English contraction suffixes. Each forms a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def split_words(texts: list[str], special_tokens: Collection[str]) -> TokenizedTexts:
    """Split texts into UTF-8 words. Each special token is a single word and terminates the preceding text."""
    joined = "".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    special_spans = []
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        for text, offset in zip(texts, offsets):
            special_spans += [
                (offset + match.start(), offset + match.end())
                for match in pattern.finditer(text)
            ]
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True
    is_start = _word_starts(code_points(joined), is_boundary)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    data = joined.encode()
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    return TokenizedTexts.cut_at(
        data, byte_offsets[np.flatnonzero(is_start)], byte_offsets[offsets]
    )


def _word_starts(codes: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts. ``is_boundary`` marks the offsets no word may span, including both ends."""
    char_class = _classify(codes)
    prev_class = np.roll(char_class, 1)
    next_class = np.roll(char_class, -1)
    prev_class[is_boundary[:-1]] = next_class[is_boundary[1:]] = NOTHING
    is_whitespace = char_class >= WHITE
    # The last whitespace character before a word is split off its run. If it is a space, it prefixes that word.
    whitespace_starts = is_whitespace & (
        (prev_class < WHITE) | ((next_class != NOTHING) & (next_class < WHITE))
    )
    is_start = np.append(
        whitespace_starts
        | (~is_whitespace & (prev_class != char_class) & (prev_class != BLANK)),
        True,
    )
    apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start[:-1]


def _classify(codes: np.ndarray) -> np.ndarray:
    """Classify each character using the tokenizer's own regex engine, since classes vary by Unicode version."""
    class_lookup = np.zeros(codes.max(initial=0) + 1, np.uint8)
    class_lookup[codes] = OTHER
    alphabet = "".join(map(chr, np.flatnonzero(class_lookup)))
    for char_class, pattern in CHARACTER_CLASSES.items():
        runs = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        ).pre_tokenize_str(alphabet)
        class_lookup[code_points("".join(run for run, _ in runs))] = char_class
    return class_lookup.take(codes)
