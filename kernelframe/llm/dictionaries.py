"""A toxic and an ordinary zstandard dictionary, trained against each other.

Toxic text is mostly ordinary words, so a trainer that fills each dictionary with its class's most
frequent strings makes two that differ mainly by chance. Here each dictionary gets the words and phrases that
set its own class apart. The ordinary one also gets the pieces of the toxic entries that ordinary texts hold
too, so that a harmless word which resembles an insult, or is part of a threat, compresses equally well with both.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, compress

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    log,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from kernelframe.functions.vectors import element_sum, vector_sum
from kernelframe.llm import markup
from kernelframe.llm.chunks import MIX_MULTIPLIER, chunked_udf, lengths_to_offsets
from kernelframe.llm.columns import text_or_empty
from kernelframe.llm.sieve import BloomFilter
from kernelframe.storage import materialize

MIN_MATCH = 6
# Whole words where possible. Below 64 bytes zstandard stores literals as they are, so a match saves its length.
WINDOW_BYTES = 62
WINDOW = re.compile(rb".{1,%d}>|.{1,%d}" % (WINDOW_BYTES - 1, WINDOW_BYTES), re.DOTALL)
# A block that shrinks too little is stored raw, which would hide a small saving; this run always shrinks.
WINDOW_PADDING = b"\0" * 24
FILLER = b"\1"
# A hashed table tells which dictionary, if any, may hold a string.
SLOT_BITS = 21
ONLY_ORDINARY, IN_TOXIC = 1, 2

CLASSES = ("toxic", "ordinary")
# Words are judged by their stems too: their first so many characters.
STEM_CHARS = range(4, 11)


@dataclass(frozen=True)
class TrainingConfig:
    """How the dictionaries are filled. Every example is counted whatever these are.

    Entries have up to ``max_words`` words and ``max_term_bytes``, and fill up to ``dictionary_bytes``, the most
    frequent first. A term or stem sets its class apart if it occurs there with a log-likelihood ratio of
    ``min_strength`` against being spread like the labels, and if at least ``min_toxic_share`` of the examples that
    hold it are toxic, or the odds are as far the other way. Near copies of one toxic text make all its rare terms
    look like that. So the strongest ``max_candidates`` stand for election: each toxic example has
    ``votes_per_example`` for words and as many for phrases, and an entry needs ``min_votes``. Phrases are so many
    that some stand out by chance, so one gets a vote only with ``min_phrase_strength`` of the example's best term.
    """

    dictionary_bytes: int = 1 << 16
    max_words: int = 4
    max_term_bytes: int = 256
    min_strength: float = 6.0
    min_toxic_share: float = 0.8
    max_candidates: int = 50_000
    votes_per_example: int = 5
    min_votes: int = 2
    min_phrase_strength: float = 0.75


@dataclass(frozen=True)
class DictionaryPair:
    """The content of two raw zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def compressors(self) -> list[Callable[[bytes], bytes]]:
        """The toxic and the ordinary compressor."""
        # Filler puts all content at distances of the same number of bits, so a match costs the same anywhere.
        bits = (max(len(self.toxic), len(self.ordinary), 1 << 16) + 256).bit_length()
        sizes = dict(
            search_log=6, hash_log=bits, chain_log=bits + 1, window_log=bits + 1
        )
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY, min_match=MIN_MATCH, **sizes
        )
        padded = (
            FILLER * 8 + content + FILLER * (1 << bits)
            for content in (self.toxic, self.ordinary)
        )
        raw = (
            zstandard.ZstdCompressionDict(
                data, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            for data in padded
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=each, compression_params=settings
            ).compress
            for each in raw
        ]

    def gain_meter(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """A function from texts to the bytes that the toxic dictionary saves, or loses, on each of their windows.

        A window that shares no string with a dictionary compresses as it would without it. So only windows
        that share one with the toxic dictionary can gain, and are compressed first. Losses only matter beside
        gains: a text without any gain has all zeros. Where a phrase could straddle two windows, a further
        one is laid over the seam, and the first of the two counts with the larger gain.
        """
        toxic, ordinary = self.compressors()
        has_phrases = self.toxic.count(b"<") > self.toxic.count(FILLER) + 1
        holders = np.zeros(1 << SLOT_BITS, np.uint8)
        holders[_compute_hash_slots(self.ordinary)] = ONLY_ORDINARY
        holders[_compute_hash_slots(self.toxic)] = IN_TOXIC

        def saved_on(windows):
            padded = (window + WINDOW_PADDING for window in windows)
            return [len(ordinary(window)) - len(toxic(window)) for window in padded]

        def gains(text):
            windows = WINDOW.findall(text)
            held = holders.take(_compute_hash_slots(text))
            if IN_TOXIC not in held:
                return np.zeros(len(windows), int)
            kinds = np.maximum.reduceat(
                held, lengths_to_offsets(list(map(len, windows)))[:-1]
            )
            saved = np.zeros(len(windows), int)
            may_gain = kinds == IN_TOXIC
            may_lose = kinds == ONLY_ORDINARY
            saved[may_gain] = saved_on(compress(windows, may_gain))
            if has_phrases and len(
                seams := np.flatnonzero(may_gain[:-1] & may_gain[1:])
            ):
                saved[seams] = np.maximum(
                    saved[seams],
                    saved_on(
                        _get_boundary_words(*windows[at : at + 2]) for at in seams
                    ),
                )
            if saved.max() <= 0:
                return np.zeros_like(saved)
            saved[may_lose] = saved_on(compress(windows, may_lose))
            return saved

        return lambda texts: list(map(gains, markup.mark_up_texts(texts)))


def _compute_hash_slots(data: bytes) -> np.ndarray:
    """A hash of the shortest string that could match, at every position."""
    slots = np.ndarray(len(data), "<u8", data + bytes(8), strides=1) & np.uint64(
        256**MIN_MATCH - 1
    )
    slots *= MIX_MULTIPLIER
    slots >>= np.uint64(64 - SLOT_BITS)
    return slots.view(np.int64)


def _get_boundary_words(first: bytes, second: bytes) -> bytes:
    """The whole words around the seam of two windows."""
    halves = first[-WINDOW_BYTES // 2 :] + second[: WINDOW_BYTES // 2]
    return halves[max(0, halves.find(b"<")) : halves.rfind(b">") + 1]


@dataclass(frozen=True)
class TrainingExamples:
    """Distinct labelled ``texts`` in folds, and how often each fold's classes hold their ``terms`` and ``stems``.

    ``base_rates`` are the shares of toxic examples without each fold, and last among all.
    """

    texts: DataFrame
    terms: DataFrame
    stems: DataFrame
    terms_of_text: Column
    base_rates: np.ndarray
    n_folds: int
    training: TrainingConfig

    @classmethod
    def of(
        cls,
        labelled: DataFrame,
        label: str,
        n_folds: int,
        training: TrainingConfig = TrainingConfig(),
    ) -> TrainingExamples:
        """Count all words of the rows with a ``text`` and a ``label``, and the phrases that toxic ones share."""
        texts = labelled.select(
            text_or_empty().alias("text"),
            (col(label).cast("int") == 1).alias("is_toxic"),
        )
        texts = texts.dropna().distinct().withColumn("example", xxhash64("text"))
        texts = materialize(texts.withColumn("fold", pmod("example", lit(n_folds))))
        base_rates = _base_rates(texts, n_folds)

        # With fewer toxic examples a term cannot be strong enough, even if no ordinary one holds it.
        fewest = max(
            training.min_votes,
            training.min_strength
            / -np.log(base_rates[base_rates > 0].min(initial=0.5)),
        )
        hash_all = partial(markup.phrase_hashes, max_words=training.max_words)
        hashes = explode_outer(
            chunked_udf(lambda: hash_all, "ARRAY<BIGINT>")("text")
        ).alias("hash")
        shared = (
            texts.filter("is_toxic")
            .select(hashes)
            .dropna()
            .groupBy("hash")
            .count()
            .filter(col("count") >= fewest)
        )
        find = partial(
            markup.terms,
            max_words=training.max_words,
            phrases=BloomFilter.of(materialize(shared.select("hash"))),
        )
        terms_of_text = explode_outer(
            chunked_udf(lambda: find, "ARRAY<STRING>")("text")
        )

        def by_fold(is_counted):
            return array(
                *(
                    count_if(is_counted & (col("fold") == fold))
                    for fold in range(n_folds)
                )
            )

        toxic = by_fold(col("is_toxic")).alias("toxic")
        ordinary = by_fold(~col("is_toxic")).alias("ordinary")
        terms = texts.withColumn("term", terms_of_text).filter(
            octet_length("term") <= training.max_term_bytes
        )
        terms = materialize(terms.groupBy("term").agg(toxic, ordinary))
        stems = (
            _with_stems(terms)
            .groupBy("stem")
            .agg(*(vector_sum(name, n_folds).alias(name) for name in CLASSES))
        )
        stems = materialize(stems.filter(element_sum("toxic") >= fewest))
        return cls(texts, terms, stems, terms_of_text, base_rates, n_folds, training)

    def in_fold(self, fold: int) -> DataFrame:
        """The texts of one fold."""
        return self.texts.filter(col("fold") == fold)

    def train(self) -> list[DictionaryPair]:
        """One pair without each fold, and last the pair from all examples.

        All are trained in the same jobs, in which the column ``left_out`` tells them apart.
        """
        base_rate = lit(self.base_rates)[col("left_out")]
        room = self.training.dictionary_bytes
        elected = map(
            _drop_redundant_terms, self._most_frequent(self._toxic_terms(base_rate))
        )
        toxic = [
            _select_entries_within_budget(_mark_up_entries(rows), room)
            for rows in elected
        ]
        ordinary = map(
            _mark_up_entries, self._most_frequent(self._ordinary_terms(base_rate))
        )

        shared = posexplode_outer(_matching_substrings("term", toxic)).alias(
            "left_out", "pieces"
        )
        pieces = self.terms.select("ordinary", shared).withColumn(
            "entry", explode("pieces")
        )
        pieces = pieces.groupBy("left_out", "entry").agg(
            F.sum(self._in_other_folds("ordinary")).alias("count")
        )
        lookalikes = (
            [bytes(row.entry) for row in rows]
            for rows in self._most_frequent(pieces.filter("count > 0"))
        )
        ordinary = (
            _select_entries_within_budget(first + second, room)
            for first, second in zip(lookalikes, ordinary)
        )
        return [
            DictionaryPair(*map(FILLER.join, entries))
            for entries in zip(toxic, ordinary)
        ]

    def _in_other_folds(self, counts: str) -> Column:
        return sum(
            when(col("left_out") != fold, col(counts)[fold]).otherwise(0)
            for fold in range(self.n_folds)
        )

    def _judged(self, counts: DataFrame, base_rate: Column) -> DataFrame:
        """Counts for each pair, with their ``share`` of toxic examples and their ``strength``."""

        def without(left_out):
            folds = [fold for fold in range(self.n_folds) if fold != left_out]
            totals = (
                sum(col(name)[fold] for fold in folds).alias(name) for name in CLASSES
            )
            return struct(lit(left_out).alias("left_out"), *totals)

        repeated = counts.select(
            counts.columns[0], inline(array(*map(without, range(self.n_folds + 1))))
        )
        toxic = col("toxic")
        ordinary = col("ordinary")
        share = try_divide(toxic, toxic + ordinary)
        ratios = (toxic, try_divide(share, base_rate)), (
            ordinary,
            try_divide(1 - share, 1 - base_rate),
        )
        strength = sum(coalesce(count * log(ratio), lit(0)) for count, ratio in ratios)
        return repeated.withColumns({"share": share, "strength": strength})

    def _toxic_terms(self, base_rate: Column) -> DataFrame:
        """The elected terms, as ``left_out, entry, count, strength``."""
        rules = self.training
        most = self.training.max_candidates * (self.n_folds + 1)
        leans_toxic = col("share") >= rules.min_toxic_share
        stems, terms = (
            self._judged(counts, base_rate).filter(leans_toxic)
            for counts in (self.stems, self.terms)
        )
        stems = stems.select("left_out", "stem", "strength").filter(
            col("strength") >= rules.min_strength
        )
        stems = stems.orderBy(desc("strength"), "stem", "left_out").limit(most)

        terms = _with_stems(terms.drop("strength")).join(
            broadcast(stems), ["left_out", "stem"]
        )
        terms = terms.groupBy("left_out", "term", "toxic").agg(
            expr("max(struct(strength, stem)) AS best")
        )
        terms = broadcast(
            materialize(
                terms.orderBy(desc("best"), desc("toxic"), "term", "left_out").limit(
                    most
                )
            )
        )

        seen = self.texts.filter("is_toxic").withColumn("term", self.terms_of_text)
        ballots = (
            seen.join(terms, "term")
            .filter("fold != left_out")
            .select("example", "left_out", "best")
            .distinct()
        )
        is_phrase = col("best.stem").contains(" ")
        voter = ("example", "left_out")
        place = row_number().over(
            Window.partitionBy(*voter, is_phrase).orderBy(desc("best"))
        )
        least = (
            F.max("best.strength").over(Window.partitionBy(*voter))
            * rules.min_phrase_strength
        )
        is_cast = (place <= rules.votes_per_example) & (
            ~is_phrase | (col("best.strength") >= least)
        )
        votes = (
            ballots.withColumn("is_cast", is_cast)
            .filter("is_cast")
            .groupBy("left_out", "best")
            .count()
        )
        elected = votes.filter(col("count") >= rules.min_votes).join(
            terms, ["left_out", "best"]
        )
        return elected.selectExpr(
            "left_out", "term AS entry", "toxic AS count", "best.strength"
        )

    def _ordinary_terms(self, base_rate: Column) -> DataFrame:
        """The terms that set ordinary examples apart, as ``left_out, entry, count``."""
        odds = try_divide(base_rate, 1 - base_rate)
        toxic_share = self.training.min_toxic_share
        leans_ordinary = col("toxic") * toxic_share <= col("ordinary") * odds * odds * (
            1 - toxic_share
        )
        terms = self._judged(self.terms, base_rate).filter(
            leans_ordinary & (col("share") < base_rate)
        )
        terms = terms.filter(col("strength") >= self.training.min_strength)
        return terms.selectExpr("left_out", "term AS entry", "ordinary AS count")

    def _most_frequent(self, entries: DataFrame) -> list[list[Row]]:
        """For each pair, about as many of its rows as a dictionary could hold, by falling ``count``."""
        most = self.training.dictionary_bytes // MIN_MATCH * (self.n_folds + 1)
        rows = entries.orderBy(desc("count"), "entry", "left_out").take(most)
        return [
            [row for row in rows if row.left_out == pair]
            for pair in range(self.n_folds + 1)
        ]


def _base_rates(texts: DataFrame, n_folds: int) -> np.ndarray:
    sizes = np.zeros((n_folds + 1, 2))
    for fold, is_toxic, count in texts.groupBy("fold", "is_toxic").count().collect():
        sizes[fold, int(is_toxic)] = count
    others = sizes.sum(axis=0) - sizes
    return others[:, 1] / np.maximum(1, others.sum(axis=1))


def _mark_up_entries(rows: list[Row]) -> list[bytes]:
    return markup.mark_up_texts(pa.array([row.entry for row in rows], pa.string()))


def _select_entries_within_budget(entries: list[bytes], room: int) -> list[bytes]:
    """The first entries that fit, with the very first last, where the compressor looks first."""
    ends = np.cumsum([len(entry) + len(FILLER) for entry in entries])
    return entries[: np.searchsorted(ends, room)][::-1]


def _drop_redundant_terms(rows: list[Row]) -> list[Row]:
    """Leave out the terms that owe their standing to a stronger one, which is part of them or always around them."""
    by_term = {row.entry: row for row in rows}
    echoes = set()
    for whole in rows:
        words = whole.entry.split(" ")
        for start, end in combinations(range(len(words) + 1), 2):
            part = by_term.get(" ".join(words[start:end]), whole)
            if part.strength > whole.strength:
                echoes.add(whole)
            elif part.strength < whole.strength and part["count"] == whole["count"]:
                echoes.add(part)
    return [row for row in rows if row not in echoes]


def _with_stems(terms: DataFrame) -> DataFrame:
    """Each term with each ``stem``: itself, closed by a bracket, and for a word its beginnings."""
    whole = concat("term", lit(">"))
    beginnings = array_distinct(
        array(whole, *(substring(whole, 1, chars) for chars in STEM_CHARS))
    )
    return terms.withColumn(
        "stem", explode(when(whole.contains(" "), array(whole)).otherwise(beginnings))
    )


def _matching_substrings(term: str, entry_lists: Sequence[list[bytes]]) -> Column:
    """For each list of toxic entries, the longest pieces of a term that they would match."""

    def prepare():
        finders = list(map(_build_substring_matcher, entry_lists))
        nested = pa.list_(pa.list_(pa.binary()))
        return lambda terms: pa.array(
            [[find(data) for find in finders] for data in markup.mark_up_texts(terms)],
            nested,
        )

    return chunked_udf(prepare, "ARRAY<ARRAY<BINARY>>")(term)


def _build_substring_matcher(entries: list[bytes]) -> Callable[[bytes], list[bytes]]:
    """Finds the pieces of a term that match the entries. A term that holds a whole entry is no lookalike."""
    # The automaton takes strings, so bytes pass through it as Latin-1. The filler keeps it from being empty.
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for entry in (each.decode("latin-1") for each in (FILLER * MIN_MATCH, *entries)):
        for piece in (
            entry,
            *(
                entry[start : start + MIN_MATCH]
                for start in range(len(entry) - MIN_MATCH + 1)
            ),
        ):
            automaton.add_word(piece)
    automaton.make_automaton()

    def find(data):
        spans = []
        for last, length in automaton.iter(data.decode("latin-1")):
            if length > MIN_MATCH:
                return []
            start = (
                spans.pop()[0] if spans and spans[-1][1] == last else last + 1 - length
            )
            spans.append((start, last + 1))
        return [data[start:end] for start, end in spans]

    return find
