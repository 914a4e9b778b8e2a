"""Language identification with hyperdimensional n-gram profiles.

Each letter is assigned a random vector of +1/-1 values. An n-gram is encoded by binding its letters: their
vectors are rotated by position and multiplied element-wise. A text vector bundles (sums) its n-gram vectors,
and a language profile bundles its text vectors. Each text is assigned the language with the highest cosine
similarity. See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing", 2016.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, posexplode, sort_array, struct

from kernelframe.functions.batches import (
    arrow_schema,
    collect_small,
    to_batch,
    to_matrix,
)
from kernelframe.functions.runtime import release_memory, freeze_worker_gc
from kernelframe.llm.chunks import chunk_slices, chunked_udf, letter_codes
from kernelframe.llm.columns import text_or_empty

UNDETERMINED = "und"
ORDER = 3
LETTER_BITS = 21
LETTER_MASK = (1 << LETTER_BITS) - 1
NGRAMS_PER_PRODUCT = 256
TRAINING_CHUNK_SIZE = 4 << 20
SCORING_CHUNK_SIZE = 256 << 10
PARTIAL_PROFILE_SCHEMA = "lang STRING, profile ARRAY<DOUBLE>"


class Encoder:
    """Encodes texts as hypervectors. Letter vectors are bit-packed, so binding is an XOR."""

    def __init__(self, dimensions: int, seed: int):
        self.dimensions, self.seed = dimensions, seed

    def letter(self, code_point: int) -> np.ndarray:
        """Return a letter's pseudorandom vector, derived by hashing its full code point."""
        digest = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.frombuffer(digest, np.uint8)

    def bind(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(slice, bits)`` batches with one row per n-gram, where bit 1 encodes -1 and bit 0 encodes +1."""
        code_points = (ngrams >> LETTER_BITS * np.arange(ORDER)[:, None]) & LETTER_MASK
        alphabet, letter_ids = np.unique(code_points, return_inverse=True)
        letter_vectors = np.array(list(map(self.letter, alphabet)), np.uint8).reshape(
            -1, self.dimensions // 8
        )
        rotated = [np.roll(letter_vectors, pos, axis=1) for pos in range(ORDER)]
        for start in range(0, len(ngrams), NGRAMS_PER_PRODUCT):
            batch = slice(start, start + NGRAMS_PER_PRODUCT)
            packed = reduce(
                np.bitwise_xor,
                (vectors[ids[batch]] for vectors, ids in zip(rotated, letter_ids)),
            )
            yield batch, np.unpackbits(packed, axis=1)

    def bundle(self, texts: list[str], together: bool = False) -> np.ndarray:
        """Return one vector per text, or their sum if ``together`` is set. Texts without letters encode to zero."""
        ngrams, weights = zip(*map(weighted_grams, texts))
        encoded = pa.array(np.concatenate(ngrams)).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        columns = encoded.indices.to_numpy()
        if together:
            weight_matrix = np.bincount(columns, np.concatenate(weights)).astype(
                np.float32
            )[None, :]
        else:
            weight_matrix = np.zeros((len(texts), len(distinct_ngrams)), np.float32)
            weight_matrix[
                np.repeat(np.arange(len(texts)), list(map(len, ngrams))), columns
            ] = np.concatenate(weights)
        negative_sums = np.zeros((len(weight_matrix), self.dimensions), np.float32)
        for batch, bits in self.bind(distinct_ngrams):
            negative_sums += weight_matrix[:, batch] @ bits.astype(np.float32)
        return weight_matrix.sum(axis=1, keepdims=True) - 2 * negative_sums


def weighted_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, weighted by the square roots of their relative frequencies.

    The weights have unit L2 norm, so neither repeated words nor long texts dominate a profile.
    """
    letters = letter_codes(text).astype(np.int64)
    ngram_count = max(0, len(letters) - ORDER + 1)
    packed = sum(
        letters[pos : pos + ngram_count] << pos * LETTER_BITS for pos in range(ORDER)
    )
    ngrams, counts = np.unique(packed, return_counts=True)
    return ngrams, np.sqrt(counts / max(1, ngram_count))


@dataclass(frozen=True)
class LanguageProfiles:
    """A language classifier with one unit-norm prototype per entry in the sorted ``languages`` tuple."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def fit(
        cls, docs: DataFrame, dimensions: int = 2048, seed: int = 0
    ) -> LanguageProfiles:
        """Fit one prototype per ``lang`` from the ``text`` column in a single pass, without shuffling text.

        Rows with a null language or no letters are ignored. Duplicate rows each contribute to the prototype.
        """
        if dimensions < 8 * ORDER or dimensions % 8:
            raise ValueError(
                f"dimensions must be a multiple of 8 and at least {8 * ORDER}"
            )
        schema = arrow_schema(PARTIAL_PROFILE_SCHEMA)

        def build_partial_profiles(batches):
            freeze_worker_gc()
            encoder = Encoder(dimensions, seed)
            profiles = defaultdict(lambda: np.zeros(dimensions))
            for batch in batches:
                for chunk in chunk_slices(batch["text"], TRAINING_CHUNK_SIZE):
                    texts_by_language = defaultdict(list)
                    for row in batch[chunk].to_pylist():
                        texts_by_language[row["lang"]].append(row["text"])
                    for language, texts in texts_by_language.items():
                        profiles[language] += encoder.bundle(texts, together=True)[0]
            release_memory()
            if profiles:
                yield to_batch(
                    [list(profiles), np.array(list(profiles.values()))], schema
                )

        labelled = docs.select("lang", text_or_empty().alias("text")).filter(
            "lang IS NOT NULL"
        )
        elements = labelled.mapInArrow(
            build_partial_profiles, PARTIAL_PROFILE_SCHEMA
        ).select("lang", posexplode("profile"))
        sums = elements.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
        profile = sort_array(collect_list(struct("pos", "total")))["total"].alias(
            "profile"
        )
        table = collect_small(
            sums.groupBy("lang").agg(profile), "the languages", dimensions
        ).sort_by("lang")
        profiles = to_matrix(table["profile"], dimensions)
        norms = np.linalg.norm(profiles, axis=1)
        is_nonzero = norms > 0
        prototypes = (profiles[is_nonzero] / norms[is_nonzero, None]).astype(np.float32)
        return cls(
            tuple(table["lang"].filter(is_nonzero).to_pylist()), prototypes, seed
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang_pred`` (the closest language) and ``score`` (cosine similarity clipped to 0..1).

        Ties resolve to the language that sorts first. The result is ``und`` with score 0 if the text has no
        letters or the model has no languages.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def make_predictor():
            encoder = Encoder(self.prototypes.shape[1], self.seed)

            def predict_chunk(texts):
                vectors = encoder.bundle(texts.to_pylist())
                norms = np.linalg.norm(vectors, axis=1)
                label_ids = np.full(len(texts), len(self.languages))
                scores = np.zeros(len(texts))
                is_nonzero = norms > 0
                if self.languages:
                    cosines = (
                        vectors[is_nonzero]
                        @ self.prototypes.T
                        / norms[is_nonzero, None]
                    )
                    label_ids[is_nonzero], scores[is_nonzero] = cosines.argmax(
                        axis=1
                    ), cosines.max(axis=1).clip(0, 1)
                return pa.StructArray.from_arrays(
                    [labels.take(label_ids), scores], ["lang_pred", "score"]
                )

            return predict_chunk

        return chunked_udf(
            make_predictor, "lang_pred STRING, score DOUBLE", SCORING_CHUNK_SIZE
        )(text_or_empty(text))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the ``lang_pred`` and ``score`` columns from :meth:`predict` to the documents."""
        prediction = self.predict()
        return docs.withColumns(
            {name: prediction[name] for name in ("lang_pred", "score")}
        )

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.05, wanted: list[str] | None = None
    ) -> DataFrame:
        """Filter to documents classified as one of the ``wanted`` languages (by default, any fitted language).

        Unrelated vectors have a cosine similarity of about ``+/-1/sqrt(dimensions)``, so the default ``min_score``
        rejects chance-level matches. If the model has no languages, all documents are returned.
        """
        if not self.languages:
            return docs
        prediction = self.predict()
        is_target_language = prediction["lang_pred"].isin(
            list(self.languages) if wanted is None else wanted
        )
        return docs.filter(is_target_language & (prediction["score"] >= min_score))
