"""I-Match fingerprints with randomized lexicons, using only DataFrame operations.

The lexicon contains the corpus terms within an inverse document frequency (IDF) band, which excludes both
stop words and typos. A text's first signature hashes its sorted distinct lexicon terms, and each additional
signature does the same for a random subset of the lexicon. An edit only changes the signatures of subsets
that contain the edited terms, so large subsets tolerate small edits and small subsets tolerate large ones.
See Kolcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization", 2004.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    floor,
    inline_outer,
    lit,
    log,
    log2,
    lower,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kernelframe.llm.columns import count_below, text_or_empty
from kernelframe.llm.keys import repeat_rows
from kernelframe.operators.joins import Salting
from kernelframe.storage import materialize

# Fraction of the lexicon in each subset: four large subsets, then geometrically smaller ones down to 0.1%.
SUBSET_SHARES = (*[0.62] * 4, *(0.07 * 0.93**n for n in range(60)))
# By default, the most frequent terms are treated as stop words, up to this fraction of all postings.
STOP_SHARE = 0.5
# By default, a term is treated as a typo if it occurs in only one document, or in fewer than one in this many.
RAREST_ONE_IN = 5000
MAX_BROADCAST_TERMS = 2_000_000
SEPARATOR = ":"


def _terms() -> Column:
    """Tokenize the text into distinct lowercase alphanumeric terms."""
    return array_remove(
        array_distinct(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+")), ""
    )


@dataclass(frozen=True)
class Lexicon:
    """The terms within the IDF band, hashed with ``seed`` and stored in a single ``_code`` column."""

    terms: DataFrame
    n_terms: int
    seed: int

    @classmethod
    def fit(
        cls, docs: DataFrame, idf_band: tuple[float, float] | None = None, seed: int = 0
    ) -> Lexicon:
        """Build a lexicon of the terms whose IDF, ``ln(rows / rows with the term)``, is in ``idf_band`` (inclusive).

        By default, the band is derived from the corpus to exclude stop words and typos.
        """
        postings = docs.select(explode(_terms()).alias("term"))
        n_rows = docs.count()
        doc_freqs = materialize(
            postings.groupBy(xxhash64("term", lit(seed)).alias("_code")).count()
        )
        if idf_band:
            in_band = log(n_rows / col("count")).between(*idf_band)
        else:
            in_band = col("count").between(
                max(2, n_rows / RAREST_ONE_IN), _find_stop_word_cutoff(doc_freqs)
            )
        terms = materialize(doc_freqs.filter(in_band).select("_code"))
        return cls(terms, terms.count(), seed)

    def fingerprint(
        self,
        docs: DataFrame,
        key_cols: Sequence[str] = ("doc_id",),
        passthrough_cols: Sequence[str] = (),
        subset_shares: Sequence[float] = SUBSET_SHARES,
        min_terms: int = 5,
        min_share: float = 0.1,
    ) -> DataFrame:
        """Return ``key_cols``, ``passthrough_cols`` and a ``fingerprint`` for every row.

        ``passthrough_cols`` must be functionally dependent on ``key_cols``. A fingerprint is a colon-separated
        list of signatures, and equal texts have equal fingerprints. A subset containing none of the text's terms
        has an empty signature. If the lexicon covers fewer than ``min_terms`` or less than ``min_share`` of a
        text's terms, all of its terms are used. This avoids false matches between unrelated fragments, and still
        matches duplicates so frequent that their terms look like stop words. Null text has no terms. Input
        already partitioned by one of ``key_cols`` is not shuffled.
        """
        if not subset_shares or not all(0 < share < 1 for share in subset_shares):
            raise ValueError(
                "there must be subsets, and their shares must lie between 0 and 1"
            )
        hashes = transform(_terms(), lambda term: xxhash64(term, lit(self.seed)))
        payload = struct(
            struct(*passthrough_cols).alias("carried"), hashes.alias("hashes")
        )
        rows = docs.select(
            *key_cols,
            xxhash64(text_or_empty()).alias("_text_hash"),
            payload.alias("_whole"),
        )
        # Emit the payload once, with the first posting if any, so other postings can be dropped when unmatched.
        zipped = arrays_zip("_whole.hashes", array("_whole"))
        postings = rows.select(
            *key_cols, "_text_hash", inline_outer(zipped).alias("_term_hash", "_row")
        )
        matched = self._matched(postings).filter(
            "_row IS NOT NULL OR _code IS NOT NULL"
        )
        aggregated = matched.groupBy("_text_hash", *key_cols).agg(
            collect_set("_code").alias("_inside"),
            first("_row", ignorenulls=True).alias("_row"),
            count("_row").alias("_copies"),
        )
        all_hashes = col("_row.hashes")
        n_matched = size("_inside")
        lexicon_hashes = when(
            (n_matched >= min_terms) & (n_matched >= min_share * size(all_hashes)),
            col("_inside"),
        )
        aggregated = aggregated.withColumn(
            "_codes", sort_array(coalesce(lexicon_hashes, all_hashes))
        )
        signatures = F.hex(xxhash64("_codes")), _subset_signatures(
            col("_codes"), subset_shares
        )
        fingerprint = lower(concat_ws(SEPARATOR, *signatures))
        fingerprints = aggregated.select(
            *key_cols, "_row.carried.*", fingerprint.alias("fingerprint"), "_copies"
        )
        return repeat_rows(fingerprints, "_copies")

    def _matched(self, postings: DataFrame) -> DataFrame:
        lookup = self.terms.withColumn("_term_hash", col("_code"))
        if self.n_terms <= MAX_BROADCAST_TERMS:
            return postings.join(broadcast(lookup), "_term_hash", "left")
        return Salting.of(postings, "_term_hash").join(
            postings, lookup, "_term_hash", "left"
        )


def _find_stop_word_cutoff(doc_freqs: DataFrame) -> int:
    """Return the largest ``count`` of a non-stop word, using a log-scale histogram with eight bins per doubling."""
    histogram = (
        doc_freqs.groupBy(floor(8 * log2("count")))
        .agg(F.max("count"), F.sum("count"))
        .collect()
    )
    budget = STOP_SHARE * sum(n_postings for *_, n_postings in histogram)
    for _, max_count, n_postings in sorted(histogram, reverse=True):
        if (budget := budget - n_postings) < 0:
            return max_count
    return 0


def _subset_signatures(hashes: Column, shares: Sequence[float]) -> Column:
    """Compute a 24-bit signature of the sorted term hashes in each subset.

    The seeded hash places terms randomly on a hash ring, and the subsets are consecutive ranges of that ring.
    A text's terms in a subset are therefore a slice of its sorted hashes, possibly wrapping around.
    """
    boundaries = [
        int(position % 1 * 2**64) - 2**63
        for position in accumulate(shares, initial=0.5)
    ]
    hash_ranges = expr(
        f"array({', '.join(f'array({start}L, {end}L)' for start, end in pairwise(boundaries))})"
    )

    def slice_hashes(hash_range, offsets):
        start, end = offsets[0], offsets[1]
        wrapped = concat(
            F.slice(hashes, 1, end), F.slice(hashes, start + 1, size(hashes))
        )
        return when(
            hash_range[0] <= hash_range[1], F.slice(hashes, start + 1, end - start)
        ).otherwise(wrapped)

    def compute_signature(subset):
        return when(
            size(subset) > 0, F.hex(shiftrightunsigned(xxhash64(subset), 40))
        ).otherwise("")

    offsets = transform(
        hash_ranges,
        lambda hash_range: transform(
            hash_range, lambda bound: count_below(hashes, bound)
        ),
    )
    return transform(zip_with(hash_ranges, offsets, slice_hashes), compute_signature)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures in two fingerprints, ignoring positions where both are empty."""
    matches = zip_with(
        split(left, SEPARATOR),
        split(right, SEPARATOR),
        lambda a, b: when(concat(a, b) != "", a == b),
    )
    return size(F.filter(matches, lambda is_match: is_match)) / size(
        array_compact(matches)
    )
