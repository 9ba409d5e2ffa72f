"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) in pure Spark SQL.

Every n-gram of ``k`` words is hashed, and the minimum of every ``window`` consecutive hashes is kept
with its position. Two texts that share ``k + window - 1`` consecutive words therefore share a
fingerprint hash, while only about 2 / (window + 1) of the hashes are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.columns import bind_once

NGRAM_SIZE = 5
WINDOW_SIZE = 8

# Words are whitespace-delimited. Thai, Lao and CJK scripts have no word separators, so each character is a word.
_WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]+|\S"
_POSITION_MASK = (1 << 31) - 1


def winnow(text: Column, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Return a text's fingerprint: the ``hash`` and zero-based word ``position`` of each selected n-gram, in order.

    Words are compared exactly, and whitespace is ignored. A text with fewer than ``k`` words is treated
    as a single n-gram, and one with fewer than ``window`` n-grams as a single window. Null and blank
    texts have an empty fingerprint.
    """
    if k < 1 or window < 1:
        raise ValueError(f"k and window must be positive, not {k} and {window}")
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)
    ngram_hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: _rolling_hashes(hashes, k),
    )
    return bind_once(
        ngram_hashes,
        lambda hashes: F.transform(
            _select_positions(hashes, window),
            lambda pos: _fingerprint_entry(hashes, pos),
        ),
    )


def with_fingerprints(
    docs: DataFrame, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column computed by :func:`winnow`. Does not shuffle."""
    return docs.withColumn("fingerprint", winnow(F.col("text"), k, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    left_hashes = F.array_distinct(left["hash"])
    right_hashes = F.array_distinct(right["hash"])
    return bind_once(
        F.size(F.array_intersect(left["hash"], right["hash"])),
        lambda overlap: F.coalesce(
            F.try_divide(overlap, F.size(left_hashes) + F.size(right_hashes) - overlap),
            F.lit(1.0),
        ),
    )


def match_fingerprints(left: Column, right: Column) -> Column:
    """Return each matching entry's ``position`` in ``left`` and the first ``other_position`` of its hash in ``right``."""

    def find_match(entry: Column, sorted_entries: Column) -> Column:
        def position_if_equal(candidate: Column) -> Column:
            return F.when(candidate["hash"] == entry["hash"], candidate["position"])

        other_position = bind_once(
            F.get(sorted_entries, _lower_bound(sorted_entries, entry["hash"])),
            position_if_equal,
        )
        return F.struct(
            entry["position"].alias("position"), other_position.alias("other_position")
        )

    by_hash = F.transform(
        right,
        lambda entry: F.struct(
            entry["hash"].alias("hash"), entry["position"].alias("position")
        ),
    )
    matches = bind_once(
        F.sort_array(by_hash),
        lambda sorted_entries: F.transform(
            left, lambda entry: find_match(entry, sorted_entries)
        ),
    )
    return F.filter(matches, lambda match: match["other_position"].isNotNull())


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` pairs with hexadecimal hashes."""
    return F.array_join(
        F.transform(
            fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
        ),
        " ",
    )


def _rolling_hashes(word_hashes: Column, k: int) -> Column:
    """Hash each n-gram with a cyclic polynomial: rotate left by one bit, then XOR in the next word's hash.

    An expression cannot carry hash state along an array, so all n-grams are updated together in ``k - 1`` steps.
    """
    num_ngrams = F.greatest(
        F.size(word_hashes) - (k - 1), F.least(F.size(word_hashes), F.lit(1))
    )

    def update_hash(ngram_hash: Column, word_hash: Column) -> Column:
        rotated = F.shiftleft(ngram_hash, 1).bitwiseOR(
            F.shiftrightunsigned(ngram_hash, 63)
        )
        return F.coalesce(rotated.bitwiseXOR(word_hash), ngram_hash)

    ngram_hashes = F.slice(word_hashes, 1, num_ngrams)
    for offset in range(1, k):
        ngram_hashes = F.zip_with(
            ngram_hashes, F.slice(word_hashes, 1 + offset, num_ngrams), update_hash
        )
    return ngram_hashes


def _select_positions(hashes: Column, window: int) -> Column:
    # The low bits hold the inverted position, so a window's minimum rank is its minimum hash, rightmost on ties.
    ranks = F.transform(
        hashes, lambda value, pos: value.bitwiseOR(F.lit(_POSITION_MASK)) - pos
    )

    def sliding_min(values: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(values) - (window - 1), F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_min(F.slice(values, start, window))
        )

    selected_ranks = F.array_compact(F.array_distinct(bind_once(ranks, sliding_min)))
    return F.transform(
        selected_ranks,
        lambda rank: F.bitwise_not(rank).bitwiseAND(F.lit(_POSITION_MASK)).cast("int"),
    )


def _lower_bound(sorted_entries: Column, value: Column) -> Column:
    """Count the entries whose hash is less than ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_entries, index + step - 1)["hash"] < value, index + step
        ).otherwise(index)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(_POSITION_MASK.bit_length()))]),
        F.lit(0),
        advance,
    )


def _fingerprint_entry(hashes: Column, position: Column) -> Column:
    return F.struct(position.alias("position"), hashes[position].alias("hash"))
