"""Document fingerprints: bottom-k sketches of shingle hashes, using only Spark built-in functions.

A sketch is the ``k`` smallest distinct hashes of a set, sorted. Merging sketches gives the sketch
of the union, which is a uniform sample of that union and the basis for the estimators
(Broder 1997; Cohen and Kaplan 2007). Estimates are exact for sets of fewer than ``k`` shingles;
otherwise the error is about ``1 / sqrt(k)``. Use the same ``k`` to build, merge and compare
sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscope.llm.columns import (
    unique_column_name,
    bind_once,
    sanitize_text,
    split_words,
)

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 1024
_HASH_RANGE = float(2**63)


def fingerprint_documents(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add ``sketch``, its hex encoding ``fingerprint``, and the estimated count ``n_shingles``.

    Requires no shuffle. Text that is null or has no words gets an empty sketch and fingerprint.
    Duplicate rows are preserved, empty input produces empty output, and existing columns with the
    output names are overwritten.
    """
    sketched_df = docs.withColumn("sketch", compute_sketch(text, k, shingle_words))
    sketch = F.col("sketch")
    return sketched_df.withColumns(
        {
            "fingerprint": sketch_to_hex(sketch),
            "n_shingles": estimate_distinct_count(sketch, k),
        }
    )


def compute_sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text's lowercased word shingles.

    Text shorter than ``shingle_words`` forms a single shingle. Shingles are processed in chunks to
    avoid sorting all the hashes of a long document.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start)
            )
            hashes = F.transform(
                starts,
                lambda start: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, start, shingle_words)), 1
                ),
            )
            candidates = F.filter(hashes, lambda value: value < sketch[k - 1])
            return merge(
                sketch, F.when(F.size(sketch) < k, hashes).otherwise(candidates), k
            )

        empty = F.array().cast("array<long>")
        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    word_hashes = F.transform(
        split_words(F.lower(sanitize_text(text))), lambda word: F.xxhash64(word)
    )
    return bind_once(word_hashes, sketch_words)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge the sketches of two sets into the sketch of their union."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE, sketch: str = "sketch"
) -> DataFrame:
    """Merge the sketches in each group, such as a book's chapters or a source's documents.

    Spark also applies the rank limit before the shuffle, so a task sends at most ``k`` hashes for a
    hot key. Null keys form their own group, and a null sketch is treated as empty.
    """
    hash_col = unique_column_name(df, "value")
    rank_col = unique_column_name(df, "rank")
    hashes_df = df.select(*keys, F.explode_outer(sketch).alias(hash_col)).distinct()
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(hash_col))
    bottom_k_df = hashes_df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
    return bottom_k_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(hash_col)).alias(sketch)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Returns 1 if both are empty."""
    intersection = F.array_intersect(left, right)
    return bind_once(
        merge(left, right, k),
        lambda sample: _overlap_fraction(sample, intersection, if_empty=F.lit(1.0)),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` contained in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that its sketch's range covers no query hash.
    """
    in_range_hashes = F.filter(
        query,
        lambda value: (F.size(reference) < k) | (value <= F.get(reference, k - 1)),
    )
    return bind_once(
        in_range_hashes,
        lambda sample: _overlap_fraction(
            sample, reference, F.when(F.size(query) == 0, 1.0)
        ),
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality from its ``k``-th smallest hash."""
    estimate = (k - 1) * _HASH_RANGE / sketch[k - 1]
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(estimate)


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda n: F.lpad(F.hex(n), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""
    hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hashes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _overlap_fraction(sample: Column, reference: Column, if_empty: Column) -> Column:
    n_matches = F.size(F.array_intersect(sample, reference))
    return F.when(F.size(sample) == 0, if_empty).otherwise(n_matches / F.size(sample))
