"""Word-level passage deduplication using seed-and-extend matching.

Documents are joined on winnowed anchors, and matches are extended word by word in both directions. Seeds that
still match form an equivalence class, which avoids pairwise comparisons for passages shared by many documents.
Matches that reach the length threshold are duplicates; adjacent or overlapping ones are merged into maximal spans.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wardflow.llm.anchors import SpanDedupConfig, remove_duplicate_spans
from wardflow.llm.batches import (
    to_binary_array,
    hash_ngrams,
    min_by_group,
    numbered,
    get_parent_indices,
    concat_ranges,
    word_symbols,
)
from wardflow.llm.columns import unique_column_name


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 13, anchor_words: int = 6
) -> DataFrame:
    """Remove from ``text`` each span of ``min_words`` words that also occurs in a document with a lower ``doc_id``.

    Adds ``removed_spans``, the maximal removed spans as zero-based, end-exclusive word offsets. Matching is exact,
    uses the full input texts and ignores whitespace between words. Retained text keeps its whitespace, and null,
    empty and short texts are unchanged. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. Other columns pass through, an existing ``removed_spans`` column is
    overwritten, and empty input produces empty output. ``anchor_words`` does not affect the result.
    """
    anchor_words = min(anchor_words, min_words)
    output_col = unique_column_name(documents, "kept")
    matcher = partial(_extend_seed_matches, window=min_words, anchor=anchor_words)
    deduplicated = remove_duplicate_spans(
        documents,
        SpanDedupConfig(word_symbols, min_words, anchor_words, matcher),
        output_col,
    )
    return deduplicated.withColumn(
        "text", when(col("text").isNotNull(), col(output_col).cast("string"))
    ).drop(output_col)


def _extend_seed_matches(
    fragments: pa.Array, doc_ids: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the fragment index and offset of each window around a seed that matches a document with a lower ID."""
    words = word_symbols(fragments)
    lengths = words.ends - words.starts
    word_ids, vocabulary = numbered(
        to_binary_array(words.data[concat_ranges(words.starts, lengths)], lengths)
    )

    ngram_counts = np.diff(words.bounds) - anchor + 1
    ngram_starts = concat_ranges(words.bounds[:-1], ngram_counts)
    fragment_ids = get_parent_indices(ngram_counts)
    ngram_hashes = hash_ngrams(words.hashes, anchor)[ngram_starts]
    is_anchor = (
        ngram_hashes
        == np.minimum.reduceat(ngram_hashes, np.cumsum(ngram_counts) - ngram_counts)[
            fragment_ids
        ]
    )
    seeds = ngram_starts[is_anchor]
    fragment_ids = fragment_ids[is_anchor]
    fragment_starts = words.bounds[fragment_ids]
    fragment_ends = words.bounds[fragment_ids + 1]
    doc_ids = doc_ids[fragment_ids]

    def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
        """Split the equivalence classes by the word at ``offset`` from each seed, using 0 when out of bounds."""
        positions = seeds + offset
        word_codes = np.where(
            (positions >= fragment_starts) & (positions < fragment_ends),
            word_ids.take(positions, mode="clip") + 1,
            0,
        )
        return numbered(classes * (len(vocabulary) + 1) + word_codes)[0]

    right_classes = [np.zeros(len(seeds), np.int64)]
    for offset in range(window):
        right_classes.append(refine_classes(right_classes[-1], offset))

    left_classes, matches = right_classes[0], []
    for left_length in range(window - anchor + 1):
        classes, starts = (
            numbered(left_classes * len(seeds) + right_classes[window - left_length])[
                0
            ],
            seeds - left_length,
        )
        is_duplicate = (
            (starts >= fragment_starts)
            & (starts + window <= fragment_ends)
            & (doc_ids > min_by_group(classes, doc_ids)[classes])
        )
        matches.append(
            (fragment_ids[is_duplicate], (starts - fragment_starts)[is_duplicate])
        )
        left_classes = refine_classes(left_classes, -left_length - 1)
    return tuple(map(np.concatenate, zip(*matches, strict=True)))
