"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary of ranked tokens.

Texts are split into words, and word frequencies are counted across the corpus. The most frequent words, up to the
broadcast limit, are encoded once by applying the ranked merges with Spark's higher-order functions. Long-tail
words get the same merges map-side, vectorized over each batch's distinct words. The texts are never shuffled.
"""

import base64
import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple, Self
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    log2,
    raise_error,
    shiftleft,
    shiftright,
    size,
    transform,
    when,
)

from wardflow.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    numbered,
    lengths_to_offsets,
    split_batch,
)
from wardflow.llm.columns import let, to_utf8
from wardflow.llm.word_split import split_words
from wardflow.storage.scratch import stage_to_parquet

# Fold-based encoding is quadratic in word length, so longer words use an equivalent heap-based algorithm.
MAX_FOLDED_BYTES = 512
# The merge state packs a rank and a position in the word into one integer, so ranks must be below NO_RANK.
NO_RANK, _PLACE_BITS = 2**21 - 1, 10
# Sentinel that pads both ends of a word. It is outside the byte range, so no token contains it.
_BOUNDARY_MARKER = "\u0100"
_WORDS_PER_TASK = 60_000
_SLICE_BYTES = 4 * 2**20
_PIECE_BYTES = 2**18
_PAGE_BITS = 8
_PAGES = 2**_PAGE_BITS

Ranks = Mapping[bytes, int]


class _MergeTable(NamedTuple):
    """An array-backed vocabulary: each byte's token id, the mergeable id ``pairs``, and the merged tokens' ranks."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Ranks) -> Self:
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = sorted(
            (ranks[a] * NO_RANK + ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        # Append a sentinel greater than every pair to keep binary search results in bounds.
        return cls(
            byte_ids, *np.array([*merges, (NO_RANK**2, NO_RANK)], np.int64).T.copy()
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * NO_RANK + right
        idx = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[idx] == pairs, self.ranks[idx], NO_RANK)


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read base64 tokens and their ranks from a ``.tiktoken`` file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(
    documents: DataFrame, ranks: Ranks, max_shared_words: int = 750_000
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, encoding each word independently and without special tokens.

    ``max_shared_words`` limits the broadcast size and does not affect the result. Null and empty texts produce no
    tokens. Rows are encoded independently, so document ids may be null or duplicated. An existing ``token_ids``
    column is overwritten, and empty input produces empty output.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= NO_RANK
    ):
        raise ValueError(
            f"A vocabulary needs a token for each of the 256 bytes, and ranks below {NO_RANK}"
        )
    frequent_df = _get_frequent_words(documents, max_shared_words)
    encoded_df = frequent_df.select(
        "word", _with_rank_map(ranks, partial(_encode_word, col("word"))).alias("ids")
    )
    word_cache = _add_vocabulary_tokens(encoded_df.toArrow(), ranks)
    broadcast_tables = documents.sparkSession.sparkContext.broadcast(
        (word_cache, _MergeTable.of(ranks), dict(ranks))
    )
    del word_cache
    pa.default_memory_pool().release_unused()

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in split_batch(
                pa.record_batch({"text": texts}), _SLICE_BYTES
            ):
                yield _encode_texts(batch_slice["text"], *broadcast_tables.value)

    return documents.withColumn("token_ids", encode_udf(to_utf8("text")))


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. A null array returns null; a null or unknown id raises an error."""
    tokens: list[str | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Spark can only concatenate strings in a single pass. The casts preserve the bytes, even for partial characters.
    pages = [
        page.cast("array<string>") for page in _build_literal_pages(tokens, "binary")
    ]
    unknown_id_error = raise_error("A token id is not in the vocabulary")
    decoded = _with_lookup_table(
        pages,
        lambda lookup: transform(
            token_ids, lambda token_id: coalesce(lookup(token_id), unknown_id_error)
        ),
    )
    return when(isnotnull(token_ids), concat_ws("", decoded)).cast("binary")


def _build_literal_pages(entries: list, entry_type: str) -> list[Column]:
    """Distribute the entries round-robin across literal arrays."""
    page_type = lit(f"array<{entry_type}>")
    return [
        from_json(lit(json.dumps(entries[page::_PAGES])), page_type)
        for page in range(_PAGES)
    ]


def _with_lookup_table(
    pages: list[Column], body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that maps an index to its ``_build_literal_pages`` entry, or null if absent.

    Spark prints literals in full in every plan description and the session retains those descriptions, costing
    megabytes per query for a vocabulary. With a list of pages, it prints only the first few. A non-constant last
    element prevents the optimizer from constant-folding the pages back into one literal.
    """

    def get_entry(table: Column, index: Column) -> Column:
        return let(
            index,
            lambda i: get(table[i.bitwiseAND(_PAGES - 1)], shiftright(i, _PAGE_BITS)),
        )

    return let(
        array(*pages, let(lit(None), lambda x: x)),
        lambda table: body(partial(get_entry, table)),
    )


def _with_rank_map(
    ranks: Ranks, body: Callable[[Callable[[Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that maps a subword (one Latin-1 character per byte) to its rank or null.

    Spark map lookups are linear scans, so the vocabulary is hash-bucketed into an array of small maps.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(len(ranks) // 3)]
    for token, rank in ranks.items():
        subword = token.decode("latin-1")
        buckets[crc32(subword.encode()) % len(buckets)][subword] = rank

    def get_rank(get_bucket: Callable[[Column], Column], subword: Column) -> Column:
        return let(
            subword,
            lambda key: get_bucket(
                (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
            )[key],
        )

    return _with_lookup_table(
        _build_literal_pages(buckets, "map<string, int>"),
        lambda get_bucket: body(partial(get_rank, get_bucket)),
    )


def _encode_word(word: Column, rank_of: Callable[[Column], Column]) -> Column:
    """Encode a word as a single token if possible, otherwise by merging the lowest-ranked pair until none remain.

    The state holds one integer per subword, packing the rank of its merge with the next subword and its start
    position. The minimum entry identifies the next merge, which removes one entry and updates two.
    """

    def get_start(entry: Column) -> Column:
        return entry.bitwiseAND(2**_PLACE_BITS - 1)

    def apply_merges(padded: Column) -> Column:
        def get_span_rank(start: Column, end: Column) -> Column:
            return rank_of(padded.substr(start, end - start))

        def pack_entry(start: Column, end: Column) -> Column:
            return shiftleft(
                coalesce(get_span_rank(start, end), lit(NO_RANK)), _PLACE_BITS
            ).bitwiseOR(start)

        def merge_at(state: Column, idx: Column) -> Column:
            prev_start, start, next_start, next_end = (
                get_start(state[idx + offset]) for offset in (-2, -1, 1, 2)
            )
            updated = array(
                pack_entry(prev_start, next_start), pack_entry(start, next_end)
            )
            return concat(
                F.slice(state, 1, idx - 2),
                updated,
                F.slice(state, idx + 2, MAX_FOLDED_BYTES),
            )

        def merge_best_pair(state: Column, _: Column) -> Column:
            def merge_if_ranked(min_entry: Column) -> Column:
                merged = let(
                    array_position(state, min_entry).cast("int"),
                    lambda idx: merge_at(state, idx),
                )
                return when(min_entry < NO_RANK << _PLACE_BITS, merged).otherwise(state)

            return let(array_min(state), merge_if_ranked)

        def to_token_ids(state: Column) -> Column:
            entries = F.slice(state, 2, size(state) - 3)
            return transform(
                entries,
                lambda entry, i: get_span_rank(
                    get_start(entry), get_start(state[i + 2])
                ),
            )

        initial_state = transform(
            array_repeat(lit(0), length(padded) + 1),
            lambda _, i: pack_entry(i + 1, i + 3),
        )
        return aggregate(
            array_repeat(lit(0), length(padded) - 3),
            initial_state,
            merge_best_pair,
            to_token_ids,
        )

    def tokenize(latin1_word: Column) -> Column:
        merged_ids = let(
            concat(lit(_BOUNDARY_MARKER), latin1_word, lit(_BOUNDARY_MARKER)),
            apply_merges,
        )
        return let(
            rank_of(latin1_word),
            lambda rank: when(rank.isNull(), merged_ids).otherwise(array(rank)),
        )

    return let(F.decode(word, "ISO-8859-1"), tokenize)


def _get_frequent_words(documents: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent distinct words in the corpus."""
    counts_df = documents.select(to_utf8("text").alias("text")).mapInArrow(
        _count_words, "word binary, count long"
    )
    totals_df = (
        counts_df.filter(length("word") <= MAX_FOLDED_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    # Bin counts on a log scale with four levels per doubling, giving at most 256 levels.
    binned_df = stage_to_parquet(
        totals_df.filter(col("count") > 1).select(
            "word", floor(4 * log2("count")).alias("level")
        )
    )
    min_level, n_selected = 256, 0
    for level, count in sorted(
        binned_df.groupBy("level").count().collect(), reverse=True
    ):
        if n_selected + count > limit:
            break
        min_level, n_selected = level, n_selected + count
    return binned_df.filter(col("level") >= min_level).repartition(
        1 + n_selected // _WORDS_PER_TASK, "word"
    )


def _split_words_chunked(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Apply ``split_words`` in chunks that fit the CPU cache."""
    chunks = [
        split_words(chunk["text"])
        for chunk in split_batch(pa.record_batch({"text": texts}), _PIECE_BYTES)
    ]
    counts = np.concatenate([np.diff(bounds) for _, bounds in chunks])
    return pa.chunked_array([words for words, _ in chunks]), lengths_to_offsets(counts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch_slice
        for batch in batches
        for batch_slice in split_batch(batch, 10 * _SLICE_BYTES)
    ):
        yield pa.record_batch(
            pc.value_counts(_split_words_chunked(batch_slice["text"])[0]).flatten(),
            ["word", "count"],
        )


def _add_vocabulary_tokens(encoded_words: pa.Table, ranks: Ranks) -> pa.Table:
    """Append each vocabulary token as a single-token word, since these need no merging."""
    ids = to_list_array(
        np.fromiter(ranks.values(), np.int32), np.arange(len(ranks) + 1)
    )
    tokens = pa.table({"word": pa.array(list(ranks), pa.binary()), "ids": ids})
    return pa.concat_tables(
        [encoded_words.cast(tokens.schema), tokens]
    ).combine_chunks()


def _encode_texts(
    texts: pa.Array, word_cache: pa.Table, merges: _MergeTable, ranks: Ranks
) -> pa.Array:
    """Encode texts, looking up or merging each distinct word once. The hash table is built on these words only."""
    words, bounds = _split_words_chunked(texts)
    word_idx, distinct_words = numbered(words.combine_chunks())
    positions = pc.index_in(word_cache["word"], distinct_words)
    cached_idx = positions.drop_null().to_numpy()
    is_uncached = np.ones(len(distinct_words), bool)
    is_uncached[cached_idx] = False
    is_short = pc.binary_length(distinct_words).to_numpy() <= MAX_FOLDED_BYTES
    short_idx = np.flatnonzero(is_uncached & is_short)
    long_idx = np.flatnonzero(is_uncached & ~is_short)
    encoded = [
        *word_cache["ids"].filter(positions.is_valid()).chunks,
        _merge_vectorized(distinct_words.take(short_idx), merges),
        pa.array(
            [_merge_by_heap(distinct_words[i].as_py(), ranks) for i in long_idx],
            word_cache["ids"].type,
        ),
    ]
    encoded_order = np.concatenate((cached_idx, short_idx, long_idx))
    row_idx = np.empty(len(distinct_words), np.int32)
    row_idx[encoded_order] = np.arange(len(encoded_order))
    ids = pa.concat_arrays(encoded).take(row_idx[word_idx])
    return to_list_array(ids.values, ids.offsets.to_numpy()[bounds])


def _merge_vectorized(words: pa.Array, merges: _MergeTable) -> pa.Array:
    """Apply the ``_encode_word`` merge steps to many words at once, with one merge per unfinished word per pass."""
    data, offsets = get_bytes_and_offsets(words)
    ids = merges.byte_ids[data]
    active_words = np.arange(len(words))
    # Rank of merging each subword with the next one in the same word.
    pair_ranks = merges.rank_of(ids, np.roll(ids, -1))
    pair_ranks[offsets[1:] - 1] = NO_RANK
    finished_ids = [ids[:0]]
    finished_word_idx = [active_words[:0]]
    while len(active_words):
        lengths = np.diff(offsets)
        min_ranks, merge_idx = np.divmod(
            np.minimum.reduceat(
                pair_ranks * len(ids) + np.arange(len(ids)), offsets[:-1]
            ),
            len(ids),
        )
        can_merge = min_ranks < NO_RANK
        keep_mask = np.repeat(can_merge, lengths)
        merge_idx = merge_idx[can_merge]
        finished_ids.append(ids[~keep_mask])
        finished_word_idx.append(
            np.repeat(active_words[~can_merge], lengths[~can_merge])
        )

        ids[merge_idx], pair_ranks[merge_idx], keep_mask[merge_idx + 1] = (
            min_ranks[can_merge],
            NO_RANK,
            False,
        )
        idx_with_prev = merge_idx[merge_idx > offsets[:-1][can_merge]]
        idx_with_next = merge_idx[merge_idx + 2 < offsets[1:][can_merge]]
        pair_ranks[idx_with_prev - 1] = merges.rank_of(
            ids[idx_with_prev - 1], ids[idx_with_prev]
        )
        pair_ranks[idx_with_next] = merges.rank_of(
            ids[idx_with_next], ids[idx_with_next + 2]
        )
        ids = ids[keep_mask]
        pair_ranks = pair_ranks[keep_mask]
        active_words = active_words[can_merge]
        offsets = lengths_to_offsets(lengths[can_merge] - 1)
    word_idx = np.concatenate(finished_word_idx)
    ids_by_word = np.concatenate(finished_ids)[
        np.argsort(word_idx, kind="stable")
    ].astype(np.int32)
    return to_list_array(
        ids_by_word, lengths_to_offsets(np.bincount(word_idx, minlength=len(words)))
    )


def _merge_by_heap(word: bytes, ranks: Ranks) -> list[int]:
    if word in ranks:
        return [ranks[word]]
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(middle: int) -> None:
        if (
            middle in start_by_end
            and middle in end_by_start
            and (pair := word[start_by_end[middle] : end_by_start[middle]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[pair], start_by_end[middle], middle, end_by_start[middle])
            )

    for middle in range(1, len(word)):
        push_candidate(middle)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            del end_by_start[middle], start_by_end[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
