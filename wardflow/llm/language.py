"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is the element-wise product of its letter vectors, each
rotated by its position (binding). A text is the sum of its trigrams, and a language prototype is the sum of its
texts (bundling). Each text is assigned the language whose prototype has the highest cosine similarity.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from wardflow.llm.batches import (
    mix64,
    numbered,
    lengths_to_offsets,
    get_parent_indices,
    split_batch,
)
from wardflow.llm.columns import unique_column_name, to_utf8
from wardflow.storage.scratch import checkpointed

UNDETERMINED = "und"
# Prototypes are broadcast, so inputs with more labels than this are rejected.
MAX_LANGUAGES = 1000
# Per-task memory limits: bytes of text, rows of text, and trigram vectors held at once.
_SLICE_BYTES = 2**20
_SLICE_ROWS = 256
_TRIGRAM_BLOCK = 4096
_WORD_SEPARATOR = ord(" ")


class LanguageProfiles(NamedTuple):
    """Sorted language labels and a matrix with one prototype row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    training_df: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing its full-text vectors. Rows with no label or no letters are ignored.

    The sums are integers, so the profiles do not depend on partitioning.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The dimensions must be a positive multiple of 64")
    texts = training_df.select(
        col("lang").cast("string"), to_utf8("text").alias("text")
    ).dropna(subset="lang")
    partial_sums = texts.mapInArrow(
        partial(_sum_vectors_by_language, dimensions=dimensions),
        "lang string, sums array<long>",
    )
    components = partial_sums.select("lang", posexplode("sums").alias("axis", "part"))
    totals = checkpointed(
        components.groupBy("lang", "axis").agg(F.sum("part").alias("total"))
    )
    if totals.count() > MAX_LANGUAGES * dimensions:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages")
    table = totals.toArrow().sort_by([("lang", "ascending"), ("axis", "ascending")])
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguageProfiles(
        languages, table["total"].to_numpy().reshape(-1, dimensions)
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language's prototype, clipped to [0, 1].

    Predictions depend only on the full ``text``, so duplicates get the same result and other columns may be null.
    The result is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` has no languages.
    Ties go to the language that sorts first. Existing output columns are overwritten; empty input yields empty output.
    """
    profiles_bc = documents.sparkSession.sparkContext.broadcast(tuple(profiles))

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = split_batch(
            pa.record_batch({"text": texts}), _SLICE_BYTES, _SLICE_ROWS
        )
        return pa.concat_arrays(
            [
                _predict_nearest_language(chunk["text"], *profiles_bc.value)
                for chunk in chunks
            ]
        )

    temp_col = unique_column_name(documents, "language")
    # Marked nondeterministic only to prevent a downstream filter on the result from evaluating the UDF twice.
    predictions = documents.withColumn(
        temp_col, predict_language.asNondeterministic()(to_utf8("text"))
    )
    return predictions.withColumns(
        {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


def _sum_vectors_by_language(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[str, np.ndarray] = {}
        for chunk in split_batch(batch.sort_by("lang"), _SLICE_BYTES, _SLICE_ROWS):
            group_ids, languages = numbered(chunk["lang"])
            for language, vector in zip(
                languages.to_pylist(),
                _sum_trigram_vectors(chunk["text"], group_ids, dimensions),
                strict=True,
            ):
                if vector.any():
                    sums[language] = sums.get(language, 0) + vector.astype(np.int64)
        if sums:
            yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})


def _predict_nearest_language(
    texts: pa.Array, languages: tuple[str, ...], prototypes: np.ndarray
) -> pa.Array:
    best_idx = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    if languages:
        text_vectors = _sum_trigram_vectors(
            texts, np.arange(len(texts)), prototypes.shape[1]
        )
        is_nonzero = text_vectors.any(axis=1)
        norms = np.outer(
            np.linalg.norm(text_vectors[is_nonzero], axis=1),
            np.linalg.norm(prototypes, axis=1),
        )
        cosines = text_vectors[is_nonzero] @ prototypes.T.astype(np.float64) / norms
        best_idx[is_nonzero], scores[is_nonzero] = cosines.argmax(axis=1), cosines.max(
            axis=1
        ).clip(0, 1)
    labels = pa.array([*languages, UNDETERMINED]).take(best_idx)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _sum_trigram_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors for each group of texts. Each distinct trigram is encoded once and weighted by count."""
    letters, text_idx, alphabet = _encode_letters(texts)
    in_same_text = text_idx[:-2] == text_idx[2:]
    base = len(alphabet)
    n_groups = group_ids.max() + 1
    columns, trigrams = numbered(
        ((letters[:-2] * base + letters[1:-1]) * base + letters[2:])[in_same_text]
    )
    trigrams = trigrams.to_numpy()
    rows = group_ids[text_idx[:-2][in_same_text]]

    letter_vectors = _build_letter_vectors(alphabet, dimensions)
    first = np.roll(letter_vectors, 2, axis=1)
    second = np.roll(letter_vectors, 1, axis=1)
    # Integer sums are exact in float32 up to 2**24.
    dtype = np.float32 if len(columns) < 2**24 else np.float64
    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(trigrams), _TRIGRAM_BLOCK):
        block = trigrams[start : start + _TRIGRAM_BLOCK]
        trigram_vectors = (
            first[block // base**2]
            * second[block // base % base]
            * letter_vectors[block % base]
        )
        in_block = (columns >= start) & (columns < start + len(block))
        counts = np.bincount(
            rows[in_block] * len(block) + columns[in_block] - start,
            minlength=n_groups * len(block),
        )
        sums += counts.reshape(n_groups, -1).astype(dtype) @ trigram_vectors.astype(
            dtype
        )
    return sums


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (letter ids, text indices, alphabet) for the lowercased texts, with one separator around each word."""
    padded = [f" {text.decode(errors='replace')} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(char.lower()[0]) if char.isalpha() else _WORD_SEPARATOR
        for char in map(chr, unique_codes)
    ]
    code_to_id = np.zeros(unique_codes[-1] + 1, np.int64)
    alphabet, code_to_id[unique_codes] = np.unique(normalised, return_inverse=True)
    letters = code_to_id[code_points]
    # The separator sorts before every letter, so its id is 0.
    keep_mask = letters > 0
    keep_mask[1:] |= letters[:-1] > 0
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    return letters[keep_mask], get_parent_indices(lengths)[keep_mask], alphabet


def _build_letter_vectors(alphabet: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate random +1/-1 vectors seeded only by code point, supporting any script without a lookup table."""
    seeds = (alphabet.astype(np.uint64)[:, None] << np.uint64(32)) + np.arange(
        dimensions // 64, dtype=np.uint64
    )
    return (
        2
        * np.unpackbits(
            mix64(mix64(seeds)).astype("<u8").view(np.uint8), axis=1
        ).astype(np.int8)
        - 1
    )
