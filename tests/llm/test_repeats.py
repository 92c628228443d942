"""Test substring and suffix-array deduplication against brute-force implementations."""

import random
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    get_executed_plan,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import LARGE_SCALE_CONF, session_settings
from wardflow.llm.anchors import MIN_HOT_DOCUMENTS
from wardflow.llm.batches import SymbolSequence, word_symbols
from wardflow.llm.substrings import remove_repeated_passages
from wardflow.llm.suffixes import remove_repeated_bytes, build_suffix_index


def generate_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    passage = generate_text(60, seed=1)
    base = generate_text(300, seed=2)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        *(replace_random_words(base, 6, seed) for seed in range(5)),
        base.replace(" ", "\n\t "),
        *(
            f"{generate_text(20, 10 + seed)} {passage} {generate_text(20, 50 + seed)}"
            for seed in range(30)
        ),
        # Shared substrings just below, at and above the word and byte length thresholds.
        *(" ".join(passage.split()[5 : 5 + length]) for length in (12, 13, 14)),
        *(f"<{base[100 : 100 + length]}>" for length in (49, 50, 51)),
        # A small vocabulary produces anchor ties and many coincidental matches.
        *(" ".join(rng.choices(["é", "ab"], k=400)) for _ in range(12)),
        "x" * 500,
        "x" * 70,
        "ha " * 100,
        "ha " * 20 + "ho",
        f"{generate_text(40, 3)} {generate_text(40, 3)}",
        f"{generate_text(40_000, 4)} {passage}",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    unique_text = generate_text(50, seed=5)
    max_doc_id = 2**63 - 1
    return [
        *rows,
        *rows[:9],
        (None, base),
        (None, unique_text),
        (500, unique_text),
        (500, base),
        (max_doc_id, base),
    ]


def compute_removal_masks_brute_force(
    rows: list[tuple], tokenize, window: int
) -> dict[tuple, list[bool]]:
    def get_ngrams(text: str | None) -> list[tuple]:
        symbols = tokenize(text)
        return [
            tuple(symbols[start : start + window])
            for start in range(len(symbols) - window + 1)
        ]

    min_doc_ids: dict[tuple, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(text):
            min_doc_ids.setdefault(ngram, doc_id)
    masks = {row: [False] * len(tokenize(row[1])) for row in rows}
    for (doc_id, text), mask in masks.items():
        for start, ngram in enumerate(get_ngrams(text)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                mask[start : start + window] = [True] * window
    return masks


def mask_to_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_removed, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_removed
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


@pytest.fixture(params=["ordinary", "hot anchors"])
def either_route(request, spark):
    with session_settings(
        spark,
        (
            LARGE_SCALE_CONF | {MIN_HOT_DOCUMENTS: "2"}
            if request.param == "hot anchors"
            else {}
        ),
    ):
        with pytest.MonkeyPatch.context() as patch:
            if request.param == "hot anchors":
                patch.setattr("wardflow.llm.anchors.SHARD_SEEDS", 40)
            yield


@pytest.mark.usefixtures("either_route")
def test_repeated_passages_match_brute_force(spark):
    rows = generate_edge_case_corpus()
    expected_masks = compute_removal_masks_brute_force(rows, words_of, 13)
    documents_df = create_texts_df(spark, rows)
    result = remove_repeated_passages(
        documents_df.withColumn("original", documents_df.text)
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        mask = expected_masks[row.doc_id, row.original]
        assert row.removed_spans == mask_to_spans(mask)
        expected_words = [
            word
            for word, is_removed in zip(words_of(row.original), mask, strict=True)
            if not is_removed
        ]
        assert words_of(row.text) == expected_words
        assert any(mask) or row.text == row.original


@pytest.mark.usefixtures("either_route")
def test_repeated_bytes_match_brute_force(spark):
    rows = generate_edge_case_corpus()
    expected_masks = compute_removal_masks_brute_force(
        rows, lambda text: (text or "").encode(), 50
    )
    result = remove_repeated_bytes(create_texts_df(spark, rows)).collect()
    assert len(result) == len(rows)
    for row in result:
        mask = expected_masks[row.doc_id, row.text]
        assert row.removed_spans == mask_to_spans(mask)
        assert row.kept == bytes(
            byte
            for byte, is_removed in zip((row.text or "").encode(), mask, strict=True)
            if not is_removed
        )


def test_anchor_hash_collisions_do_not_affect_result(spark):
    def tokenize_with_zero_hashes(texts: pa.Array) -> SymbolSequence:
        symbols = word_symbols(texts)
        return symbols._replace(hashes=symbols.hashes * 0)

    rows = [(1, "a b c d"), (2, "a b c d"), (3, "x b c d"), (4, "p q r s")]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("wardflow.llm.substrings.word_symbols", tokenize_with_zero_hashes)
        result_df = remove_repeated_passages(
            create_texts_df(spark, rows).coalesce(1), min_words=3, anchor_words=2
        )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "a b c d",
        2: "",
        3: "x ",
        4: "p q r s",
    }


def test_remaining_text_preserves_whitespace(spark):
    rows = [(1, "a b c"), (2, "first\n\na  b c\tlast line\n")]
    result_df = remove_repeated_passages(
        create_texts_df(spark, rows), min_words=3, anchor_words=2
    )
    assert dict(result_df.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: "first\n\nlast line\n",
    }


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_preserves_extra_columns_and_handles_empty_input(spark, operator):
    documents_df = with_conflicting_columns(
        create_texts_df(spark, [(1, None), (2, "")])
    )
    assert_conflicting_columns_preserved(operator(documents_df))
    assert operator(documents_df.limit(0)).collect() == []


@pytest.mark.usefixtures("as_if_huge")
def test_texts_are_shuffled_once(spark, tiny_data):
    documents_df = spark.read.parquet(f"{tiny_data}/documents.parquet").select(
        "doc_id", "text"
    )
    assert "ReusedExchange [doc_id" in get_executed_plan(
        remove_repeated_bytes(documents_df)
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\x00ab\xff"), max_size=12).map(bytes), max_size=8
    )
)
def test_suffix_index_matches_sorted_suffixes(strings):
    suffixes = sorted(
        (text[offset:], string_id, offset)
        for string_id, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    index = build_suffix_index(pa.array(strings, pa.binary()))
    assert list(zip(index.strings, index.offsets, strict=True)) == [
        (string_id, offset) for _, string_id, offset in suffixes
    ]
    assert index.bwt.tolist() == [
        strings[string_id][offset - 1] + 1 if offset else 0
        for _, string_id, offset in suffixes
    ]
    padded_suffixes = [b"", *(suffix for suffix, _, _ in suffixes)]
    assert index.lcp.tolist() == [
        len(commonprefix(padded_suffixes[i : i + 2])) for i in range(len(suffixes))
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.none() | st.text("ab\x00é \n", max_size=30), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    symbols = word_symbols(pa.array(texts, pa.string()))
    words = [
        symbols.data[start:end].tobytes()
        for start, end in zip(symbols.starts, symbols.ends, strict=True)
    ]
    assert words == [word for text in texts for word in words_of(text)]
    assert (
        len(set(words))
        == len(set(symbols.hashes))
        == len(set(zip(words, symbols.hashes, strict=True)))
    )
