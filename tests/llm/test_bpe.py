"""Tests that byte-pair encoding matches tiktoken and round-trips through decoding."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import evaluate
from wardflow.llm.bpe import MAX_FOLDED_BYTES, decode, encode, read_ranks
from wardflow.llm.jobs import VOCABULARY_FILE
from wardflow.llm.word_split import SPLIT_PATTERN, split_words

TINY_RANKS = {bytes([byte]): byte for byte in range(256)} | {
    b"aa": 256,
    b"bc": 257,
    b"ab": 258,
    b"xyz": 259,
}


@pytest.mark.parametrize("max_shared_words", [0, 750_000])
def test_encode_matches_tiktoken_and_round_trips(spark, max_shared_words):
    rng = random.Random(0)
    ranks = read_ranks(VOCABULARY_FILE)
    characters = "aaeinstd'  \n\r\t\x1c\x85  .,-1٣²éß日🙂́\x00"
    texts = [
        *EDGE_CASE_TEXTS,
        "It's what they've said:  <|endoftext|>\n\n  I'LL go.   ",
        *("".join(rng.choices(characters, k=200)) for _ in range(60)),
        *(
            "a" * length
            for length in (7, MAX_FOLDED_BYTES, MAX_FOLDED_BYTES + 1, 20_001)
        ),
        "".join(rng.choices("etaoinshr", k=5000)) + " after",
        generate_text(30_000, 1),
    ]
    rows = [*enumerate(texts), (0, texts[7]), (0, texts[7]), (None, texts[8])]
    encoded = encode(
        create_texts_df(spark, rows), ranks, max_shared_words=max_shared_words
    )
    result = encoded.withColumn("decoded", decode("token_ids", ranks)).collect()
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert len(result) == len(rows)
    for row in result:
        assert row.token_ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text("'''strevmld  \n\x1c\xa0é1².", max_size=25) | st.text(max_size=10),
        max_size=5,
    )
)
def test_split_words_matches_regex(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[start:end].cast(pa.string()).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    documents = with_conflicting_columns(
        create_texts_df(spark, enumerate(["aaa", "abc", "xyz", "xyzx"]))
    )
    encoded = encode(documents, TINY_RANKS)
    expected = {"aaa": [256, 97], "abc": [97, 257], "xyz": [259], "xyzx": list(b"xyzx")}
    assert dict(encoded.select("text", "token_ids").collect()) == expected
    assert_conflicting_columns_preserved(encoded)
    assert encode(documents.limit(0), TINY_RANKS).collect() == []


def test_decode_preserves_invalid_utf8_and_rejects_unknown_ids(spark):
    decoded = decode("ids", TINY_RANKS)
    assert evaluate(spark, decoded, "ids array<int>", [0xC3, 256], [], None) == [
        b"\xc3aa",
        b"",
        None,
    ]
    with pytest.raises(Exception, match="not in the vocabulary"):
        evaluate(spark, decoded, "ids array<int>", [97, 999])


def test_explain_output_omits_most_of_vocabulary(spark, capsys):
    ranks = read_ranks(VOCABULARY_FILE)
    encode(create_texts_df(spark, [(1, "one")]), ranks).explain()
    assert len(capsys.readouterr().out) < sum(map(len, ranks)) / 2


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode(create_texts_df(spark, []), {b"a": 0})


@pytest.mark.parametrize("max_shared_words", [0, 750_000])
def test_rare_and_shared_words_encode_identically_without_per_occurrence_aggregate(
    spark, capsys, max_shared_words
):
    rng = random.Random(1)
    ranks = read_ranks(VOCABULARY_FILE)
    # Synthetic words, almost none of which is a single token.
    text = " ".join(
        "".join(rng.choices("aaeinstdé日", k=rng.randint(1, 40))) for _ in range(500)
    )
    encoded = encode(
        create_texts_df(spark, [(1, text), (2, text)]), ranks, max_shared_words
    )
    encoded.explain()
    assert "aggregate(" not in capsys.readouterr().out
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert [row.token_ids for row in encoded.collect()] == [
        reference.encode_ordinary(text)
    ] * 2
