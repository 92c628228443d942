"""Tests for the corpus jobs and pipeline on the sample tables."""

import zlib
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    with_conflicting_columns,
)
from tests.llm.test_licenses import find_phrases_brute_force
from tests.llm.test_quality import signals_by_brute_force
from tests.llm.test_repeats import compute_removal_masks_brute_force, mask_to_spans
from tests.llm.test_similarity import cluster_by_jaccard_brute_force
from tests.support import assert_matches_sql, create_df, collect_sorted_tuples
from wardflow.llm import jobs
from wardflow.llm.bpe import read_ranks
from wardflow.llm.license_templates import BASE_PHRASES
from wardflow.llm.word_split import SPLIT_PATTERN
from wardflow.storage.scratch import stage_to_parquet


@pytest.fixture(scope="module")
def documents(tiny_data) -> pa.Table:
    return pq.read_table(f"{tiny_data}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents) -> dict[int, str]:
    return dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def tokenizer() -> tiktoken.Encoding:
    ranks = read_ranks(jobs.VOCABULARY_FILE)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_substring_dedup_matches_reference_sql(spark, tiny_data):
    assert_matches_sql(
        jobs.substring_dedup(spark, tiny_data), "substring_dedup", tiny_data
    )


def test_suffix_array_dedup(spark, tiny_data, texts):
    expected = []
    for (doc_id, text), mask in compute_removal_masks_brute_force(
        list(texts.items()), str.encode, 50
    ).items():
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text.encode(), mask, strict=True)
            if not is_removed
        )
        expected.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                len(mask_to_spans(mask)),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert collect_sorted_tuples(jobs.suffix_array_dedup(spark, tiny_data)) == expected


def test_jaccard_join(spark, tiny_data, texts):
    assert collect_sorted_tuples(
        jobs.jaccard_join(spark, tiny_data)
    ) == cluster_by_jaccard_brute_force(texts)


def test_bpe_round_trip(spark, tiny_data, texts, tokenizer):
    def compute_digests(text: str) -> tuple:
        ids = tokenizer.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, tiny_data)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    ]


def test_shard_assignment(spark, tiny_data, texts):
    rows = jobs.shard_assignment(spark, tiny_data).orderBy("doc_id").collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert all(row.grown_shard in (row.shard, jobs.NUM_SHARDS) for row in rows)


def test_source_mix(spark, tiny_data):
    sources = jobs.source_mix(spark, tiny_data).toPandas().groupby("source")
    assert sources.target.first().sum() == pytest.approx(sources["size"].sum().sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def test_language_id_is_accurate_on_held_out_documents(spark, small_data):
    predictions = (
        jobs.language_id(spark, small_data)
        .join(jobs.read_documents(spark, small_data), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_license_scan(spark, tiny_data, texts):
    rows = jobs.license_scan(spark, tiny_data).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        n_words, matches = find_phrases_brute_force(
            texts[row.doc_id], list(BASE_PHRASES)
        )
        starts = [match[0] for match in matches]
        labels = sorted({match[3] for match in matches})
        assert row[1:6] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_embedding_dedup(spark, tiny_data):
    rows = jobs.embedding_dedup(spark, tiny_data).collect()
    assert len(rows) == pq.read_table(f"{tiny_data}/embeddings.parquet").num_rows
    assert all(
        row.kept == (row.vec_id == row.component_id) and (row.kept or row.n_links)
        for row in rows
    )


def test_quality_verdicts(spark, tiny_data, texts):
    rows = jobs.quality_verdicts(spark, tiny_data).orderBy("doc_id").collect()
    assert [row[:6] for row in rows] == [
        (doc_id, *signals_by_brute_force(text)) for doc_id, text in texts.items()
    ]
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(row.kept for row in rows) > 0.8 * len(rows)


def test_each_pipeline_stage_produces_expected_output(
    spark, tiny_data, documents, tokenizer
):
    rows = [tuple(row.values()) for row in documents.to_pylist()]
    first, second, third = sorted({row[1] for row in rows if row[2] == "en"}, key=len)[
        -3:
    ]
    passage = " ".join(second.split()[:60])
    unique_text = " ".join(reversed(third.split()))
    # Synthetic cases: a near duplicate, a duplicated passage, and rows with no known language.
    extra_texts = {
        1000: replace_random_words(first, 2, 0),
        1001: f"{unique_text} {passage}",
        1002: None,
        1003: "12 34",
        1004: "日本語 " * 30,
    }
    rows += [
        (doc_id, text, None, None, None) for doc_id, text in extra_texts.items()
    ] + [rows[0]]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage_to_parquet(stage(spark, docs, tiny_data))
        outputs.append(docs.collect())

    filtered, deduplicated, trimmed, mixed, _ = (
        {row.doc_id: row for row in output} for output in outputs
    )
    assert (
        set(filtered) == {*documents["doc_id"].to_pylist(), 1000, 1001}
        and filtered[1001].lang == "en"
    )
    assert (
        1000 not in deduplicated
        and 1001 in deduplicated
        and len(deduplicated) == len(outputs[1])
    )
    assert (trimmed[1001].text.strip(), trimmed[1001].n_chars) == (
        unique_text,
        len(trimmed[1001].text),
    )
    copy_counts = Counter(row.doc_id for row in outputs[3])
    assert set(copy_counts) < set(trimmed) and max(copy_counts.values()) == 3
    assert Counter(row.doc_id for row in outputs[4]) == copy_counts
    assert all(
        row.token_ids == tokenizer.encode_ordinary(mixed[row.doc_id].text)
        for row in outputs[4]
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    create_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
