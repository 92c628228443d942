import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)
from wardflow.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from wardflow.llm.licenses import scan_licenses


def find_phrases_brute_force(
    text: str | None, templates: list[LicenseTemplate]
) -> tuple[int, list[tuple]]:
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    phrases = [
        (index, template.label, template.text.encode().split())
        for index, template in enumerate(templates)
    ]
    return len(words), sorted(
        (start, start + len(phrase) - 1, index, label, 1.0)
        for index, label, phrase in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


def test_phrases_match_brute_force(spark):
    rng = random.Random(0)
    templates = [*BASE_PHRASES, LicenseTemplate("long", "mit mit license general")]
    fragments = [
        "MIT",
        "mit",
        "License",
        "license.",
        "general public",
        "Apache",
        "MİT",
        "licenseé",
        "(general",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT_License",
        "mit license mit license",
        "mit license",
        f"{generate_text(50_000, 0)} General\nPublic -- LICENSE",
        *(" ".join(rng.choices(fragments, k=80)) for _ in range(80)),
    ]
    rows = [
        *enumerate(texts),
        (8, texts[8]),
        (8, texts[20]),
        (None, texts[21]),
        (None, None),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(create_texts_df(spark, rows)), templates
    )
    result = [
        (row.doc_id, row.n_words, list(map(tuple, row.matches)))
        for row in scanned.collect()
    ]
    expected = [
        (doc_id, *find_phrases_brute_force(text, templates)) for doc_id, text in rows
    ]
    assert sorted(result, key=repr) == sorted(expected, key=repr)
    assert_no_python_udfs(scanned)


def test_reworded_notice_matches_as_one_span_and_fragments_do_not_match(spark):
    notice = next(template for template in NOTICES if template.label == "bsd")
    words = notice.text.split()
    # Deliberately alter the notice to test fuzzy matching.
    reworded = [*words[:8], "really", "truly", *words[8:14], *words[15:]]
    texts = [
        words,
        ["see", "below", *reworded],
        [*words[:10], generate_text(40, 0), *words[10:]],
        words[:10],
    ]
    scanned = scan_licenses(
        create_texts_df(spark, enumerate(map(" ".join, texts))), [notice]
    ).orderBy("doc_id")
    verbatim, altered, fragmented, truncated = (
        row.matches for row in scanned.collect()
    )
    assert verbatim == [(0, 20, 0, "bsd", 1.0)]
    assert altered == [(2, 23, 0, "bsd", pytest.approx(20 / 22))]
    assert fragmented == truncated == []


def test_handles_empty_input_and_rejects_template_without_words(spark):
    assert scan_licenses(create_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(create_texts_df(spark, []), [LicenseTemplate("none", "...")])
