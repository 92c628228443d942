import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import create_df
from wardflow.llm.mixing import mix, with_copies

SCHEMA = "doc_id long, text string, source string"


def generate_source_documents(**docs_per_source: int) -> list[tuple]:
    rng = random.Random(0)
    sources = [
        None if name == "unnamed" else name
        for name, count in docs_per_source.items()
        for _ in range(count)
    ]
    return [
        (doc_id, "w " * rng.randint(1, 60), name) for doc_id, name in enumerate(sources)
    ]


def test_exponentially_tilted_sampling_rates_meet_source_targets(spark):
    rows = generate_source_documents(Z=600, a=250, b=10, é=150, unnamed=400)
    rows += [
        (2000, None, "a"),
        (2001, "", "ü"),
        (None, "no id", "a"),
        (2002, "w " * 20_000, "Z"),
        rows[700],
        rows[700],
    ]
    plan_df = with_copies(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)), (1, 2, 3)
    )
    plan = plan_df.toPandas().fillna({"source": "null"})

    sizes = plan.groupby("source")["size"].sum()
    # In code point order, Z, a, b, é, ü and null get weights 1, 2, 3, 1, 2 and 3. Both b and ü are capped.
    unit_size = (sizes.sum() - 3 * sizes["b"]) / 7
    targets = {
        "Z": unit_size,
        "a": 2 * unit_size,
        "b": 3 * sizes["b"],
        "é": unit_size,
        "ü": 0,
        "null": 3 * unit_size,
    }
    capped_targets = {
        name: min(target, 3 * sizes[name]) for name, target in targets.items()
    }
    assert len(plan) == len(rows) and sum(targets.values()) == pytest.approx(
        sizes.sum()
    )
    assert capped_targets == targets
    for name, source in plan.groupby("source"):
        assert (source.source_size == sizes[name]).all()
        assert source.target.tolist() == pytest.approx([targets[name]] * len(source))
        assert (source.rate * source["size"]).sum() == pytest.approx(
            targets[name], rel=1e-5
        )
        assert abs((source.copies * source["size"]).sum() - targets[name]) <= 60
        unclipped = source[source.rate.between(1e-9, 3, "neither")]
        tilts = (unclipped.rate.map(math.log) / unclipped["size"]).tolist()
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert ((plan.copies - plan.rate).abs() < 1).all() and plan.copies.max() == 3
    assert (plan.copies[plan["size"] == 0] == 0).all()
    assert_conflicting_columns_preserved(plan_df, replaced=["size"])
    assert_no_python_udfs(plan_df)


@pytest.mark.usefixtures("as_if_huge")
def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    documents = create_df(
        spark, generate_source_documents(web=200, books=60, spam=20), SCHEMA
    )
    weights = {"web": 1, "books": 1}
    planned_copies = {
        row.doc_id: row.copies
        for row in with_copies(documents, weights).collect()
        if row.copies
    }
    mixed = mix(documents.repartition(5), weights)
    rows = mixed.collect()
    assert mixed.dtypes == documents.dtypes
    assert Counter(row.doc_id for row in rows) == planned_copies
    assert {row.source for row in rows} == {"web", "books"}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_mix_is_empty_for_corpus_without_words(spark, rows):
    assert mix(create_df(spark, rows, SCHEMA), (1, 2, 3)).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        with_copies(create_df(spark, [], SCHEMA), (1, -1))
