"""Releases are published atomically and can be rolled back."""

import random
from pathlib import Path

import pytest

from tests.support import create_df, collect_sorted_tuples
from wardflow.storage.scratch import new_scratch_dir
from wardflow.storage.store import MAX_CHANGE_FOLDERS, Store


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_edge_case_strings_round_trip(spark, store, file_format):
    texts = [
        None,
        "",
        " padded ",
        'a "quote"',
        "a,b",
        "two\nlines",
        "back\\slash",
        "SpO₂",
    ]
    df = create_df(
        spark,
        [(text, n / 3) for n, text in enumerate(texts)],
        "text string, value double",
    )
    store.publish("notes", df, file_format)
    assert collect_sorted_tuples(store.read("notes")) == collect_sorted_tuples(df)


def test_interrupted_release_leaves_published_tables_unchanged(spark, store):
    store.publish("a", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.release() as draft:
        draft.write("a", spark.range(5))
        draft.write("b", spark.range(0))
        assert draft.row_counts(["a", "b"]) == {"a": 5, "b": 0}
        assert store.read("a").count() == 3
        raise KeyboardInterrupt
    assert store.read("a").count() == 3
    assert "b" not in store.current()


def test_first_commit_wins_with_concurrent_writers(spark, store):
    with pytest.raises(FileExistsError), store.release() as stale_draft:
        stale_draft.write("a", spark.range(1))
        store.publish("a", spark.range(2))
    assert store.read("a").count() == 2


def test_upserts_match_dict_reference_across_minor_and_major_compaction(spark, store):
    rng = random.Random(2)
    expected = dict.fromkeys(range(200), 0)
    schema = "key int, value int"
    store.publish("a", create_df(spark, expected.items(), schema))
    initial_path = store.current().tables["a"].path
    for step in range(1, 2 * MAX_CHANGE_FOLDERS + 3):
        changes = {rng.randint(190, 230): rng.choice([None, step]) for _ in range(step)}
        expected |= changes
        with store.release() as draft:
            draft.upsert(
                "a", create_df(spark, changes.items(), schema).coalesce(1), ["key"]
            )
        assert len(store.current().tables["a"].changes) <= MAX_CHANGE_FOLDERS
        if step == MAX_CHANGE_FOLDERS + 2:
            assert store.current().tables["a"].path == initial_path
            assert collect_sorted_tuples(store.read("a")) == sorted(expected.items())
    assert store.current().tables["a"].path != initial_path
    assert collect_sorted_tuples(store.read("a")) == sorted(expected.items())


def test_rollback_writes_no_data_and_lets_bad_release_expire(spark, store):
    store.publish("a", spark.range(3))
    store.publish("a", spark.range(9))
    good_release_dir, bad_release_dir = sorted(
        map(str, Path(store.root).glob("release-*"))
    )
    assert store.expired_folders(keep=1) == [good_release_dir]

    store.roll_back(1)
    assert store.read("a").count() == 3
    assert store.as_of(2).read("a").count() == 9
    assert len(list(Path(store.root).glob("release-*"))) == 2
    assert store.expired_folders(keep=1) == [bad_release_dir]
    assert store.expired_folders(keep=2) == []
    with pytest.raises(FileNotFoundError, match="no release 7"):
        store.roll_back(7)


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_dir(spark, "trial")
