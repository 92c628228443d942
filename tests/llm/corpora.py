"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "nul\x00byte and no-break",
    "日本語 🙂 ÄÖÜ ẞ İ",
    "42 17.5 ... !!!",
]
# Names that collide with the operators' temporary columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "node",
    "size",
    "words",
    "count",
    "key",
    "row",
    "_doc_id",
    "_kept",
    "_group",
    "_Source",
    "a.b",
    "c`d",
)


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def create_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, spread across multiple partitions."""
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    result: DataFrame, replaced: Sequence[str] = ()
) -> None:
    row = result.first().asDict()
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )
    assert len(set(result.columns)) == len(result.columns)


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))
