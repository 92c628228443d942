from collections import Counter

from pyspark.sql.functions import aggregate, array, col, raise_error, sequence, when

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    create_texts_df,
    with_conflicting_columns,
    words_of,
)
from tests.support import evaluate
from wardflow.llm.quality import apply_rules, profile_rules, compute_text_signals


def signals_by_brute_force(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(5)
            }
        ),
    )


def test_signals_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n\na\n a\n \n \na\r\n#*$%&|<>",
        "x " * 6,
        "ab c d e f a bc d e f",
        generate_text(60_000, 0, vocabulary=12),
        *(
            generate_text(60, seed, vocabulary=3).replace("w0 ", "w0\n")
            for seed in range(40)
        ),
    ]
    actual = evaluate(
        spark, array(*compute_text_signals().values()), "text string", *texts
    )
    assert list(map(tuple, actual)) == list(map(signals_by_brute_force, texts))


def test_each_rule_rejects_violating_text(spark):
    # Synthetic texts: a clean baseline and variants with one quality defect each.
    clean = generate_text(60, 0).translate(str.maketrans("0123456789", "etaoinshrd"))
    words = clean.split()
    expected = {
        clean: None,
        None: "too_short",
        "": "too_short",
        f"{clean} {clean}": "repetitive",
        " ".join(word * 5 for word in words): "odd_word_length",
        "### ".join(words): "symbol_heavy",
        clean + "\nbuy" * 4: "repeated_lines",
        "...\n".join(words): "cut_off_lines",
        generate_text(60, 0): "mostly_digits",
        clean.upper(): "mostly_capitals",
    }
    rows = [*enumerate(expected), (0, clean), (None, clean)]
    result_df = apply_rules(with_conflicting_columns(create_texts_df(spark, rows)))
    result = result_df.collect()
    assert len(result) == len(rows)
    assert {row.text: row.rejected_by for row in result} == expected
    assert all(row.kept == (row.text == clean) for row in result)
    assert_conflicting_columns_preserved(result_df)
    assert_no_python_udfs(result_df)
    assert apply_rules(create_texts_df(spark, [])).collect() == []


def test_rules_are_ordered_by_rejections_per_cost(spark):
    id_col = col("id")
    expensive_id = aggregate(
        sequence(id_col, id_col + 50_000), id_col, lambda acc, _: acc
    )
    rules = {
        "never": id_col < 0,
        "dear": expensive_id % 2 == 0,
        "cheap": id_col % 2 == 0,
    }
    profiles = profile_rules(spark.range(400, numPartitions=1), rules)
    assert [(name, reject_rate) for name, reject_rate, _ in profiles] == [
        ("cheap", 0.5),
        ("dear", 0.5),
        ("never", 0.0),
    ]


def test_rules_short_circuit_on_first_failure(spark):
    id_col = col("id")
    rules = {
        "explodes": when(id_col >= 100, raise_error("evaluated")).cast("boolean"),
        "all": id_col >= 0,
    }
    assert {
        row.rejected_by
        for row in apply_rules(spark.range(1000), rules, spark.range(100)).collect()
    } == {"all"}
