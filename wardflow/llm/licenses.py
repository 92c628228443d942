"""Finding license wordings by diagonal voting, in built-in expressions.

Every run of a few words in a document is joined, by its hash, to the places where a template has that run. A hit
votes for a diagonal: its place in the document less its place in the template. A verbatim copy puts all votes on
one diagonal, and inserted or dropped words move the rest to a neighbouring one.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardflow.functions.literals import create_literal_df
from wardflow.functions.projection import with_columns_evaluated_once
from wardflow.llm.columns import map_sliding_windows, extract_words
from wardflow.llm.license_templates import TEMPLATES, LicenseTemplate
from wardflow.storage.scratch import stage_to_parquet

# ASCII punctuation, white space and control characters separate words; every other character belongs to one.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The templates are broadcast, so their size is limited.
MAX_TEMPLATE_CHARACTERS = 2_000_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and its verified ``matches`` in order of place.

    A match holds ``first_word`` and ``last_word`` (from 0), the number of its ``template``, the ``label`` and a
    ``score``: the template words found, as a share of the template or of the span, whichever is longer. A to Z
    are compared in lower case and punctuation is ignored. Null and empty texts have no words and no matches.
    Texts are read whole. Repeated rows and rows without an id are scanned like any other, further columns are
    ignored, and no rows give no rows.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates hold more than {MAX_TEMPLATE_CHARACTERS} characters"
        )
    listed = [(number, *template) for number, template in enumerate(templates)]
    wordings = create_literal_df(
        documents.sparkSession,
        listed,
        "template int, label string, text string, min_score double",
    )
    wordings = with_columns_evaluated_once(
        wordings, wording=_extract_license_words("text")
    ).drop("text")
    # A template shorter than a gram is a gram of its own width.
    wordings = wordings.withColumn("width", least(size("wording"), lit(gram_words)))
    widths = sorted({width for (width,) in wordings.select("width").collect()})
    if not widths or widths[0] < 1:
        raise ValueError("A scan needs templates, each with at least one word")

    hits = stage_to_parquet(_find_ngram_hits(documents, wordings, widths))
    matches = _verify_matches(
        _group_diagonal_bands(hits.filter(col("template").isNotNull()), wordings),
        wordings,
    )
    scanned = hits.filter(col("gram").isNull()).join(matches, "document", "left")
    return scanned.select(
        "document.doc_id", "n_words", coalesce("matches", array()).alias("matches")
    )


def _extract_license_words(text: str) -> Column:
    return extract_words(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        LICENSE_WORD_PATTERN,
    )


def _build_ngrams(items: Column, width: int) -> Column:
    return map_sliding_windows(items, width, lambda *run: concat_ws(" ", *run))


def _find_ngram_hits(
    documents: DataFrame, wordings: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """The grams whose hash a template has, and for each document one row without a gram."""
    own_grams = coalesce(
        *(
            when(col("width") == width, _build_ngrams(col("wording"), width))
            for width in widths
        )
    )
    index = wordings.select("template", posexplode(own_grams).alias("offset", "gram"))
    index = index.select("template", "offset", xxhash64("gram").alias("hash"))

    # The text's hash tells rows apart that share an id or have none.
    keyed = documents.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("document"), "text"
    )
    by_width = array(
        array(lit(None).cast("string")),
        *(_build_ngrams(col("words"), width) for width in widths),
    )
    grams = (
        with_columns_evaluated_once(keyed, words=_extract_license_words("text"))
        .select("document", size("words").cast("long").alias("n_words"), "words")
        .select("document", "n_words", explode(by_width).alias("grams"))
        .select("document", "n_words", posexplode("grams").alias("position", "gram"))
    )
    joined = grams.withColumn("hash", xxhash64("gram")).join(
        broadcast(index), "hash", "left"
    )
    return joined.filter(col("template").isNotNull() | col("gram").isNull()).drop(
        "hash"
    )


def _group_diagonal_bands(hits: DataFrame, wordings: DataFrame) -> DataFrame:
    """The votes of each run of diagonals that lie no further apart than the template has words to spare."""
    diagonal = col("diagonal")
    diagonals = (
        hits.repartition("document")
        .groupBy(
            "document", "template", (col("position") - col("offset")).alias("diagonal")
        )
        .agg(collect_set(struct("position", "offset", "gram")).alias("votes"))
    )
    drifts = wordings.select(
        "template", floor(size("wording") * (1 - col("min_score"))).alias("drift")
    )
    in_order = Window.partitionBy("document", "template").orderBy(diagonal)
    opens_band = diagonal - lag(diagonal).over(in_order) > col("drift")
    marked = diagonals.join(broadcast(drifts), "template").withColumn(
        "opens_band", opens_band
    )
    banded = marked.withColumn("band", count_if("opens_band").over(in_order))
    return banded.groupBy("document", "template", "band").agg(
        flatten(collect_list("votes")).alias("votes")
    )


def _verify_matches(bands: DataFrame, wordings: DataFrame) -> DataFrame:
    """Compare each band's words with the template's, so that nothing rests on a hash, and score its span."""
    width, wording = col("width"), col("wording")

    def is_verbatim(vote: Column) -> Column:
        return vote["gram"] == array_join(
            F.slice(wording, vote["offset"] + 1, width), " "
        )

    def words_covered(starts: str) -> Column:
        return size(
            array_distinct(
                flatten(transform(starts, lambda at: sequence(at, at + width - 1)))
            )
        )

    spans = bands.join(broadcast(wordings), "template").withColumn(
        "votes", F.filter("votes", is_verbatim)
    )
    first = array_min("votes.position").cast("long")
    last = array_max("votes.position").cast("long") + width - 1
    found = least(words_covered("votes.offset"), words_covered("votes.position"))
    score = found / greatest(size(wording), last - first + 1)
    match = struct(
        first.alias("first_word"),
        last.alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )
    accepted = spans.filter(score >= col("min_score"))
    return accepted.groupBy("document").agg(
        sort_array(collect_list(match)).alias("matches")
    )
