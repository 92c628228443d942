"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012), in built-in expressions.

Of all document rates up to a cap that give each source its target of tokens, those closest in relative entropy
to taking every document once are ``min(cap, exp(tilt * size))``, with one tilt per source. The tilts minimise
the convex dual and are found by Newton's method. Long documents therefore move furthest from one copy, and as
few documents as possible are dropped or repeated. Sources are rows throughout, so there may be any number of them.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from wardflow.functions.literals import typed_literal, create_literal_df
from wardflow.llm.columns import count_matches, uniform, unique_column_name
from wardflow.llm.prefix_sums import with_prefix_sum
from wardflow.operators.ordering import with_row_number
from wardflow.operators.skew import lookup_join
from wardflow.session import shuffle_tasks
from wardflow.storage.scratch import (
    checkpointed,
    checkpoint_with_metrics,
    stage_to_parquet,
    stage_with_metrics,
)

Weights = Mapping[str | None, float] | Sequence[float]

MAX_NEWTON_STEPS = 100
TOLERANCE = 1e-6
# A tilt at which even a document of one token has a rate of exactly 0.
_EXCLUDING_TILT = -1000.0
# Tables with a row per source get as many tasks as their rows need, not as many as the corpus does.
SOURCES_PER_TASK = 100_000


def with_copies(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, its source's ``source_size`` and ``target``, the tilted ``rate`` and whole ``copies``.

    ``weights`` maps sources to weights (others weigh 0), or is a sequence that repeats over the sources in code
    point order. The null source is a source, and comes last. Sources share ``budget`` times all tokens by weight;
    a target stops at ``max_copies`` times the source's size and the excess is shared again. ``size`` is a whole
    number of tokens, by default the words of ``text``.

    ``copies`` is the rate rounded up or down, so that a source misses its target by at most half a document.
    Reruns agree. Null and empty texts get no copy. Repeated rows all count, and rows equal in ``doc_id`` (null
    too), source and size are rounded together. Input columns with the added names are replaced. No rows give no rows.
    """
    given = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not given or min(given) < 0 or budget < 0 or max_copies < 1:
        raise ValueError(
            "Mixing needs weights and a budget that are not negative, and at least one copy"
        )
    size = (
        count_matches("text") if size is None else coalesce(size.cast("long"), lit(0))
    )
    # Sorts like the sources with null last, and is never null itself.
    source = coalesce(concat(lit("="), col("source").cast("string")), lit("null"))

    sized = stage_to_parquet(
        documents.select("doc_id", source.alias("source"), size.alias("size"))
    )
    histogram = stage_to_parquet(
        sized.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sources, totals = stage_with_metrics(
        _compute_source_sizes(histogram), sources=count("*")
    )
    tasks = 1 + totals["sources"] // SOURCES_PER_TASK
    sources = _with_targets(
        _with_weights(sources, weights).coalesce(tasks), budget, max_copies
    )
    sources = _with_tilts(sources, histogram, max_copies, tasks)
    sources = _with_cutoffs(sources, sized, max_copies, seed, tasks)

    key = unique_column_name(documents, "source")
    own = unique_column_name(documents, "mix")
    keyed = documents.withColumns({key: source, "size": size})
    mixed = lookup_join(
        keyed, sources.select(col("source").alias(key), struct("*").alias(own)), [key]
    )
    rate = _sampling_rate(col(own)["tilt"], max_copies)
    rounds_up = _rounding_order(rate, seed) <= col(own)["cutoff"]
    added = {
        "source_size": col(own)["source_size"],
        "target": col(own)["target"],
        "rate": rate,
        "copies": when(rounds_up, ceil(rate)).otherwise(floor(rate)).cast("int"),
    }
    return mixed.withColumns(added).drop(key, own)


def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row, with its own columns, as often as ``with_copies`` takes it."""
    packed = documents.select("doc_id", "source", "text", struct("*").alias("row"))
    planned = with_copies(
        packed, weights, budget=budget, max_copies=max_copies, seed=seed
    )
    return planned.select(inline(array_repeat("row", col("copies"))))


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    return when(
        col("size") > 0, least(exp(tilt * col("size")), lit(float(max_copies)))
    ).otherwise(0.0)


def _compute_source_sizes(histogram: DataFrame) -> DataFrame:
    shortest = F.min(when(col("size") > 0, col("size")))
    return histogram.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), shortest.alias("shortest")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        listed = [
            ("null" if name is None else f"={name}", float(weight))
            for name, weight in weights.items()
        ]
        table = create_literal_df(
            sources.sparkSession, listed, "source string, weight double"
        )
        return checkpointed(
            sources.join(table, "source", "left").fillna({"weight": 0.0})
        )
    in_turn = get(
        typed_literal(list(weights), "array<double>"),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return with_row_number(sources, ["source"], "place").withColumn("weight", in_turn)


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Raise the tokens per unit of weight until no further source reaches its cap."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    level, capped_before = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        sums = map(
            F.sum, (col("source_size"), when(is_capped, cap), when(~is_capped, weight))
        )
        capped, total, capped_tokens, open_weight = sources.agg(
            count_if(is_capped), *sums
        ).first()
        if capped <= capped_before or not open_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = (budget * total - (capped_tokens or 0)) / open_weight
        capped_before = capped


def _with_tilts(
    sources: DataFrame, histogram: DataFrame, max_copies: int, tasks: int
) -> DataFrame:
    """Newton steps for all sources at once; each is one aggregate over the sizes, as the Hessian is diagonal.

    The cap puts kinks into the gradient, so a step that would leave the known bracket halves it instead.
    """
    target = col("target")
    tilt = col("tilt")
    size = col("size")
    is_capped = target >= col("source_size") * max_copies
    state = sources.select(
        "source",
        "source_size",
        "target",
        when(target <= 0, _EXCLUDING_TILT)
        .when(is_capped, math.log(max_copies) + 1)
        .otherwise(0.0)
        .alias("tilt"),
        least(log(try_divide(target, "source_size")) / col("shortest"), lit(0.0)).alias(
            "low"
        ),
        (math.log(max_copies) / col("shortest")).alias("high"),
    )
    rate = _sampling_rate(tilt, max_copies)
    taken = col("taken")
    curvature = when(tilt * size <= math.log(max_copies), rate * col("tokens") * size)
    is_settled = F.abs(taken - target) <= TOLERANCE * target
    low = when(taken < target, tilt).otherwise(col("low"))
    high = when(taken > target, tilt).otherwise(col("high"))
    # On the logarithm of the constraint, which has the same root and is nearly straight.
    newton = tilt - try_divide(log(try_divide(taken, target)) * taken, "curvature")
    stepped = (
        when(is_settled, tilt)
        .when(newton.between(low, high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        moments = lookup_join(histogram, state, ["source"]).groupBy(*state.columns)
        moments = moments.agg(
            F.sum(rate * col("tokens")).alias("taken"),
            F.sum(curvature).alias("curvature"),
        )
        moments, totals = checkpoint_with_metrics(
            moments.coalesce(tasks), unsettled=count_if(~is_settled)
        )
        if not totals["unsettled"]:
            # Single precision hides the order in which the doubles were summed from the rates.
            return moments.select(
                "source",
                "source_size",
                "target",
                tilt.cast("float").cast("double").alias("tilt"),
            )
        state = moments.withColumns({"tilt": stepped, "low": low, "high": high}).select(
            *state.columns
        )
    raise RuntimeError(f"The mix did not settle in {MAX_NEWTON_STEPS} Newton steps")


def _rounding_order(rate: Column, seed: int) -> Column:
    """Pareto sampling (Rosen, 1997): by this order a document is rounded up about as often as its fraction says."""
    fraction = least(greatest(rate - floor(rate), lit(1e-9)), lit(1 - 1e-9))
    draw = uniform(lit(seed), col("doc_id"), col("size"))
    return log(draw / (1 - draw)) - log(fraction / (1 - fraction))


def _with_cutoffs(
    sources: DataFrame, sized: DataFrame, max_copies: int, seed: int, tasks: int
) -> DataFrame:
    """Add the place in the rounding order up to which rounding up brings the source nearest to its target."""
    rate = _sampling_rate(col("tilt"), max_copies)
    size = col("size")
    order = col("order")
    rated = lookup_join(sized, sources, ["source"])
    missing = rated.groupBy("source").agg(
        (F.max("target") - F.sum(floor(rate) * size)).alias("missing")
    )
    ties = rated.filter(rate > floor(rate)).groupBy(
        "source", _rounding_order(rate, seed).alias("order")
    )
    band = floor(order * shuffle_tasks(sized.sparkSession))
    queue = with_prefix_sum(
        ties.agg(F.sum(size).alias("size")),
        "before",
        size,
        col("source"),
        band,
        [order],
    )
    queue = lookup_join(queue, missing.coalesce(tasks), ["source"])
    rounded_up = queue.filter(col("before") + size / 2 <= col("missing"))
    cutoffs = rounded_up.groupBy("source").agg(F.max(order).alias("cutoff"))
    return sources.join(cutoffs, "source", "left").coalesce(tasks)
