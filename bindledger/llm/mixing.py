"""Mix sources to target weights that change during training. Only built-in functions are used.

A *schedule* is a DataFrame (source, weights). ``weights`` lists the source's weight at evenly
spaced points from the start of training to its end, and is linear in between.

1. The integral of its schedule decides a source's share of the word budget. No source is used more
   than ``max_epochs`` times, and what it cannot supply is shared among the others by weight.
2. A source's documents are shuffled once and repeated until they reach that target.
3. The words that a source must have supplied grow with the running integral of its schedule.
   Solving that for the middle of a document gives its *position* in training, from 0 to 1.
4. A range sort by position interleaves the sources.

Sizes are counted in words: runs of anything but ASCII white space.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bindledger.llm.frames import text_or_empty, with_prefix_sums
from bindledger.operators.relational import join_lookup
from bindledger.sources.workspace import stage

WORD = r"[^\x20\x09-\x0D]+"
# Three curves with mean weights 3, 1 and 2: the heaviest sources fade while the others come in.
DEFAULT_CURVES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.0, 2.5))

DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
_TRAINING_ORDER = ["position", *DOCUMENT_KEY, "epoch"]


@dataclass(frozen=True)
class MixConfig:
    """The word ``budget`` as a multiple of the corpus, the cap on repeats, and the shuffle's seed."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive"
            )


def round_robin_schedule(
    docs: DataFrame,
    curves: Sequence[Sequence[float]] = DEFAULT_CURVES,
    source_col: str = "source",
) -> DataFrame:
    """Deal ``curves`` out in turn to the sources, taken by code point with null last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked = with_prefix_sums(sources, [F.asc_nulls_last("source")], rank=F.lit(1))
    choices = F.array(*(F.lit(list(map(float, curve))) for curve in curves))
    return ranked.select(
        "source", choices[(F.col("rank") % len(curves)).cast("int")].alias("weights")
    )


def _integrate(schedule: DataFrame) -> DataFrame:
    """Add ``areas``, the integral up to each point, and ``weight``, the mean over training."""
    usable = "transform(weights, w -> if(w > 0 AND w < double('inf'), double(w), 0D))"
    trapezoid = "(weights[i - 1] + weights[i]) / 2"
    return (
        schedule.withColumn("weights", F.expr(usable))
        .withColumn(
            "weights",
            F.expr(
                "if(size(weights) > 1, weights, array_repeat(nvl(get(weights, 0), 0D), 2))"
            ),
        )
        .withColumn(
            "areas",
            F.expr(
                "aggregate(sequence(1, size(weights) - 1), array(0D),"
                f" (areas, i) -> array_append(areas, areas[i - 1] + {trapezoid}))"
            ),
        )
        .withColumn("weight", F.expr("element_at(areas, -1) / (size(areas) - 1)"))
    )


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add ``target``: ``weight`` times the one level that spends the budget, up to the source's cap.

    Sources reach their caps in the order of cap over weight. Assuming that any other number of them
    is capped than really is gives too low a level, so the true level is the highest of these.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(mix.max_epochs)
    ).otherwise(0.0)
    weight = F.col("weight")
    # The last to reach its cap comes first, so a row's totals cover the sources that outlast it.
    order = [F.try_divide(cap, weight).desc_nulls_last(), "source"]
    ranked = with_prefix_sums(sources, order, open_caps=cap, open_weight=weight)
    words, caps = ranked.agg(F.sum("source_size"), F.sum(cap)).first()
    left_over = (words or 0) * mix.budget - ((caps or 0.0) - F.col("open_caps") - cap)
    level = ranked.agg(
        F.max(F.try_divide(left_over, F.col("open_weight") + weight))
    ).first()[0]
    return ranked.withColumn("target", F.least(cap, weight * (level or 0.0)))


def _position(share: Column) -> Column:
    """The point of training by which a source owes ``share`` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    demand = share * F.element_at(areas, -1)
    step = F.size(F.filter(areas, lambda area: area < demand)) - 1
    rest = demand - areas[step]
    weight = weights[step]
    slope = weights[step + 1] - weights[step]
    # The root of slope / 2 * x^2 + weight * x = rest, in the form that also holds for slope 0.
    within = (
        2
        * rest
        / (weight + F.sqrt(F.greatest(weight * weight + 2 * slope * rest, F.lit(0.0))))
    )
    return (step + within) / (F.size(areas) - 1)


def _document_key_columns(id_col: str, source_col: str, text_col: str) -> list[Column]:
    values = [F.col(id_col), F.col(source_col), F.xxhash64(text_or_empty(text_col))]
    return [value.alias(name) for value, name in zip(values, DOCUMENT_KEY)]


def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    mix: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Decide how often and when each document is trained on.

    Returns (doc_id, source, text_hash, size, source_size, target, positions), with one position for
    each time the document is taken. Documents of any length are taken whole, if their middle lies
    within the target, so a source misses its target by half a document at most.

    A null source or id is a value like any other. Null and wordless texts have size 0 and are never
    taken. Repeated rows are one document whose size counts them all. A source that the schedule lacks
    gets nothing, one that it repeats gets its greatest list, and weights that are null, negative or
    not finite are 0. Other columns are ignored, and no rows give no rows.
    """
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).alias("size")
    sizes = docs.select(*_document_key_columns(id_col, source_col, text_col), size)
    sizes = stage(sizes.groupBy(DOCUMENT_KEY).agg(F.sum("size").alias("size")), "sizes")

    shuffle = [
        "source",
        F.xxhash64(*DOCUMENT_KEY, F.lit(mix.seed)),
        "doc_id",
        "text_hash",
    ]
    queued = with_prefix_sums(sizes, shuffle, words_before=F.col("size"))
    sources = queued.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("words_before").alias("source_start")
    )
    curves = schedule.groupBy("source").agg(F.max("weights").alias("weights"))
    sources = _with_targets(_integrate(join_lookup(sources, curves, ["source"])), mix)

    middle = F.col("words_before") - F.col("source_start") + F.col("size") / 2
    epochs = F.sequence(F.lit(0), F.lit(math.ceil(mix.max_epochs) - 1))
    middles = F.transform(epochs, lambda epoch: epoch * F.col("source_size") + middle)
    taken = F.filter(
        middles, lambda words: (F.col("size") > 0) & (words < F.col("target"))
    )
    positions = F.transform(
        taken, lambda words: _position(words / F.col("target"))
    ).alias("positions")
    return join_lookup(queued, sources, ["source"]).select(
        *DOCUMENT_KEY, "size", "source_size", "target", positions
    )


def _explode_epochs(plan: DataFrame, *columns: str) -> DataFrame:
    return plan.select(
        *DOCUMENT_KEY, *columns, F.posexplode("positions").alias("epoch", "position")
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Range-sort a plan into the stream of training, without touching the texts.

    Returns (doc_id, source, text_hash, size, epoch, position, start) for each time that a document is
    taken, where ``start`` counts the words trained on before it.
    """
    return with_prefix_sums(
        _explode_epochs(plan, "size"), _TRAINING_ORDER, start=F.col("size")
    )


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    mix: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    position_col: str | None = "position",
) -> DataFrame:
    """Return the rows of ``docs`` as often as :func:`plan_mix` takes them, sorted by position.

    Ties are ordered by id. All columns are kept whatever their names, except that the position is
    added as, or replaces, ``position_col`` unless that is None.
    """
    plan = plan_mix(docs, schedule, mix, id_col, source_col, text_col)
    plan = stage(plan.select(*DOCUMENT_KEY, "positions"), "mix")
    rows = docs.select(
        F.struct("*").alias("row"), *_document_key_columns(id_col, source_col, text_col)
    )
    ordered = _explode_epochs(
        join_lookup(rows, plan, DOCUMENT_KEY, "inner"), "row"
    ).orderBy(_TRAINING_ORDER)
    if position_col:
        ordered = ordered.withColumn(
            "row", F.col("row").withField(position_col, F.col("position"))
        )
    return ordered.select("row.*")
