"""Audit how corpus filters interact: each filter's removals, redundancy and label loss in every order.

The texts are scanned once to write a table of failing ids per filter. Everything else is computed by
joining those tables. A filter's effect depends only on the set of filters before it, its *prefix*, so
five filters have 120 orders but only 32 prefixes. The following are computed for all prefixes at once:

- survivors are the documents left-anti joined with the ids that fail within the prefix;
- removals are a filter's ids left-anti joined with those same ids, and redundancies the left-semi join;
- label losses are the removals left-semi joined with the labelled ids.

Every join is keyed by document, so no source or duplicate group can become a hot key, and rows are
exploded by prefix only after the shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.llm.frames import text_or_empty
from bindledger.sources.store import TableStore
from bindledger.sources.workspace import stage

# Eight filters would have 40,320 orders.
MAX_FILTERS = 7


@dataclass(frozen=True)
class DuplicateFilter:
    """A filter that rejects a row if its ``column`` duplicates that of any row with a smaller id."""

    column: str = "text"


@dataclass(frozen=True)
class FailingIds:
    """All ``documents`` as (row_key, doc_id, part), plus the failing ids of each filter in ``names``.

    ``failures`` is the union of the per-filter tables. Its ``filter`` column has bit n set for filter n.
    """

    documents: DataFrame
    failures: DataFrame
    names: Sequence[str]

    def _failing_any(self, names: Sequence[str]) -> DataFrame:
        filter_bits = [1 << self.names.index(name) for name in names]
        return self.failures.where(F.col("filter").isin(filter_bits)).select("row_key")

    def survivors(self, prefix: Sequence[str]) -> DataFrame:
        """Return the ``documents`` that pass all ``prefix`` filters. Unknown names raise ``ValueError``."""
        return self.documents.join(self._failing_any(prefix), "row_key", "left_anti")

    def removals(self, name: str, prefix: Sequence[str] = ()) -> DataFrame:
        """Return the ``documents`` counted as removed by filter ``name`` when it runs after ``prefix``."""
        return self.survivors(prefix).join(
            self._failing_any([name]), "row_key", "left_semi"
        )


def _find_later_duplicates(results: DataFrame, digest_col: str) -> DataFrame:
    df = results.where("doc_id IS NOT NULL")
    min_ids = df.groupBy(digest_col).agg(F.min("doc_id").alias("doc_id"))
    return df.join(min_ids, ["doc_id", digest_col], "left_anti")


def store_failing_ids(
    docs: DataFrame,
    filters: Mapping[str, Column | DuplicateFilter],
    output_dir: str | None = None,
    id_col: str = "doc_id",
    part_col: str = "source",
) -> FailingIds:
    """Write the ids of the rows that match each filter's failure condition to ``failing_ids/<name>``.

    A null condition counts as a pass, and a null part becomes ''. Every row is a separate document, even
    if its id is null or duplicated. :class:`DuplicateFilter` compares full texts of any length and treats
    null as an empty string; rows tied for the smallest id all pass, as do rows with a null id. Other
    columns may have any names, and empty input produces empty tables.
    """
    if not 0 < len(filters) <= MAX_FILTERS or not all(
        name.isidentifier() for name in filters
    ):
        raise ValueError(f"Give 1 to {MAX_FILTERS} filters, each named by one word.")
    rule_exprs = (
        (
            F.unhex(F.sha2(text_or_empty(rule.column), 256))
            if isinstance(rule, DuplicateFilter)
            else rule
        )
        for rule in filters.values()
    )
    # Materialise before use so that task retries cannot generate different row keys.
    results = stage(
        docs.select(
            F.monotonically_increasing_id().alias("row_key"),
            F.col(id_col).alias("doc_id"),
            text_or_empty(part_col).alias("part"),
            *(expr.alias(f"test_{index}") for index, expr in enumerate(rule_exprs)),
        ),
        "verdicts",
    )
    store = TableStore(docs.sparkSession, output_dir)
    id_cols = ["row_key", "doc_id", "part"]
    for index, (name, rule) in enumerate(filters.items()):
        column = f"test_{index}"
        failing = (
            _find_later_duplicates(results, column)
            if isinstance(rule, DuplicateFilter)
            else results.where(column)
        )
        store.replace(
            f"failing_ids/{name}",
            failing.select(*id_cols, F.lit(1 << index).alias("filter")),
        )
    failures = store.spark.read.parquet(
        *(store.path(f"failing_ids/{name}") for name in filters)
    )
    return FailingIds(results.select(id_cols), failures, list(filters))


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def audit_prefixes(failing: FailingIds, labelled: Mapping[str, DataFrame]) -> DataFrame:
    """Count outcomes per ``part``, ``filter`` and ``prefix`` not containing that filter, including zeros.

    ``filter`` and ``prefix`` are bitmasks with bit n for filter n. ``kept`` documents pass the prefix and
    the filter, ``removed`` ones pass only the prefix, and ``redundant`` ones fail both. Each entry of
    ``labelled`` adds a count of the removed documents whose ``doc_id`` appears at least once in that
    table. Null ids never match a label.
    """
    filter_bits = [1 << index for index in range(len(failing.names))]
    failures = failing.failures.repartition("row_key")
    # A hash join streams the exploded rows, whereas a sort-merge join would have to buffer and sort them.
    prior_fails = failures.selectExpr("row_key AS failed_key", "filter AS failed").hint(
        "shuffle_hash"
    )
    fails_in_prefix = F.expr("row_key = failed_key AND prefix & failed != 0")

    def with_prefixes(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "prefix", F.explode(F.sequence(F.lit(0), F.lit(sum(filter_bits))))
        )

    def with_filters(df: DataFrame) -> DataFrame:
        return df.withColumn("filter", F.explode(F.lit(filter_bits)))

    def count_failures(name: str, ids: DataFrame, how: str) -> DataFrame:
        steps = (
            with_prefixes(ids)
            .where("prefix & filter = 0")
            .join(prior_fails, fails_in_prefix, how)
        )
        return steps.groupBy("part", "prefix", "filter").agg(F.count("*").alias(name))

    def get_labelled_failures(ids: DataFrame) -> DataFrame:
        labelled_docs = failing.documents.join(
            ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return failures.join(
            labelled_docs.select("row_key").hint("shuffle_hash"), "row_key", "left_semi"
        )

    survivors = (
        with_prefixes(failing.documents.repartition("row_key"))
        .join(prior_fails, fails_in_prefix, "left_anti")
        .groupBy("part", "prefix")
        .agg(F.count("*").alias("kept"))
    )
    counts = [
        with_filters(with_prefixes(failing.documents.select("part").distinct())).where(
            "prefix & filter = 0"
        ),
        with_filters(survivors)
        .where("prefix & filter != 0")
        .withColumn("prefix", F.expr("prefix - filter")),
        count_failures("removed", failures, "left_anti"),
        count_failures("redundant", failures, "left_semi"),
        *(
            count_failures(name, get_labelled_failures(ids), "left_anti")
            for name, ids in labelled.items()
        ),
    ]
    count_cols = ["kept", "removed", "redundant", *labelled]
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    return _union(counts).groupBy("part", "prefix", "filter").agg(*totals)


def _steps_by_prefix(names: Sequence[str], separator: str) -> Column:
    """Return the (filter_order, step) pairs in which a row's ``filter`` directly follows its ``prefix``."""
    steps: dict[str, list[dict]] = {}
    for order in permutations(range(len(names))):
        order_name = separator.join(names[index] for index in order)
        prefix = 0
        for step, index in enumerate(order, 1):
            steps.setdefault(f"{prefix}/{1 << index}", []).append(
                {"filter_order": order_name, "step": step}
            )
            prefix |= 1 << index
    lookup = F.from_json(
        F.lit(json.dumps(steps)),
        "map<string,array<struct<filter_order:string,step:int>>>",
    )
    return lookup[F.concat_ws("/", "prefix", "filter")]


def audit_orders(
    failing: FailingIds, labelled: Mapping[str, DataFrame], separator: str = ""
) -> DataFrame:
    """Return the :func:`audit_prefixes` counts for each ``part``, ``filter_order`` and 1-based ``step``.

    ``filter_order`` is the filter names joined by ``separator``. ``unique_fails`` counts the documents
    that fail only the step's filter. ``shapley`` is that filter's removals summed over all orders, i.e.
    its Shapley value times the number of orders. Empty input returns an empty result.
    """
    steps = audit_prefixes(failing, labelled)
    num_others = len(failing.names) - 1
    filter_window = Window.partitionBy("part", "filter")
    prefix_size = F.bit_count("prefix")
    num_orders = F.factorial(prefix_size) * F.factorial(num_others - prefix_size)
    attribution_cols = {
        "unique_fails": F.max(F.when(prefix_size == num_others, F.col("removed"))).over(
            filter_window
        ),
        "shapley": F.sum(num_orders * F.col("removed")).over(filter_window),
    }
    return steps.withColumns(attribution_cols).select(
        "part",
        F.inline(_steps_by_prefix(failing.names, separator)),
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *labelled,
        "shapley",
    )
