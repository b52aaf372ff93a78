"""Running totals maintained incrementally from a stream's keyed state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bindledger.session import run_concurrently
from bindledger.sources.current import (
    IncrementalTable,
    build_signed_deltas,
    make_sum_merge,
)
from bindledger.sources.state import KeyedState, Transform
from bindledger.sources.store import TableStore
from bindledger.sources.workspace import stage


class TotalsTable:
    """A table of sums grouped by ``keys`` that supports retractions, partitioned by the key column ``period``.

    ``contribution`` maps state rows to the amounts they add to ``measures``, and ``finish`` adds derived
    columns to the totals.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        measures: Sequence[str],
        period: str,
        contribution: Transform = lambda df: df,
        finish: Transform = lambda df: df,
        views: Mapping[str, Transform] | None = None,
    ) -> None:
        sum_by_key = make_sum_merge(keys, measures)
        self.table = IncrementalTable(
            store, name, lambda df: finish(sum_by_key(df)), period, views=views or {}
        )
        self._keys = keys
        self._measures = measures
        self._share = contribution

    def update(self, batch_id: int, before: DataFrame, after: DataFrame) -> None:
        """Retract the contribution of a micro-batch's old state (``before``) and add that of its new state (``after``)."""
        self.table.add(
            batch_id,
            build_signed_deltas(
                self._share(before), self._share(after), self._keys, self._measures
            ),
        )

    def follow(self, state: KeyedState, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the keyed state and apply the resulting deltas to the totals."""
        before, after, save_state = state.revise(
            batch_id, stage(state.merge(batch), "batch")
        )
        run_concurrently(
            state.store.spark, save_state, lambda: self.update(batch_id, before, after)
        )
