"""The ``run_status`` table, which exposes the outcome of each billing run to a scheduler."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bindledger.operators.relational import max_row_per_key
from bindledger.sources.reports import (
    CYCLE_PARTITION_KEYS,
    CYCLE_PARTITION_COLUMNS,
    CyclePartition,
)
from bindledger.sources.schemas import to_ddl
from bindledger.sources.store import TableStore

RUN_STATUS = "run_status"
TOTAL_COLUMNS = {
    "extract_rows": "bigint",
    "quotes": "bigint",
    "producers": "bigint",
    "billed_amount": "double",
}
OUTCOME_COLUMNS = {
    "run_id": "bigint",
    "received_at": "timestamp_ntz",
    "status": "string",
    **CYCLE_PARTITION_COLUMNS,
    **TOTAL_COLUMNS,
}

_OUTCOMES_TABLE = "state/run_outcomes"
_REFUSED_PARTITION = "refused"


def _cycle_partition_value(*columns: Column | str) -> Column:
    """Build the ``cycle`` partition value, such as 'mvr-202303'. Refused runs have no cycle and use 'refused'."""
    return F.coalesce(
        F.nullif(F.concat_ws("-", *columns), F.lit("")), F.lit(_REFUSED_PARTITION)
    )


class RunStatus:
    """Status table with one row per run, partitioned by ``cycle`` and derived from an append-only outcome log."""

    def __init__(self, store: TableStore) -> None:
        self._store = store

    def _outcomes(self) -> DataFrame:
        return self._store.read(_OUTCOMES_TABLE, to_ddl(OUTCOME_COLUMNS))

    def settled(self) -> DataFrame:
        """Return the outcomes that need no retry: those with any status other than 'failed'."""
        return self._outcomes().where("status != 'failed'")

    def record(self, outcomes_df: DataFrame) -> None:
        """Append outcomes with any subset of ``OUTCOME_COLUMNS``. They become visible after :meth:`publish`."""
        columns = {
            name: F.col(name) if name in outcomes_df.columns else F.lit(None)
            for name in OUTCOME_COLUMNS
        }
        typed_columns = (
            column.cast(OUTCOME_COLUMNS[name]).alias(name)
            for name, column in columns.items()
        )
        self._store.append(_OUTCOMES_TABLE, outcomes_df.select(*typed_columns))

    def knows(self, run_id: int) -> bool:
        """Return whether any outcome has been recorded for ``run_id``."""
        return not self._outcomes().where(F.col("run_id") == run_id).isEmpty()

    def _table(self) -> DataFrame:
        order_by = [F.expr("status != 'failed' AS settled"), *list(OUTCOME_COLUMNS)[1:]]
        runs_df = max_row_per_key(self._outcomes(), ["run_id"], order_by)
        sort_key = F.when(F.col("status") == "done", F.struct("received_at", "run_id"))
        is_latest = F.coalesce(
            sort_key == F.max(sort_key).over(Window.partitionBy(*CYCLE_PARTITION_KEYS)),
            F.lit(False),
        )
        return runs_df.select(
            "run_id",
            "status",
            F.expr(
                "CASE status WHEN 'done' THEN 200 WHEN 'no_data' THEN 404 ELSE 500 END AS status_code"
            ),
            *CYCLE_PARTITION_KEYS,
            *TOTAL_COLUMNS,
            F.when(F.isnotnull("log_type"), is_latest).alias("is_current"),
            _cycle_partition_value(*CYCLE_PARTITION_KEYS).alias("cycle"),
        )

    def publish(self) -> DataFrame:
        """Overwrite and return the status table. ``is_current`` marks each cycle's latest successful run."""
        return self._store.replace(RUN_STATUS, self._table(), ["cycle"]).drop("cycle")

    def publish_cycle(self, partition: CyclePartition | None) -> None:
        """Overwrite one cycle's partition ('refused' if ``None``). Other cycles can be published concurrently."""
        runs_df = self._table().where(
            F.col("cycle") == _cycle_partition_value(*map(F.lit, partition or ()))
        )
        self._store.replace_partitions(RUN_STATUS, runs_df, ["cycle"])
