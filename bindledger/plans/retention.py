"""Data retention enforcement for the driver PII stored with quotes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.operators.retention import get_keys_for_review, purge_payloads
from bindledger.session import run_concurrently
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table


def purge_driver_details(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2024-01-01",
    output_dir: str | None = None,
) -> DataFrame:
    """Remove driver details from the quote store and audit log for orders placed before the cutoff.

    Both tables are written in full to ``purged``, which other jobs can use as their data directory.
    All rows and billing fields are retained, and ``action`` and ``drivers_removed`` columns are added.
    ``purge_review`` lists the keys of rows whose order date is unknown. The inputs are not modified.
    """
    store = TableStore(spark, output_dir)
    cutoff_date = date.fromisoformat(cutoff)
    if store.qualified_path("purged") == TableStore(spark, data_dir).qualified_path(""):
        raise ValueError(
            "The purged tables would replace their own input; choose another output folder."
        )

    def purge_table(table_name: str) -> DataFrame:
        purged_df = purge_payloads(read_table(spark, data_dir, table_name), cutoff_date)
        return store.replace(f"purged/{table_name}.parquet", purged_df).withColumn(
            "source", F.lit(table_name)
        )

    quotes_df, audit_df = run_concurrently(
        spark, partial(purge_table, "quote_store"), partial(purge_table, "audit_log")
    )
    combined_df = quotes_df.unionByName(audit_df, allowMissingColumns=True)
    store.replace("purge_review", get_keys_for_review(combined_df))
    return combined_df.select(
        "source", "pk", "sk", "action", "drivers_removed", "payload", "raw_input"
    )
