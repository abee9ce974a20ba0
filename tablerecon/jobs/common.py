"""Shared inputs of the ledger reconciliation jobs.

The jobs reconcile a bank ledger moved from a legacy platform to a rebuilt
one: each ``*_legacy`` table is the expected side and its ``*_rebuilt``
twin the actual side. Every job takes a SparkSession and the folder holding
the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerecon.sources.tables import TableResolver, read_data_table

POSTINGS_EXPECTED = "postings_legacy"
POSTINGS_ACTUAL = "postings_rebuilt"
ACCOUNTS_EXPECTED = "accounts_legacy"
ACCOUNTS_ACTUAL = "accounts_rebuilt"
FX_EXPECTED = "fx_rates_legacy"
FX_ACTUAL = "fx_rates_rebuilt"
PLAN = "recon_plan"

POSTING_KEY = "posting_id"
TOLERANCE = 0.01


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_data_table(spark, data_dir, name)


def postings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, POSTINGS_EXPECTED), table(spark, data_dir, POSTINGS_ACTUAL)


def accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, ACCOUNTS_EXPECTED), table(spark, data_dir, ACCOUNTS_ACTUAL)


def fx_rates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, FX_EXPECTED), table(spark, data_dir, FX_ACTUAL)


def resolver(spark: SparkSession, data_dir: str) -> TableResolver:
    """Names resolve to catalog tables first, then to files in ``data_dir``."""
    return TableResolver(spark, [data_dir])
