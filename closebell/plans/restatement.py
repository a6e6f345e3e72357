"""Restate price history to apply the corrections and re-adjustments that a regular load ignores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.operators.dimensions import resolve_stock_ids
from closebell.operators.facts import deduplicate_keep_latest, upsert_facts
from closebell.operators.star import Star
from closebell.operators.validation import coerce_prices
from closebell.schemas import FACT_PRICES_SCHEMA, STRING, layout
from closebell.scratch import stored
from closebell.sources.tables import AppendOnlyFolderTable

RESTATED_FACTS_SCHEMA = StructType([*FACT_PRICES_SCHEMA, *layout(outcome=STRING)])


def restate_history(
    staged_df: DataFrame, star: Star, target_path: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest staged version of each bar into the facts and write the result to ``target_path``.

    The existing fact table is not modified. The result is read back from storage, has an ``outcome`` per
    row and can be used as a warehouse's ``fact_prices``. The output is deterministic, including ids, so a
    rerun skips the write. Raises ``FileExistsError`` if ``target_path`` contains different data.
    """
    table = AppendOnlyFolderTable(
        staged_df.sparkSession, target_path, RESTATED_FACTS_SCHEMA
    )
    bars_df = resolve_stock_ids(
        deduplicate_keep_latest(coerce_prices(staged_df), order_by), star.dim_stock
    )
    with stored(bars_df.drop("ticker", *order_by), "newest-bars") as latest_df:
        restated_df = upsert_facts(latest_df, star.fact_prices)
        if table.read().isEmpty():
            table.append(restated_df)
        elif _checksum(table.read()) != _checksum(restated_df):
            raise FileExistsError(
                f"{target_path} holds another table; restate into a new location"
            )
    return table.read()


def _checksum(df: DataFrame) -> tuple:
    return df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*RESTATED_FACTS_SCHEMA.names))
    ).first()
