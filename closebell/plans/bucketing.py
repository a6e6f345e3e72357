"""A bucketed copy of the warehouse, optimized for reporting."""

from closebell.operators.star import Star
from closebell.schemas import STAR_TABLE_SCHEMAS


def save_bucketed(star: Star, schema: str, buckets: int) -> Star:
    """Copy the star schema into an existing catalog ``schema``, bucketing stocks and facts by ``stock_id``.

    The data is shuffled once on write, so the dimension join and per-stock windows over the returned
    tables need no further shuffle. The tables must not already exist in the schema.
    """
    star.dim_sector.write.saveAsTable(f"{schema}.dim_sector")
    for name, sort_columns in {
        "dim_stock": ["stock_id"],
        "fact_prices": ["stock_id", "date"],
    }.items():
        one_file_per_bucket = star.tables()[name].repartition(buckets, "stock_id")
        one_file_per_bucket.write.bucketBy(buckets, "stock_id").sortBy(
            *sort_columns
        ).saveAsTable(f"{schema}.{name}")
    spark = star.fact_prices.sparkSession
    return Star(
        **{name: spark.table(f"{schema}.{name}") for name in STAR_TABLE_SCHEMAS}
    )
