"""Document keys that handle null or duplicate IDs, and key-based document filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.bitmap import MAX_BITMAP_MEMBERS, bitmap_might_contain
from closebell.operators.joins import fits_broadcast, join_lookup
from closebell.scratch import materialize

DOCUMENT_KEY = ["ordinal", "variant"]
_MAX_ORDINAL = 2**63 - 1


def text_bytes(docs_df: DataFrame) -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(docs_df["text"].cast("string"), F.lit("")).cast("binary")


def with_text_hash(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the join keys for ``only`` and ``exclude_documents``, plus binary ``text`` and ``extra_cols``."""
    text = text_bytes(docs_df)
    return docs_df.select(
        docs_df["doc_id"].cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_cols
    )


def with_document_key(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, binary ``text`` and the non-null ``DOCUMENT_KEY`` columns used to sort documents.

    The key orders documents by ID, nulls last, and breaks ties by text hash. Rows with the same ID and
    text share a key. The hash component is set to zero for unique IDs, so that it takes almost no space
    in a compressed shuffle.
    """
    hashed_df = with_text_hash(docs_df)
    duplicate_ids_df = materialize(
        hashed_df.groupBy("doc_id").count().filter("count > 1"), "shared-ids"
    )
    is_unique = F.col("doc_id").isNotNull() & F.col("count").isNull()
    return join_lookup(hashed_df, duplicate_ids_df, "doc_id", "left").select(
        "doc_id",
        F.coalesce("doc_id", F.lit(_MAX_ORDINAL)).alias("ordinal"),
        F.when(is_unique, 0).otherwise(F.col("text_hash")).alias("variant"),
        "text",
    )


def sort_deterministically(keyed_df: DataFrame) -> DataFrame:
    """Sort ``with_document_key`` output within partitions, for steps whose partitioning depends on batch contents.

    This ensures that a task retried after an executor loss produces the same shuffle output.
    """
    return keyed_df.sortWithinPartitions(*DOCUMENT_KEY)


def only(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Semi-join ``docs_df`` with ``selected_df`` on ``doc_id`` and ``text_hash``, preserving all its columns."""
    return _filter_by_keys(docs_df, _materialize_keys(selected_df), "left_semi")


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``rejected_df`` on ``doc_id`` and ``text_hash``, preserving all its columns.

    If the rejected keys are too large to broadcast, a bitmap prefilter on their IDs lets most other rows skip the
    shuffle. If they would also saturate the bitmap, all rows go through the join. The result is the same in each case.
    """
    keys_df = _materialize_keys(rejected_df)
    if fits_broadcast(keys_df) or keys_df.count() > MAX_BITMAP_MEMBERS:
        return _filter_by_keys(docs_df, keys_df, "left_anti")
    might_be_rejected = bitmap_might_contain(
        keys_df, F.xxhash64(F.col("doc_id").cast("long"))
    )
    return docs_df.filter(~might_be_rejected).union(
        _filter_by_keys(docs_df.filter(might_be_rejected), keys_df, "left_anti")
    )


def _materialize_keys(df: DataFrame) -> DataFrame:
    return materialize(df.select("doc_id", "text_hash").distinct(), "verdicts")


def _filter_by_keys(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = docs_df["doc_id"].eqNullSafe(keys_df["doc_id"]) & (
        F.xxhash64(text_bytes(docs_df)) == keys_df["text_hash"]
    )
    return docs_df.join(keys_df, join_condition, how)
