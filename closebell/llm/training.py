"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.llm.corpus import with_text_hash

_SAMPLING_HASH_RANGE = 1 << 53


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` (bytes) for at most ``max_rows`` documents, sampled by id hash.

    Values of ``label_col`` other than 0 and 1 are ignored, and ids with conflicting labels are dropped. If an
    id has several texts, the lexicographically smallest is used.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1)
    )
    mean_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.avg(label_col).alias("label"))
    candidates = mean_labels.filter(F.col("label").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    # Downsample first so that the top-k doesn't collect max_rows from every partition.
    sampling_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    downsampled = candidates.filter(
        sampling_hash / _SAMPLING_HASH_RANGE * candidates.count() <= 2 * max_rows
    )
    sample = downsampled.orderBy(sampling_hash, "doc_id").limit(max_rows)
    texts = with_text_hash(docs).join(F.broadcast(sample), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
