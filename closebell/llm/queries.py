"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``. Where an
operator returns texts or token ids, the query reduces them to digests that are easy to compare between runs.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.decontamination import find_contamination
from closebell.llm.licenses import scan_licenses
from closebell.llm.mixing import schedule_mix, compute_tempered_weights
from closebell.llm.neighbours import find_nearest_neighbours
from closebell.llm.passages import remove_duplicate_passages
from closebell.llm.quality import fit_quality_classifier, score_quality
from closebell.llm.rans import ID_TYPE
from closebell.llm.simhash import find_near_duplicate_groups
from closebell.llm.spans import total_length
from closebell.llm.suffix_dedup import remove_repeated_substrings
from closebell.llm.token_store import read_documents, write_tokens
from closebell.llm.tokenizing import Vocabulary
from closebell.llm.toxicity import fit_toxicity_model, score_toxicity
from closebell.scratch import create_scratch_folder

log = logging.getLogger(__name__)

VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 2
TOXICITY_THRESHOLD = 0.7

# Brute-force DuckDB reference implementations of two queries, used by the tests to check their results.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT row_number() OVER () AS doc, doc_id, text FROM documents UNION ALL BY NAME FROM benchmark)
),
placed AS (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([words[n:n + 9] FOR n IN range(1, len(words) - size + 2)]) AS run
    FROM texts WHERE doc IS NULL AND len(words) > 0
),
following AS (
    SELECT doc, place, list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM placed WHERE doc IS NOT NULL
),
hits AS (
    SELECT doc, item_id, unnest(range(place, place + size)) AS place
    FROM following JOIN windows ON ten[1] = run[1] AND ten[1:size] = run
),
totals AS (
    SELECT doc, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hits GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc) WHERE doc IS NOT NULL
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
    GROUP BY vec_id
),
pairs AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable AS q JOIN usable AS c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the third held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, using its source as the host and its language as the path."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(
        docs,
        fit_quality_classifier(docs, read_training_labels(spark, data_dir)),
        docs["source"],
        docs["lang"],
    )
    return scores.drop("text_hash").withColumn("held_out", is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "group_size"
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 100-byte substring that also occurs earlier in the corpus."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (F.octet_length("text") + total_length("spans")).alias("n_bytes"),
        total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's offset, token count and checksum."""
    return write_and_digest_tokens(read_table(spark, data_dir, "documents"))


def write_and_digest_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` to a token store, read it back, and return each document's offset, token count and checksum.

    The store is written to a new scratch folder unless ``output_dir`` is given. The vocabulary
    is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    output_dir = (
        output_dir or f"{create_scratch_folder(docs.sparkSession, 'tokens')}/store"
    )
    write_tokens(
        docs, output_dir, Vocabulary.from_file(vocabulary_path, END_ID, by_word=True)
    )
    log.info("token ids are stored in %s", output_dir)
    return read_documents(docs.sparkSession, output_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def fuzzy_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are at least 80% similar to an earlier passage."""
    cleaned = remove_duplicate_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        (F.size("passages") > 0).alias("has_repeat"),
        F.size("passages").cast("long").alias("n_passages"),
        total_length("spans").alias("n_removed"),
        F.sort_array(F.array_distinct("passages.source_doc_id")).alias(
            "source_doc_ids"
        ),
        "passages",
        "text",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document declares, with the sentences that declare them."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 100 == 0), embeddings
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that downweights sources larger than the mean size."""
    docs = read_table(spark, data_dir, "documents")
    schedule = schedule_mix(docs, compute_tempered_weights(docs))
    return schedule.select(
        "document.doc_id", "document.source", *schedule.drop("document").columns
    )
