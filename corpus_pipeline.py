"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the corpus tables.
All stages except the last return a subset of ``docs`` with the same schema.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell.llm.decontamination import drop_contaminated
from closebell.llm.mixing import mix_sources, compute_tempered_weights
from closebell.llm.quality import drop_low_quality, fit_quality_classifier
from closebell.llm.queries import (
    read_table,
    write_and_digest_tokens,
    read_training_labels,
)
from closebell.llm.simhash import drop_near_duplicates
from closebell.scratch import materialize, scratch_space
from closebell.session import build_session
from closebell.sources.folders import exists

log = logging.getLogger("closebell.corpus_pipeline")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, using ``source`` as the host and ``lang`` as the path."""
    return drop_low_quality(
        docs,
        fit_quality_classifier(docs, read_training_labels(spark, sf_dir)),
        docs["source"],
        docs["lang"],
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources using temperature-scaled weights, downsampling the large ones."""
    return mix_sources(docs, compute_tempered_weights(docs))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write the token store, then read it back and return a digest of each document."""
    return write_and_digest_tokens(docs, store)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage.

    Token files are written to ``store``, which must not exist yet, or by default to a logged scratch folder.
    """
    if store and exists(spark, store):
        raise FileExistsError(f"{store} already exists")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fn = partial(stage, store=store) if stage is encode else stage
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
        if log.isEnabledFor(logging.INFO):
            log.info("%d documents after %s", docs.count(), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder of documents into a token store, and discard the results in between."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, labels and benchmark as <table>.parquet",
    )
    parser.add_argument("--store", required=True, help="new folder for the token files")
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit, or local"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with scratch_space(spark):
        run(spark, args.data, args.store)


if __name__ == "__main__":
    main()
