"""Storage for a corpus as entropy-coded token ids, with parallel reads and writes.

A store is a folder of two Parquet tables, so it works with Spark's commit protocol and file systems:

    frequencies         token_id, frequency: the frequency table shared by all blocks
    blocks/shard=<n>    start, end, doc_ids, lengths, payload: whole documents encoded as a ``rans`` block

Shards are range partitions of the sort order, and ``start`` and ``end`` are a block's offsets in the global
token stream. Writing shuffles the texts once and tokenizes them once.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.arrays import slice_text_batches
from closebell.llm.corpus import with_text_hash
from closebell.llm.rans import Codec, normalize_counts
from closebell.llm.tokenizing import Encoder, Vocabulary
from closebell.sources.folders import (
    pending_output_folder,
    exists,
    publish,
    temporary_folder,
)

_TEXT_BYTES_PER_CHUNK = 20_000_000
_UNCOMPRESSED_BLOCKS_SCHEMA = "shard int, start long, end long, doc_ids array<long>, lengths array<long>, ids binary"
_BLOCKS_SCHEMA = "start long, end long, doc_ids array<long>, lengths array<long>, payload binary, shard int"
_FREQUENCIES_SCHEMA = "token_id long, frequency long"
# Rows are megabytes each, so Parquet must check its buffer size after every row to keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    block_tokens: int = 1 << 20,
    order_by: str = "doc_id",
) -> None:
    """Write each text's token ids, followed by the end id, in ascending order of the ``order_by`` column.

    Rows are not deduplicated. Nulls sort last, ties are broken by document id and then by text hash,
    and a null or empty text is stored as just the end id. A block is flushed once it reaches ``block_tokens``
    tokens, and documents never span blocks. The number of shards is at most the number of shuffle partitions.
    The store is published to ``folder`` atomically. Raises ``FileExistsError`` if the folder already exists.
    """
    spark = docs.sparkSession
    folder = folder.rstrip("/")
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    sort_keys = [F.asc_nulls_last("place"), F.asc_nulls_last("doc_id"), "text_hash"]
    texts = (
        with_text_hash(docs, docs[order_by].alias("place"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Workers cache broadcast values across tasks, so this list lets them reuse an encoder and its word cache.
    encoders = spark.sparkContext.broadcast([])
    tokenize = partial(
        _tokenize_shard,
        vocabulary=vocabulary,
        encoders=encoders,
        block_tokens=block_tokens,
    )
    raw_blocks = texts.mapInArrow(tokenize, _UNCOMPRESSED_BLOCKS_SCHEMA)
    encoder = Encoder(vocabulary)
    with pending_output_folder(
        spark, folder.rpartition("/")[0] or "."
    ) as staging_folder:
        with temporary_folder(spark, staging_folder, "plain") as raw_folder:
            raw_blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
                raw_folder, compression="zstd"
            )
            raw_blocks = spark.read.schema(_UNCOMPRESSED_BLOCKS_SCHEMA).parquet(
                raw_folder
            )
            counts = raw_blocks.select("ids").mapInArrow(
                partial(_count_ids, id_type=encoder.id_type, id_count=encoder.id_count),
                _FREQUENCIES_SCHEMA,
            )
            frequencies = normalize_counts(
                _collect_by_token_id(counts.groupBy("token_id").agg(F.sum("frequency")))
            )
            compress = partial(
                _compress_blocks,
                frequencies=frequencies,
                id_type=encoder.id_type,
                starts=_compute_shard_offsets(raw_blocks),
            )
            blocks = raw_blocks.mapInArrow(
                compress, _BLOCKS_SCHEMA
            ).sortWithinPartitions("shard", "start")
            blocks.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
                f"{staging_folder}/blocks", partitionBy="shard", compression="snappy"
            )
        frequency_table = pa.table(
            {
                "token_id": np.flatnonzero(frequencies),
                "frequency": frequencies[frequencies > 0],
            }
        )
        spark.createDataFrame(frequency_table, _FREQUENCIES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{staging_folder}/frequencies")
        publish(spark, staging_folder, folder)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian uint32) for every document.

    A corrupt block fails the job with ``CorruptBlockError``.
    """
    decode = partial(_decode_documents, frequencies=_read_frequencies(spark, folder))
    return _read_blocks(spark, folder).mapInArrow(
        decode, "doc_id long, start long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Return the token ids at global offsets ``[start, end)`` as rows of ``start`` and ``ids``.

    Other blocks are pruned using Parquet statistics, and decoding within a block begins at the nearest checkpoint.
    """
    blocks = _read_blocks(spark, folder).filter(
        (F.col("start") < end) & (F.col("end") > start)
    )
    decode = partial(
        _decode_range,
        frequencies=_read_frequencies(spark, folder),
        start=start,
        end=end,
    )
    return blocks.select("start", "payload").mapInArrow(
        decode, "start long, ids binary"
    )


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{folder}/blocks")


def _read_frequencies(spark: SparkSession, folder: str) -> np.ndarray:
    return _collect_by_token_id(
        spark.read.schema(_FREQUENCIES_SCHEMA).parquet(f"{folder}/frequencies")
    )


def _collect_by_token_id(df: DataFrame) -> np.ndarray:
    """Collect (token id, value) rows into an array indexed by token id. The vocabulary size bounds the row count."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    values_by_id = np.zeros(ids.max(initial=0) + 1, np.int64)
    values_by_id[ids] = values
    return values_by_id


def _compute_shard_offsets(raw_blocks: DataFrame) -> dict[int, int]:
    shard_sizes = dict(sorted(raw_blocks.groupBy("shard").agg(F.max("end")).collect()))
    return dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )


def _tokenize_shard(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    encoders: Broadcast,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into uncompressed blocks, with offsets relative to the start of the shard."""
    encoder = encoders.value.pop() if encoders.value else Encoder(vocabulary)
    documents, start, end = [], 0, 0

    def build_block() -> pa.RecordBatch:
        doc_ids, lengths, ids = zip(*documents)
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        columns = [
            shard,
            [start],
            [end],
            pa.array([doc_ids], pa.list_(pa.int64())),
            [lengths],
            [b"".join(ids)],
        ]
        return pa.record_batch(
            columns, ["shard", "start", "end", "doc_ids", "lengths", "ids"]
        )

    for batch in slice_text_batches(batches, _TEXT_BYTES_PER_CHUNK):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            length = len(ids) // encoder.id_type.itemsize
            documents.append((doc_id, length, ids))
            end += length
            if end - start >= block_tokens:
                yield build_block()
                documents, start = [], end
    if documents:
        yield build_block()
    encoders.value.append(encoder)


def _count_ids(
    batches: Iterable[pa.RecordBatch], id_type: np.dtype, id_count: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for block in _iter_rows(batches):
        counts += np.bincount(np.frombuffer(block["ids"], id_type), minlength=id_count)
    yield pa.record_batch(
        [np.flatnonzero(counts), counts[counts > 0]], ["token_id", "frequency"]
    )


def _compress_blocks(
    batches: Iterable[pa.RecordBatch],
    frequencies: np.ndarray,
    id_type: np.dtype,
    starts: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    codec = Codec(frequencies)
    for batch in batches:
        for block in (batch.slice(row, 1) for row in range(batch.num_rows)):
            payload = codec.encode(np.frombuffer(block["ids"][0].as_buffer(), id_type))
            global_offsets = [
                pc.add(block[name], starts[block["shard"][0].as_py()])
                for name in ("start", "end")
            ]
            columns = [
                *global_offsets,
                block["doc_ids"],
                block["lengths"],
                [payload],
                block["shard"],
            ]
            yield pa.record_batch(
                columns, ["start", "end", "doc_ids", "lengths", "payload", "shard"]
            )


def _decode_documents(
    batches: Iterable[pa.RecordBatch], frequencies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    codec = Codec(frequencies)
    for block in _iter_rows(batches):
        ids, offsets = codec.decode(block["payload"]), np.cumsum([0, *block["lengths"]])
        documents = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
        columns = [
            pa.array(block["doc_ids"], pa.int64()),
            block["start"] + offsets[:-1],
            documents,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def _decode_range(
    batches: Iterable[pa.RecordBatch], frequencies: np.ndarray, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    codec = Codec(frequencies)
    for block in _iter_rows(batches):
        read_start = max(start, block["start"])
        ids = codec.decode(
            block["payload"], read_start - block["start"], end - block["start"]
        )
        yield pa.record_batch([[read_start], [ids.tobytes()]], ["start", "ids"])
