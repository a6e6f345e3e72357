"""Small test corpora and DataFrame helpers. All texts are synthetic."""

import random
import string
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "count",
    "document",
    "fingerprint",
    "key",
    "ordinal",
    "position",
    "row",
    "score",
    "spans",
    "text_hash",
)


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(seed, count))


def make_edge_case_documents(long_text_word_count: int = 20_000) -> list[Document]:
    """Build documents covering null, empty, blank and long texts, null and duplicate IDs, and duplicate rows."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n"),
        (904, "\x00" * 150),
        (905, random_text(905, long_text_word_count)),
        (906, random_text(906, 70)),
        (906, random_text(906, 70)),
        (907, random_text(907, 70) + " one"),
        (907, random_text(907, 70) + " two"),
        (None, random_text(906, 70)),
        (None, None),
        (-908, "Ünïcode 😀 " * 3),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a DataFrame with the given column types, spread over up to three partitions."""
    struct_array = pa.array(list(rows), pa.struct(column_types))
    return spark.createDataFrame(pa.Table.from_struct_array(struct_array)).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and all ``CONFLICTING_COLUMNS``."""
    return add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.string())
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add all ``CONFLICTING_COLUMNS`` with a placeholder value."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def sort_in_corpus_order(rows: Iterable[Document]) -> list[Document]:
    """Sort documents by ID with nulls last, then by the signed hash of the text."""

    def sort_key(row: Document) -> tuple:
        digest = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, int.from_bytes(digest, "big", signed=True)

    return sorted(rows, key=sort_key)


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    """Count rows per distinct combination of ``columns``, converting arrays to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns).collect()))


def has_python_or_rdd_step(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python operator or an RDD scan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "InArrow", "ExistingRDD"))
