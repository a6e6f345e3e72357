"""Tests for excluding rejected documents from a corpus."""

from collections import Counter

import pytest

from closebell.llm.corpus import with_text_hash, exclude_documents
from closebell.scratch import materialize
from tests.builders import settings
from tests.llm.samples import (
    count_rows_by,
    make_documents_df,
    make_edge_case_documents,
    random_text,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ROWS = [
    *make_edge_case_documents(100),
    *((doc_id, random_text(doc_id, 5)) for doc_id in range(500)),
]
REJECTED = [
    (None, None),
    (906, random_text(906, 70)),
    (907, random_text(907, 70) + " two"),
    (3, random_text(3, 5)),
    (4, "another text"),
]


def count_shuffled_rows(plan):
    """Count the shuffle records written by an executed, non-adaptive plan."""
    children = plan.children()
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize("values", [{}, NO_BROADCAST_CONF])
@pytest.mark.parametrize("rejected", [REJECTED, []])
def test_excludes_only_rows_matching_rejected_id_and_text(spark, values, rejected):
    docs_df = make_documents_df(spark, ROWS)
    with settings(spark, values):
        filtered_df = exclude_documents(
            docs_df, with_text_hash(make_documents_df(spark, rejected))
        )
        assert filtered_df.columns == docs_df.columns
        assert count_rows_by(filtered_df, "doc_id", "text") == Counter(
            row for row in ROWS if row not in rejected
        )


def test_unmatched_documents_are_not_shuffled_without_broadcast_join(spark):
    docs_df = materialize(make_documents_df(spark, ROWS), "documents")
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        filtered_df = exclude_documents(
            docs_df, with_text_hash(make_documents_df(spark, REJECTED))
        )
        filtered_df.collect()
        assert (
            0
            < count_shuffled_rows(filtered_df._jdf.queryExecution().executedPlan())
            < 20
        )
