"""Interleave sources by target weight using Pfair scheduling (Baruah et al., 1996) in pure Spark SQL.

The mix is a sequence of slots, each holding one block of documents. Block ``j`` (zero-based) of a source with
share ``w`` is released at slot ``floor(j / w)`` and is due before ``ceil((j + 1) / w)``. Assigning each slot to
the released block with the earliest deadline meets all deadlines, so every prefix of the mix is less than
one block from each source's target share. Sorting by deadline alone would let a high-weight source run ahead.

The backlog size depends only on release times, and it determines which blocks are pending at the start of
each span of slots. All spans can therefore be scheduled in parallel, with the same result as a sequential pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.llm.corpus import text_bytes
from closebell.scratch import materialize

MAX_SOURCES = 4096

_LANE_BITS = 12
_SPAN_SLOTS = 1024
# Leaves 13 of the 38 digits of decimal precision for the block index.
_TICKET_DIGITS = 25
_MAX_POSITIONS = 2.0**62


def compute_tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a ``weight`` per ``source`` that downweights large sources without oversampling small ones.

    Sources up to the mean size are weighted by their document count. Larger sources get the weight
    ``mean * (count / mean) ** exponent``, rounded down.
    """
    sizes_df = docs.groupBy("source").count()
    mean_size = sizes_df.agg(F.avg("count")).scalar()
    tempered_weight = F.floor(mean_size * F.pow(F.col("count") / mean_size, exponent))
    return sizes_df.select("source", F.least("count", tempered_weight).alias("weight"))


def schedule_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    block_docs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a mix with the given relative ``weights`` (``source``, ``weight``).

    Each source is shuffled using ``seed`` and split into blocks of ``block_docs``; its last block may be shorter.
    Weights are interpreted as their printed decimal values, down to the 24th digit of their sum. The mix ends at
    the first slot whose source is exhausted. The remaining blocks follow, with gaps, each between its release
    time and deadline.

    Returns one row per row of ``docs``: ``document`` (a struct of all input columns), ``share``, ``block``,
    ``release``, ``deadline``, ``slot``, ``position`` (the document's index) and ``in_mix``. Null is treated as a
    separate source. Sources without a positive, finite weight get nulls and are excluded from the mix; weights of
    absent sources are ignored. Duplicate rows each get a position, and deadline ties are broken by source name.
    """
    if block_docs < 1:
        raise ValueError("a block needs at least one document")
    if isinstance(weights, Mapping):
        weights = _build_weights_table(docs.sparkSession, weights)
    shuffle_key = F.xxhash64(F.lit(seed), docs["doc_id"], text_bytes(docs))
    # Alias input columns by index to avoid name collisions and let Spark prune unused ones before the shuffle.
    passthrough_cols = {
        f"column_{index}": name for index, name in enumerate(docs.columns)
    }
    keyed_df = docs.select(_source_join_key(docs), shuffle_key, "doc_id", "*").toDF(
        "stream", "draw", "doc_id", *passthrough_cols
    )
    keyed_df = keyed_df.withColumn("lane", F.shiftright("draw", 64 - _LANE_BITS))
    lane_counts_df = materialize(
        keyed_df.groupBy("stream", "lane").count(), "mix-lanes"
    )
    sizes_df = lane_counts_df.groupBy("stream").agg(
        F.ceil(F.sum("count") / block_docs).alias("blocks")
    )
    tickets_df = materialize(_allocate_tickets(sizes_df, weights), "mix-tickets")
    if tickets_df.count() > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; group the small ones"
        )
    if not tickets_df.filter(
        (F.col("blocks") + 1) * block_docs >= F.col("share") * _MAX_POSITIONS
    ).isEmpty():
        raise ValueError(
            "a weight is so small that its documents' positions don't fit in 64 bits"
        )

    # To avoid skew, rank each source in thousands of hash buckets (lanes) in parallel, then add cumulative offsets.
    offset = F.sum("count").over(Window.partitionBy("stream").orderBy("lane")) - F.col(
        "count"
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("stream", "lane").orderBy("draw", "doc_id")
        )
        - 1
    )
    ranked_df = keyed_df.withColumn("in_lane", local_rank).join(
        lane_counts_df.withColumn("before", offset), ["stream", "lane"]
    )
    ranked_df = ranked_df.withColumn("rank", F.col("before") + F.col("in_lane"))
    ranked_df = ranked_df.withColumn(
        "block", _int_div(F.col("rank"), F.lit(block_docs))
    )

    schedule_df = materialize(_build_schedule(tickets_df), "mix-timetable")
    end_slots_df = schedule_df.join(F.broadcast(tickets_df), "turn").filter(
        F.col("block") == F.col("blocks")
    )
    assigned_df = ranked_df.join(F.broadcast(tickets_df), "stream", "left").join(
        schedule_df, ["turn", "block"], "left"
    )
    return assigned_df.select(
        F.struct(
            *(F.col(column).alias(name) for column, name in passthrough_cols.items())
        ).alias("document"),
        "share",
        "block",
        _release_time(F.col("block")).alias("release"),
        _deadline(F.col("block")).alias("deadline"),
        "slot",
        (F.col("slot") * block_docs + F.col("rank") % block_docs).alias("position"),
        F.coalesce(
            F.col("slot") < end_slots_df.agg(F.min("slot")).scalar(), F.lit(False)
        ).alias("in_mix"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame | Mapping[str | None, float], **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that ``schedule_mix`` includes, in mix order and with all their columns."""
    return (
        schedule_mix(docs, weights, **options)
        .filter("in_mix")
        .orderBy("position")
        .select("document.*")
    )


def _source_join_key(df: DataFrame) -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(df["source"].cast("string").alias("source")).alias("stream")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _release_time(block: Column) -> Column:
    return _int_div(block * F.col("period"), F.col("tickets"))


def _deadline(block: Column) -> Column:
    return _int_div((block + 1) * F.col("period") - 1, F.col("tickets")) + 1


def _build_weights_table(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    entries = F.array(
        [
            F.struct(F.lit(name).cast("string"), F.lit(float(weight)))
            for name, weight in weights.items()
        ]
    )
    return spark.range(1).select(
        F.inline(entries.cast("array<struct<source: string, weight: double>>"))
    )


def _allocate_tickets(sizes_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Compute each source's ``share``, its integer ratio ``tickets`` / ``period``, and its tie-break rank ``turn``."""
    weight = F.col("weight").cast("double")
    valid_df = weights_df.filter((weight > 0) & (weight < float("inf")))
    weighted_df = sizes_df.join(
        valid_df.groupBy(_source_join_key(valid_df)).agg(F.sum(weight).alias("weight")),
        "stream",
    )
    total_weight = F.sum(weight).over(Window.partitionBy())
    # Scale by adjusting the exponent in scientific notation, since multiplying doubles would introduce rounding error.
    weight_parts = F.split(F.format_string("%.16e", weight), "e")
    exponent = (
        weight_parts[1].cast("int")
        + _TICKET_DIGITS
        - 2
        - F.floor(F.log10(total_weight))
    )
    tickets = F.format_string("%se%d", weight_parts[0], exponent).cast(
        f"decimal({_TICKET_DIGITS}, 0)"
    )
    source_rank = F.row_number().over(Window.orderBy("stream"))
    shares_df = weighted_df.withColumns(
        {"share": weight / total_weight, "tickets": tickets, "turn": source_rank}
    ).drop("weight")
    return shares_df.withColumn("period", F.sum("tickets").over(Window.partitionBy()))


def _build_schedule(tickets_df: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each (``turn``, ``block``), including a sentinel block marking the end of each source."""
    arrivals_df = materialize(
        _with_backlog(_compute_releases(tickets_df)), "mix-arrivals"
    )
    events_df = arrivals_df.withColumn("is_own", F.lit(True)).unionByName(
        _find_carryover_blocks(arrivals_df, tickets_df)
    )
    event = F.struct("release", "turn", "block", "deadline", "backlog", "is_own")
    spans_df = (
        _repartition_by_keys(events_df, "span")
        .groupBy("span")
        .agg(F.sort_array(F.collect_list(event)).alias("events"))
    )
    return spans_df.select(F.inline(_earliest_deadline_first(F.col("events"))))


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so Spark doesn't coalesce small but compute-heavy partitions into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _compute_releases(tickets_df: DataFrame) -> DataFrame:
    """Compute each block's ``release`` time, its ``deadline`` and the ``span`` in which it is released."""
    first_block = F.col("first")
    block = F.col("block")
    chunks_df = tickets_df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), "blocks", F.lit(_SPAN_SLOTS)))
    )
    block_indices = F.explode(
        F.sequence(first_block, F.least(first_block + _SPAN_SLOTS - 1, "blocks"))
    )
    blocks_df = _repartition_by_keys(chunks_df, "turn", "first").withColumn(
        "block", block_indices
    )
    blocks_df = blocks_df.select(
        "turn",
        "block",
        _release_time(block).alias("release"),
        _deadline(block).alias("deadline"),
    )
    return blocks_df.withColumn("span", _int_div(F.col("release"), F.lit(_SPAN_SLOTS)))


def _with_backlog(blocks_df: DataFrame) -> DataFrame:
    """Add ``backlog``, the number of blocks still pending when the next block in release order arrives.

    No slot is idle while a block is pending, so the completion time of the blocks released so far is their
    count plus the number of idle slots. The single-partition window processes only one row per span.
    """
    span_window = Window.partitionBy("span").orderBy("release", "turn")
    global_window = Window.orderBy("span")
    blocks_df = blocks_df.withColumn("number", F.row_number().over(span_window) - 1)
    release_offset = F.col("release") - F.col("number")
    spans_df = blocks_df.groupBy("span").agg(
        F.count("*"), F.max(release_offset), F.min("release")
    )
    spans_df = spans_df.toDF("span", "count", "lead", "start")
    spans_df = spans_df.withColumn(
        "before", F.sum("count").over(global_window) - F.col("count")
    ).select(
        "span",
        "before",
        F.max(F.col("lead") - F.col("before"))
        .over(global_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("empty"),
        F.lead("start").over(global_window).alias("next_start"),
    )
    idle_slots = F.greatest(
        "empty", F.max(release_offset).over(span_window) - F.col("before")
    )
    completion_time = F.col("before") + F.col("number") + 1 + idle_slots
    backlog = F.greatest(
        completion_time - F.coalesce(F.lead("release").over(span_window), "next_start"),
        F.lit(0),
    )
    return blocks_df.join(spans_df, "span").select(
        "span", "turn", "block", "release", "deadline", backlog.alias("backlog")
    )


def _find_carryover_blocks(arrivals_df: DataFrame, tickets_df: DataFrame) -> DataFrame:
    """Find earlier blocks not yet due at the start of each span, with the minimum ``backlog`` since their release.

    Each source has at most one such block. They have lower priority than all other earlier blocks, so one is
    scheduled only when the backlog falls below their count. Replaying just these blocks therefore
    reconstructs the exact pending queue.
    """
    spans_df = arrivals_df.groupBy("span").agg(
        F.min("release").alias("start"), F.min("backlog").alias("least")
    )
    latest_block = _int_div(F.col("start") * F.col("tickets") - 1, F.col("period"))
    not_due_df = (
        spans_df.filter("start > 0")
        .crossJoin(F.broadcast(tickets_df))
        .withColumn("block", latest_block)
    )
    not_due_df = not_due_df.filter(_deadline(F.col("block")) > F.col("start")).select(
        "span", "least", "turn", "block"
    )
    reverse_window = Window.partitionBy("span").orderBy(
        F.desc("release"), F.desc("turn")
    )
    cross_span_df = arrivals_df.withColumn(
        "backlog", F.min("backlog").over(reverse_window)
    )
    cross_span_df = cross_span_df.filter(
        F.col("deadline") > (F.col("span") + 1) * _SPAN_SLOTS
    ).drop("span")
    prior_spans_window = (
        Window.partitionBy("turn", "block")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    replay_cols = {
        "backlog": F.least("backlog", F.min("least").over(prior_spans_window)),
        "is_own": F.lit(False),
    }
    return (
        not_due_df.join(cross_span_df, ["turn", "block"])
        .withColumns(replay_cols)
        .drop("least")
    )


def _earliest_deadline_first(events: Column) -> Column:
    """Return the ``turn``, ``block`` and ``slot`` of each block scheduled in a span, given ``events`` in release order."""

    def process_event(state: Column, event: Column) -> Column:
        entry = F.struct(
            *(event[name].alias(name) for name in ("deadline", "turn", "block"))
        )
        queue = F.sort_array(F.concat(state["waiting"], F.array(entry)))
        queue_size = F.size(state["waiting"]) + 1
        num_dequeued = F.greatest(queue_size - event["backlog"], F.lit(0)).cast("int")

        def assign_slot(dequeued: Column, index: Column) -> Column:
            slot = event["release"] + index
            return F.struct(
                dequeued["turn"].alias("turn"),
                dequeued["block"].alias("block"),
                slot.alias("slot"),
            )

        served = F.concat(
            state["served"], F.transform(F.slice(queue, 1, num_dequeued), assign_slot)
        )
        served = F.when(event["is_own"] & (num_dequeued > 0), served).otherwise(
            state["served"]
        )
        return F.struct(
            F.slice(queue, num_dequeued + 1, queue_size).alias("waiting"),
            served.alias("served"),
        )

    waiting = (
        F.array()
        .cast("array<struct<deadline: long, turn: int, block: long>>")
        .alias("waiting")
    )
    served = (
        F.array()
        .cast("array<struct<turn: int, block: long, slot: long>>")
        .alias("served")
    )
    return F.aggregate(events, F.struct(waiting, served), process_event)["served"]
