"""Find highly correlated stock pairs using locality-sensitive hashing (LSH) instead of an all-pairs comparison.

1. Deduplicate stocks with identical return histories, keeping one representative (``leader``) per group.
2. Hash each representative's returns; see ``return_hashing``.
3. Select representatives that share a bucket and have similar sketches as candidate pairs. Random collisions per
   stock stay constant as the market grows, at the cost of about twice the hashes per stock for ten times the stocks.
4. Compute each candidate pair's exact correlation, then expand the results to include the duplicates.

The result has no false positives, but there is a small probability of missing a correlated pair.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.models.return_hashing import MIN_VARIANCE, SIGNATURE_SCHEMA, Hashing
from closebell.operators import series
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize

_SAMPLED_STOCKS = 500
_TILE_SIZE = 512
_STOCKS_PER_LANE, _PAIRS_AT_ONCE = 4096, 256
_CORRELATIONS_SCHEMA = "id_a long, id_b long, common_days long, correlation double"


def comoving_stock_pairs(
    panel: DataFrame, min_correlation: float = 0.95, min_days: int = 250, seed: int = 0
) -> DataFrame:
    """Return stock pairs with a return correlation of at least ``min_correlation`` over ``min_days`` or more common days.

    This surfaces duplicate listings, which are double-counted in every sector average.
    """
    histories = materialize(_build_histories(panel, min_days), "return-histories")
    members = materialize(_with_representatives(histories), "copies")
    duplicates = members.where(F.col("stock_id") != F.col("leader"))
    representatives = histories.join(duplicates, "stock_id", "left_anti").drop("ticker")
    sample = (
        representatives.orderBy(F.xxhash64("stock_id"))
        .limit(_SAMPLED_STOCKS)
        .toArrow()
        .to_pandas()
    )

    stock_count = members.count()
    candidates = _find_candidate_pairs(
        representatives, Hashing.sized_for(stock_count, sample, min_correlation, seed)
    )
    self_pairs = duplicates.select(
        F.col("leader").alias("id_a"), F.col("leader").alias("id_b")
    )
    correlations = _compute_correlations(
        candidates.unionByName(self_pairs).distinct(),
        histories,
        stock_count // _STOCKS_PER_LANE + 1,
    )
    pairs = correlations.where(
        (F.col("common_days") >= min_days) & (F.col("correlation") >= min_correlation)
    )
    return _expand_duplicate_pairs(pairs, members)


def _build_histories(panel: DataFrame, min_days: int) -> DataFrame:
    """Return one row per eligible stock, with date-ordered arrays of its days and returns."""
    returns = series.with_returns(panel).dropna(subset="return_pct")
    stocks = returns.groupBy("stock_id", "ticker").agg(
        F.sort_array(
            F.collect_list(F.struct(F.unix_date("date").alias("day"), "return_pct"))
        ).alias("history"),
        F.var_samp("return_pct").alias("variance"),
    )
    eligible = stocks.where(
        (F.size("history") >= min_days) & (F.col("variance") >= MIN_VARIANCE)
    )
    return eligible.select(
        "stock_id",
        "ticker",
        F.col("history.day").alias("days"),
        F.col("history.return_pct").alias("returns"),
    )


def _with_representatives(histories: DataFrame) -> DataFrame:
    """Group identical histories by a 128-bit fingerprint and map each stock to its representative (``leader``)."""
    fingerprint = F.struct(F.xxhash64("days", "returns"), F.xxhash64("returns", "days"))
    stocks = histories.select("stock_id", "ticker", fingerprint.alias("fingerprint"))
    groups = stocks.groupBy("fingerprint").agg(
        F.min("stock_id").alias("leader"), _tile_count(F.count("*"))
    )
    return join_lookup(stocks, groups, "fingerprint").drop("fingerprint")


def _find_candidate_pairs(representatives: DataFrame, hashing: Hashing) -> DataFrame:
    signatures = materialize(
        representatives.mapInPandas(hashing.sign, SIGNATURE_SCHEMA), "signatures"
    )
    with_sketches = _find_colliding_buckets(signatures).join(
        signatures.drop("hashes"), ["id", "period"]
    )
    collisions = materialize(with_sketches.drop("period"), "shared-buckets")

    left, right = (
        collisions.withColumnsRenamed(
            {c: f"{c}_{side}" for c in ("id", "front", "back")}
        )
        for side in "ab"
    )
    pairs = _salted_join(left, "id_a", right, "id_b", on="bucket")
    hamming_distance = sum(
        F.bit_count(F.col(f"{half}_a").bitwiseXOR(F.col(f"{half}_b")))
        for half in ("front", "back")
    )
    return pairs.where(
        (F.col("id_a") < F.col("id_b")) & (hamming_distance <= hashing.sketch_distance)
    ).select("id_a", "id_b")


def _find_colliding_buckets(signatures: DataFrame) -> DataFrame:
    """Return the ``id`` and ``period`` of each hash collision, with its ``bucket`` and the bucket's ``tiles`` count.

    Nearly all buckets contain a single hash, so hashes are shuffled only once and without their sketches.
    """
    bucket_key = ["hash", "slot", "period"]
    hashes = signatures.select(
        "id", "period", F.posexplode("hashes").alias("slot", "hash")
    )
    collisions = hashes.withColumn(
        "size", F.count("*").over(Window.partitionBy(*bucket_key))
    ).where(F.col("size") > 1)
    return collisions.select(
        "id",
        "period",
        F.xxhash64(*bucket_key).alias("bucket"),
        _tile_count(F.col("size")),
    )


def _compute_correlations(
    candidates: DataFrame, histories: DataFrame, num_lanes: int
) -> DataFrame:
    """Compute ``common_days`` and ``correlation`` for each candidate pair.

    The build side (``id_b``) is hash-partitioned into ``num_lanes`` lanes, and the probe side (``id_a``) is
    replicated to each lane where it has ``partners``. A history is therefore shuffled at most once per lane and
    side rather than once per pair, and a task holds only one lane in memory at a time.
    """
    lane = F.pmod(F.xxhash64("id_b"), F.lit(num_lanes)).alias("lane")
    build_side = F.struct(
        F.col("id_b").alias("stock_id"), F.lit(None).cast("long").alias("partner")
    )
    probe_side = F.struct(
        F.col("id_a").alias("stock_id"), F.col("id_b").alias("partner")
    )
    assignments = (
        candidates.select(lane, F.inline(F.array(build_side, probe_side)))
        .groupBy("lane", "stock_id", F.col("partner").isNotNull().alias("visits"))
        .agg(F.collect_list("partner").alias("partners"))
    )
    lane_histories = histories.select("stock_id", "days", "returns").join(
        materialize(assignments, "lane-seats"), "stock_id"
    )
    ordered = lane_histories.repartition("lane").sortWithinPartitions("lane", "visits")
    return ordered.mapInPandas(
        lambda batches: _correlate_batches(_side_by_side(batches)), _CORRELATIONS_SCHEMA
    )


def _side_by_side(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash-join each lane and yield small batches of paired histories. Build rows must precede probe rows in a lane."""

    def join_lane(lane_rows: Iterator[tuple]) -> Iterator[tuple]:
        build_rows = defaultdict(list)
        for row in lane_rows:
            if row.visits:
                matches = (
                    build_row
                    for partner in row.partners
                    for build_row in build_rows[partner]
                )
                yield from (
                    (row.stock_id, row.days, row.returns, *build_row)
                    for build_row in matches
                )
            else:
                build_rows[row.stock_id].append((row.stock_id, row.days, row.returns))

    rows = (row for batch in batches for row in batch.itertuples(index=False))
    pairs = (
        pair
        for _, lane_rows in groupby(rows, attrgetter("lane"))
        for pair in join_lane(lane_rows)
    )
    while chunk := list(islice(pairs, _PAIRS_AT_ONCE)):
        yield pd.DataFrame(
            chunk,
            columns=[
                f"{name}_{side}" for side in "ab" for name in ("id", "days", "returns")
            ],
        )


def _correlate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count each pair's common days and compute its Pearson correlation over them, vectorized per batch."""
    for pairs in batches:
        row_numbers, keys = np.arange(len(pairs)), []
        for days in (pairs["days_a"], pairs["days_b"]):
            keys.append(
                np.repeat(row_numbers << 32, days.map(len))
                | np.concatenate(days.to_list()).astype(np.uint32)
            )
        common_keys, *match_indices = np.intersect1d(*keys, return_indices=True)
        pair_idx = common_keys >> 32
        counts = np.bincount(pair_idx, minlength=len(pairs))
        a, b = (
            np.concatenate(pairs[f"returns_{side}"].to_list())[idx]
            for side, idx in zip("ab", match_indices)
        )
        a, b = (
            returns - np.bincount(pair_idx, returns)[pair_idx] / counts[pair_idx]
            for returns in (a, b)
        )
        squares_a, squares_b, products = (
            np.bincount(pair_idx, values, len(pairs))
            for values in (a * a, b * b, a * b)
        )
        has_variance = np.minimum(squares_a, squares_b) >= MIN_VARIANCE * np.maximum(
            counts - 1, 1
        )
        correlations = products / np.sqrt(
            np.where(has_variance, squares_a * squares_b, np.nan)
        )
        yield pairs[["id_a", "id_b"]].assign(
            common_days=counts, correlation=correlations.clip(-1, 1)
        )


def _expand_duplicate_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the stocks in their duplicate groups."""
    members_a = members.select(
        F.col("leader").alias("id_a"), F.col("ticker").alias("first")
    )
    members_b = members.select(
        F.col("leader").alias("id_b"), F.col("ticker").alias("second"), "tiles"
    )
    left_expanded = pairs.join(members_b.drop("second").distinct(), "id_b").join(
        members_a, "id_a"
    )
    expanded = _salted_join(left_expanded, "first", members_b, "second", on="id_b")
    return expanded.where(
        (F.col("id_a") != F.col("id_b")) | (F.col("first") < F.col("second"))
    ).select(
        F.least("first", "second").alias("ticker_a"),
        F.greatest("first", "second").alias("ticker_b"),
        "common_days",
        "correlation",
    )


def _tile_count(size: Column) -> Column:
    return F.ceil(size / _TILE_SIZE).alias("tiles")


def _salted_join(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, on: str
) -> DataFrame:
    """Inner join with salting, splitting each join key into a ``tiles`` by ``tiles`` grid to spread skew across tasks."""

    def add_salt(
        df: DataFrame, id_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.withColumn(salt_col, F.pmod(F.xxhash64(id_col), F.col("tiles")))
        return salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        ).drop("tiles")

    salted_left = add_salt(left, left_id, "row", "column")
    salted_right = add_salt(right, right_id, "column", "row")
    return salted_left.join(salted_right, [on, "row", "column"])
