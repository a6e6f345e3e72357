"""Find and remove near-duplicate passages using collinear chaining.

1. Seeds are word k-mers, sampled by winnowing so that an exact duplicate of the minimum length shares three.
   K-mers of short words are deprioritised because they are the most common.
2. Each occurrence of a seed is joined to its earliest occurrence, giving one match each rather than all pairs.
3. The matches between two documents are chained, and each chain is aligned word by word. Edits may leave a
   passage with only one seed, so a single match is also aligned if the MinHash sketches of its flanks match.
4. Seeds can match earlier texts that contain only fragments of a passage instead of its true source. To handle
   this, full windows that have matched seeds and are not yet removed are looked up in the windows of all documents.
5. Each seed still not covered by a passage is matched to the earliest prior occurrence whose context aligns
   with its own, and step 3 is run on those matches.

Only documents with repeated seeds are shuffled, and only excerpts of them are passed to later stages.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm import arrays
from closebell.llm.alignment import align_chain
from closebell.llm.bitmap import BloomFilter, bitmap_might_contain
from closebell.llm.chaining import find_collinear_chains
from closebell.llm.corpus import DOCUMENT_KEY, sort_deterministically, with_document_key
from closebell.llm.partners import find_earliest_matches
from closebell.llm.repeats import (
    KEYED_ROWS_SCHEMA,
    preaggregate_counts,
    filter_repeated_keys,
)
from closebell.llm.spans import SPANS_TYPE, remove_spans
from closebell.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from closebell.operators.joins import join_lookup
from closebell.scratch import materialize, stored

_SOURCE_KEY = ["source_ordinal", "source_variant"]
_SEEDS_SCHEMA = f"{KEYED_ROWS_SCHEMA}, offset long, flanks long"
_WINDOWS_SCHEMA = "key long, ordinal long, variant long, offset long"
_CONTEXTS_SCHEMA = f"{_WINDOWS_SCHEMA}, is_open boolean, tiles long, context binary"
_CONTEXTS_PER_TILE = 1 << 16
_SEEDS_PER_REPEAT = 3
_HASHES_PER_FLANK, _HASHES_TO_AGREE = 4, 2
_BYTES_PER_USUAL_WORD = 5
_BYTES_PER_LONG_WORD = 16
_CHAINS_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in DOCUMENT_KEY + _SOURCE_KEY),
        *((name, pa.list_(pa.int64())) for name in ("offsets", "source_offsets")),
    ]
)
_CONTEXT_MATCHES_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in [*DOCUMENT_KEY, "offset", *_SOURCE_KEY, "source_offset"]
    ]
)
_LOCATION_COLUMNS = [
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "n_words",
]
_PASSAGES_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in [*DOCUMENT_KEY, *_LOCATION_COLUMNS]),
        ("identity", pa.float64()),
    ]
)


@dataclass(frozen=True)
class _SearchConfig:
    min_words: int
    min_identity: float
    seed_words: int

    @property
    def choices(self) -> int:
        """Winnowing window size: the number of consecutive k-mers from which one seed is selected."""
        return (self.min_words - self.seed_words + 1) // _SEEDS_PER_REPEAT

    @property
    def flank_words(self) -> int:
        """Number of words a passage is guaranteed to have on at least one side of a seed, wherever the seed is."""
        return (self.min_words - self.seed_words) // 2

    @property
    def context_words(self) -> int:
        """Context radius in words around a seed's start, enough to cover any minimum-length passage with its edits."""
        return math.ceil(self.min_words / self.min_identity)

    @property
    def reach(self) -> int:
        """Gap in bytes that one seed's score can bridge, and how far an alignment may extend past a chain's ends."""
        return self.min_words * _BYTES_PER_LONG_WORD


def remove_duplicate_passages(
    docs: DataFrame, min_words: int = 50, min_identity: float = 0.8, seed_words: int = 5
) -> DataFrame:
    """Remove passages of at least ``min_words`` that align with an earlier passage at ``min_identity`` or higher.

    Text is tokenised on ASCII whitespace, with A-Z lower-cased. Identity is ``1 - word edits / longer length``.
    A passage is earlier if it is in a document with a smaller id or starts sooner in the same document, so the
    first copy is kept. An edited passage is detected if two of its seeds are intact, and usually if only one is.

    Returns one row per row of ``docs``: ``doc_id``, ``passages`` (byte offsets ``start``, ``end``,
    ``source_start`` and ``source_end``, plus ``source_doc_id``, ``n_words`` and ``identity``), ``spans`` (the
    merged byte ranges that were removed) and the remaining ``text``. Null text is treated as empty. Null ids
    sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are
    treated as one document and all get the same result.
    """
    search = _SearchConfig(min_words, min_identity, seed_words)
    if seed_words < 1 or search.choices < 1 or not 0.5 <= min_identity <= 1:
        raise ValueError(
            "a passage must hold three seeds, and its identity must be from 0.5 to 1"
        )
    texts = with_document_key(docs)
    passages = _find_passages(texts, search)
    passage = F.struct(*_LOCATION_COLUMNS, "identity")
    passages_by_doc = passages.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(passage)).alias("all")
    )
    may_change = _might_contain_document(passages)
    changed = join_lookup(
        texts.where(may_change), passages_by_doc, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.coalesce("all", F.array()).alias("passages"),
        F.transform(
            "all", lambda passage: F.struct(passage["start"], passage["end"])
        ).alias("spans"),
        "text",
    )
    unchanged = texts.where(~may_change).select(
        "doc_id", F.array(), F.array().cast(SPANS_TYPE), "text"
    )
    return (
        remove_spans(changed)
        .union(unchanged)
        .withColumn("text", F.col("text").cast("string"))
    )


def _find_passages(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    seeds = sort_deterministically(texts).mapInArrow(
        partial(_extract_winnowed_seeds, search=search), _SEEDS_SCHEMA
    )
    with stored(
        filter_repeated_keys(seeds).drop("count", "total"), "repeated-seeds"
    ) as seeds:
        with stored(_match_seeds(seeds, seeds), "seed-matches") as matches:
            passages = _chain_and_align(matches, texts, search)
            passages = passages.union(
                _find_exact_passages(matches, passages, texts, search)
            )
        return passages.union(_find_fallback_passages(seeds, passages, texts, search))


def _find_exact_passages(
    matches: DataFrame, passages: DataFrame, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Find passages around exact-duplicate windows of ``min_words`` that ``passages`` does not already cover."""
    with stored(_find_candidate_documents(matches, passages), "suspects") as candidates:
        candidates = join_lookup(
            texts.where(_might_contain_document(candidates)), candidates, DOCUMENT_KEY
        )
        with stored(
            candidates.mapInArrow(
                partial(_extract_uncovered_windows, search=search), _WINDOWS_SCHEMA
            ),
            "open-windows",
        ) as uncovered:
            extract_seeds = partial(
                _extract_window_seeds,
                wanted=BloomFilter.of(uncovered, "key"),
                search=search,
            )
            with stored(
                texts.mapInArrow(extract_seeds, _SEEDS_SCHEMA), "window-seeds"
            ) as windows:
                query_windows = windows.join(
                    uncovered.drop("key"), [*DOCUMENT_KEY, "offset"], "left_semi"
                )
                return _chain_and_align(
                    _match_seeds(query_windows, windows), texts, search
                )


def _find_fallback_passages(
    seeds: DataFrame, passages: DataFrame, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Find passages by comparing the seeds not covered by ``passages`` with all of their earlier occurrences.

    Occurrences are deduplicated by context, keeping the first, because the others are exact duplicates of it.
    """
    with stored(
        _find_unresolved_seeds(seeds, passages), "contested-seeds"
    ) as unresolved:
        texts_with_seeds = join_lookup(
            texts.where(_might_contain_document(unresolved)), unresolved, DOCUMENT_KEY
        )
        contexts = texts_with_seeds.mapInArrow(
            partial(_extract_contexts, search=search), _CONTEXTS_SCHEMA
        ).groupBy("key", "tiles", "context")
        distinct_contexts = contexts.agg(
            F.min(F.struct(*DOCUMENT_KEY, "offset", "is_open")).alias("first")
        )
        context_matches = _partition_contexts(distinct_contexts).mapInArrow(
            partial(_match_contexts, search=search),
            from_arrow_schema(_CONTEXT_MATCHES_SCHEMA),
        )
        earliest_source = F.min(F.struct(*_SOURCE_KEY, "source_offset")).alias("source")
        earliest_matches = (
            context_matches.groupBy(*DOCUMENT_KEY, "offset")
            .agg(earliest_source)
            .select(*DOCUMENT_KEY, "offset", "source.*")
        )
        match = F.struct("offset", "source_offset", F.lit(True).alias("suffices"))
        matches = earliest_matches.groupBy(*DOCUMENT_KEY, *_SOURCE_KEY).agg(
            F.sort_array(F.collect_set(match)).alias("matches")
        )
        return _chain_and_align(matches, texts, search)


def _partition_contexts(contexts: DataFrame) -> DataFrame:
    """Repartition contexts by tile pair (the ``meeting`` column) and sort them within each partition.

    A seed's contexts are hashed into ``tiles`` buckets (at least two) and replicated to every pair that includes
    their bucket. Any two contexts of a seed therefore share a group, while each group still fits in one task.
    """
    tile = F.pmod(F.xxhash64("first"), F.col("tiles"))
    other_tiles = F.array_remove(F.sequence(F.lit(0), F.col("tiles") - 1), tile)
    tile_pair_key = F.xxhash64(
        "key", F.least(tile, "other"), F.greatest(tile, "other")
    ).alias("meeting")
    replicated = contexts.withColumn("other", F.explode(other_tiles)).select(
        tile_pair_key, "context", "first.*"
    )
    return replicated.repartition("meeting").sortWithinPartitions(
        "meeting", *DOCUMENT_KEY, "offset"
    )


def _find_unresolved_seeds(seeds: DataFrame, passages: DataFrame) -> DataFrame:
    """Collect, per document, the repeated ``seeds`` outside all passages (``is_open``) and their earlier occurrences."""
    spans = passages.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    is_covered = F.exists(
        "spans", lambda span: F.col("offset").between(span["start"], span["end"])
    )
    flagged_seeds = join_lookup(seeds, spans, DOCUMENT_KEY, "left").withColumn(
        "is_open", ~F.coalesce(is_covered, F.lit(False))
    )
    position = F.struct(*DOCUMENT_KEY, "offset")
    last_unresolved = F.max(F.when(F.col("is_open"), position))
    num_tiles = F.greatest(F.ceil(F.count("*") / _CONTEXTS_PER_TILE), F.lit(2))
    ranges = flagged_seeds.groupBy("key").agg(
        F.min(position).alias("first"),
        last_unresolved.alias("last"),
        num_tiles.alias("tiles"),
    )
    required_seeds = join_lookup(
        flagged_seeds, ranges.where(F.col("last") > F.col("first")), "key"
    ).where(position <= F.col("last"))
    seed = F.struct("key", "offset", "is_open", "tiles")
    return required_seeds.groupBy(*DOCUMENT_KEY).agg(F.collect_set(seed).alias("seeds"))


def _might_contain_document(documents: DataFrame) -> Column:
    return bitmap_might_contain(documents, F.xxhash64(*DOCUMENT_KEY))


def _match_seeds(seeds: DataFrame, reference_seeds: DataFrame) -> DataFrame:
    """Join ``seeds`` to their earliest occurrence in ``reference_seeds`` and group the matches by document and source."""
    position = F.struct(*DOCUMENT_KEY, "offset", "flanks")
    duplicates = join_lookup(
        seeds, reference_seeds.groupBy("key").agg(F.min(position).alias("first")), "key"
    ).where(position > F.col("first"))
    source_columns = (
        F.col("first")[name].alias(f"source_{name}") for name in DOCUMENT_KEY
    )
    has_matching_flanks = _flanks_match(F.col("flanks"), F.col("first.flanks"))
    match = F.struct(
        "offset",
        F.col("first.offset").alias("source_offset"),
        has_matching_flanks.alias("suffices"),
    )
    return duplicates.groupBy(*DOCUMENT_KEY, *source_columns).agg(
        F.sort_array(F.collect_set(match)).alias("matches")
    )


def _flanks_match(left_sketch: Column, right_sketch: Column) -> Column:
    """Check whether two ``_flank_sketches`` values match in at least ``_HASHES_TO_AGREE`` non-zero bytes."""
    byte_indices = range(2 * _HASHES_PER_FLANK)
    byte_pairs = (
        [
            F.shiftright(sketch, 8 * i).bitwiseAND(0xFF)
            for sketch in (left_sketch, right_sketch)
        ]
        for i in byte_indices
    )
    return (
        sum(((left == right) & (left != 0)).cast("int") for left, right in byte_pairs)
        >= _HASHES_TO_AGREE
    )


def _find_candidate_documents(matches: DataFrame, passages: DataFrame) -> DataFrame:
    """Return documents with multiple matched seeds, along with their seed ``offsets`` and passage ``spans``."""
    combined = matches.select(
        *DOCUMENT_KEY, F.col("matches.offset").alias("offsets")
    ).unionByName(
        passages.select(*DOCUMENT_KEY, F.struct("start", "end").alias("span")),
        allowMissingColumns=True,
    )
    aggregated = combined.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.collect_list("offsets")).alias("offsets"),
        F.collect_list("span").alias("spans"),
    )
    return aggregated.where(F.size("offsets") >= _SEEDS_PER_REPEAT - 1)


def _chain_and_align(
    matches: DataFrame, texts: DataFrame, search: _SearchConfig
) -> DataFrame:
    build_chains = partial(_chain_matches, gap_cost=1 / (2 * search.reach))
    chains = matches.where(
        (F.size("matches") > 1) | F.col("matches")[0]["suffices"]
    ).repartition(*DOCUMENT_KEY)
    with stored(
        chains.mapInArrow(build_chains, from_arrow_schema(_CHAINS_SCHEMA)), "chains"
    ) as chains:
        pairs = _extract_excerpts(chains, texts, search.reach).groupBy("chain")
        pairs = pairs.agg(
            F.min("excerpt").alias("later"), F.max("excerpt").alias("source")
        )
        pairs = pairs.select("chain.ordinal", "chain.variant", "later.*", "source")
        return materialize(
            pairs.mapInArrow(
                partial(_align, search=search), from_arrow_schema(_PASSAGES_SCHEMA)
            ),
            "passages",
        )


def _extract_excerpts(chains: DataFrame, texts: DataFrame, reach: int) -> DataFrame:
    """Return two ``excerpt`` rows per ``chain``: one from the later document and one from its source, which sorts last."""

    def build_side_struct(prefix: str) -> Column:
        fields = (
            F.col(prefix + name).alias(name) for name in [*DOCUMENT_KEY, "offsets"]
        )
        return F.struct(F.lit(prefix).alias("side"), *fields)

    chain_key = F.struct(*DOCUMENT_KEY, F.array_min("offsets")).alias("chain")
    chain_sides = chains.select(
        chain_key,
        F.inline(F.array(build_side_struct(""), build_side_struct("source_"))),
    )
    start = F.greatest(F.array_min("offsets") - reach, F.lit(0))
    end = F.array_max("offsets") + reach
    excerpt = F.struct(
        "side",
        "doc_id",
        "offsets",
        start.alias("origin"),
        (end < F.octet_length("text")).alias("is_cut"),
        F.substring("text", start + 1, end - start).alias("text"),
    )
    return join_lookup(
        texts.where(_might_contain_document(chain_sides)), chain_sides, DOCUMENT_KEY
    ).select("chain", excerpt.alias("excerpt"))


def _select_minimizers(
    words: TokenizedTexts, search: _SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return all k-mer hashes and the word index of the minimizer in each window of ``search.choices`` k-mers."""
    hashes = words.shingle_hashes(search.seed_words)
    cumulative_bytes = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    kmer_bytes = cumulative_bytes[search.seed_words :] - cumulative_bytes[: len(hashes)]
    length_penalty = (search.seed_words * _BYTES_PER_USUAL_WORD - kmer_bytes).clip(
        0, 255
    )
    return hashes, arrays.sliding_argmin(
        length_penalty.astype(np.uint64) << 56 | hashes >> 8, search.choices
    )


def _flank_sketches(
    words: TokenizedTexts, seed_starts: np.ndarray, search: _SearchConfig
) -> np.ndarray:
    """Compute one-byte MinHashes of the word bigrams before and after each seed, packed into 64 bits.

    A flank that extends past the start or end of its text is all zeros.
    """
    flank_size = search.flank_words
    doc_indices = words.owners[seed_starts]
    minhashes = arrays.sliding_minima(
        words.shingle_hashes(2).view(np.uint16).reshape(-1, _HASHES_PER_FLANK),
        flank_size,
    )
    flank_starts = seed_starts[:, None] + [-flank_size, search.seed_words - 1]
    in_bounds = (flank_starts >= words.firsts[doc_indices, None]) & (
        flank_starts + flank_size < words.firsts[doc_indices + 1, None]
    )
    sketches = np.zeros((*flank_starts.shape, _HASHES_PER_FLANK), np.uint8)
    sketches[in_bounds] = minhashes[flank_starts[in_bounds]] % 255 + 1
    return sketches.ravel().view(np.int64)


def _build_seed_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    seed_starts: np.ndarray,
    hashes: np.ndarray,
    gap: int,
) -> pa.RecordBatch:
    """Build a batch of seeds at the word indices ``seed_starts``.

    A seed that recurs within ``gap`` words has its occurrence number added to its key, so tandem repeats can be chained.
    """
    order = np.argsort(hashes, kind="stable")
    is_run_start = arrays.group_start_mask(
        hashes[order], words.owners[seed_starts[order]]
    )
    is_run_start[1:] |= np.diff(seed_starts[order]) >= gap
    keys = hashes.view(np.int64).copy()
    keys[order] += arrays.positions_in_groups(is_run_start)
    doc_indices = words.owners[seed_starts]
    offsets = words.starts[seed_starts] - words.origins[doc_indices]
    columns = [
        keys,
        *(batch[name].take(doc_indices) for name in DOCUMENT_KEY),
        np.ones_like(keys),
        offsets,
    ]
    return pa.record_batch(columns, ["key", *DOCUMENT_KEY, "count", "offset"])


def _extract_winnowed_seeds(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    def extract_seeds(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_WHITESPACE)
        hashes, minimizers = _select_minimizers(words, search)
        minimizers = minimizers[
            words.in_one_text(search.seed_words + search.choices - 1)
        ]
        seed_starts = minimizers[arrays.group_start_mask(minimizers)]
        seeds = _build_seed_batch(
            batch, words, seed_starts, hashes[seed_starts], search.min_words
        )
        return seeds.append_column(
            "flanks", pa.array(_flank_sketches(words, seed_starts, search))
        )

    return preaggregate_counts(map(extract_seeds, arrays.slice_text_batches(batches)))


def _flatten(lists: pa.ListArray, words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Flatten per-text lists, returning the elements and the base offset in ``words`` of each element's text."""
    return lists.flatten(), np.repeat(
        words.origins[:-1], lists.value_lengths().to_numpy()
    )


def _extract_uncovered_windows(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield windows of ``min_words`` that have a word outside ``spans`` and at most one seed missing from ``offsets``."""
    for batch in arrays.slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_WHITESPACE)
        offsets, base_offsets = _flatten(batch["offsets"], words)
        matched_offsets = offsets.to_numpy() + base_offsets
        spans, base_offsets = _flatten(batch["spans"], words)
        boundaries = (
            np.sort(boundary.to_numpy() + base_offsets) for boundary in spans.flatten()
        )
        spans_started, spans_ended = (
            boundary.searchsorted(words.starts, "right") for boundary in boundaries
        )
        uncovered_cumsum = np.concatenate(
            [[0], np.cumsum(spans_started == spans_ended)]
        )
        _, minimizers = _select_minimizers(words, search)
        is_unmatched = ~np.isin(words.starts[minimizers], matched_offsets)
        unmatched_cumsum = np.cumsum(is_unmatched & arrays.group_start_mask(minimizers))
        window_starts = np.flatnonzero(words.in_one_text(search.min_words))
        last_indices = (
            window_starts + search.min_words - search.seed_words - search.choices + 1
        )
        window_starts = window_starts[
            unmatched_cumsum[last_indices]
            - unmatched_cumsum[window_starts]
            + is_unmatched[window_starts]
            <= 1
        ]
        window_starts = window_starts[
            uncovered_cumsum[window_starts + search.min_words]
            > uncovered_cumsum[window_starts]
        ]
        yield _build_seed_batch(
            batch,
            words,
            window_starts,
            words.shingle_hashes(search.min_words)[window_starts],
            0,
        ).drop_columns("count")


def _extract_window_seeds(
    batches: Iterable[pa.RecordBatch], wanted: BloomFilter, search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a seed for each window of ``min_words`` that passes the ``wanted`` Bloom filter.

    Each window is a full passage on its own, so all get the same flank sketch and always pass the flank check.
    """
    for batch in arrays.slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_WHITESPACE)
        hashes = words.shingle_hashes(search.min_words)
        window_starts = np.flatnonzero(
            words.in_one_text(search.min_words) & wanted.may_hold(hashes.view(np.int64))
        )
        seeds = _build_seed_batch(
            batch, words, window_starts, hashes[window_starts], search.min_words
        )
        yield seeds.append_column("flanks", pa.array(np.full(len(window_starts), -1)))


def _extract_contexts(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one row per seed with the 32-bit hashes of its surrounding words, zero-padded at the text boundaries."""
    radius = search.context_words
    for batch in arrays.slice_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist(), SPLIT_ON_WHITESPACE)
        seeds, base_offsets = _flatten(batch["seeds"], words)
        keys, offsets, is_unresolved, num_tiles = seeds.flatten()
        seed_starts = words.starts.searchsorted(offsets.to_numpy() + base_offsets)
        positions = np.arange(len(words.starts)) + (words.owners + 1) * radius
        padded = np.zeros(len(positions) + (batch.num_rows + 1) * radius, np.uint32)
        padded[positions] = np.maximum(words.hashes() >> 32, 1)
        contexts = pa.array(
            [
                padded[centre - radius : centre + radius].tobytes()
                for centre in positions[seed_starts]
            ],
            pa.binary(),
        )
        doc_keys = (
            batch[name].take(words.owners[seed_starts]) for name in DOCUMENT_KEY
        )
        names = ["key", *DOCUMENT_KEY, "offset", "is_open", "tiles", "context"]
        yield pa.record_batch(
            [keys, *doc_keys, offsets, is_unresolved, num_tiles, contexts], names
        )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``meeting`` so that no group is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        group_keys = batch["meeting"].to_numpy()
        if last_group_start := int(group_keys.searchsorted(group_keys[-1])):
            complete_groups = pa.concat_batches(
                [*buffered, batch.slice(0, last_group_start)]
            )
            buffered = []
            yield complete_groups
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _match_contexts(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        contexts = np.frombuffer(
            b"".join(batch["context"].to_pylist()), np.uint32
        ).reshape(batch.num_rows, -1)
        is_unresolved = batch["is_open"].to_numpy(zero_copy_only=False)
        group_keys = batch["meeting"].to_numpy()
        if pairs := list(
            find_earliest_matches(
                contexts,
                is_unresolved,
                search.min_words,
                search.min_identity,
                group_keys,
            )
        ):
            columns = [
                batch[name].take(rows)
                for rows in np.array(pairs).T
                for name in [*DOCUMENT_KEY, "offset"]
            ]
            yield pa.record_batch(columns, schema=_CONTEXT_MATCHES_SCHEMA)


def _chain_matches(
    batches: Iterable[pa.RecordBatch], gap_cost: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, source_offsets, is_strong_match = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["matches"].flatten().flatten()
        )
        ends = np.cumsum(batch["matches"].value_lengths().to_numpy()).tolist()
        doc_pairs = zip(
            *(batch[name].to_pylist() for name in DOCUMENT_KEY + _SOURCE_KEY)
        )
        rows = [
            (*pair, *np.array(chain).T)
            for pair, start, end in zip(doc_pairs, [0, *ends], ends)
            for chain in find_collinear_chains(
                list(
                    zip(offsets[start:end].tolist(), source_offsets[start:end].tolist())
                ),
                gap_cost,
            )
            if len(chain) > 1
            or is_strong_match[start + offsets[start:end].searchsorted(chain[0][0])]
        ]
        yield arrays.rows_to_batch(rows, _CHAINS_SCHEMA)


def _extract_whole_words(excerpt: dict) -> tuple[list[bytes], np.ndarray]:
    """Return an excerpt's words and their document offsets, dropping any that may be truncated at either end."""
    words = TokenizedTexts([excerpt["text"]], SPLIT_ON_WHITESPACE)
    starts = words.starts - words.origins[0]
    drop_first = excerpt["origin"] > 0 and starts[0] == 0
    drop_last = excerpt["is_cut"] and not excerpt["text"][-1:].isspace()
    word_slice = slice(int(drop_first), len(starts) - drop_last)
    return words.folded.split()[word_slice], starts[word_slice] + excerpt["origin"]


def _align(
    batches: Iterable[pa.RecordBatch], search: _SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        yield arrays.rows_to_batch(
            [
                row
                for pair in batch.to_pylist()
                for row in _align_passages(pair, search)
            ],
            _PASSAGES_SCHEMA,
        )


def _align_passages(excerpt: dict, search: _SearchConfig) -> Iterator[tuple]:
    source = excerpt["source"]
    (words, starts), (source_words, source_starts) = _extract_whole_words(
        excerpt
    ), _extract_whole_words(source)
    seed_indices = np.searchsorted(starts, excerpt["offsets"])
    source_seed_indices = np.searchsorted(source_starts, source["offsets"])
    seeds = [
        (x, y)
        for x, y in zip(seed_indices.tolist(), source_seed_indices.tolist())
        if x < len(words) and y < len(source_words)
    ]
    for alignment in align_chain(words, source_words, seeds, search.min_identity):
        if alignment.end - alignment.start >= search.min_words:
            last = alignment.end - 1
            source_last = alignment.source_end - 1
            yield (
                *(excerpt[name] for name in DOCUMENT_KEY),
                starts[alignment.start],
                starts[last] + len(words[last]),
                source["doc_id"],
                source_starts[alignment.source_start],
                source_starts[source_last] + len(source_words[source_last]),
                alignment.end - alignment.start,
                alignment.identity,
            )
