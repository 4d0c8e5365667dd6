"""A probabilistic suffix tree over words, following Ron, Singer and Tishby (1996).

A text is tokenized into words, with A to Z lowercased, plus an end token that also precedes its first word. Each tree
node is a context (the tokens just before a position), and its parent is that context without the oldest token.

The most frequent contexts form the trunk, which is bounded in size and sent to every task. Their next-token counts are
stored in a table with one row per word. All other contexts are in the branches (``suffix_branches``), a table with one
row per context. Both tables grow with the corpus, so they are aggregated and looked up in buckets whose number scales
with the data. Contexts are identified by 64-bit hashes, and trunk words by their text.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import suffix_branches
from tallyloom.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    cache_sized_slices,
    dictionary_encode,
    group_pairs,
    build_hash_lookup,
    index_ranges,
    invert_permutation,
    mix,
    lengths_to_offsets,
    parent_indices,
    scramble,
    iter_text_blocks,
)
from tallyloom.llm.documents import select_id_and_text
from tallyloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    BucketPayloads,
    LookupTable,
    assign_buckets,
    concat_payloads,
    partition_by_bucket,
    iter_buckets,
    fan_outs,
    id_columns,
    pack,
    payloads_to_batch,
    relay,
    distributed_lookup,
    unpack,
)
from tallyloom.llm.suffix_branches import (
    BACKOFF_WEIGHTS,
    PAYLOAD_COMPRESSION_LEVEL,
    LazyTokenRows,
    Windows,
    best_backoff,
    discounted_probability,
)
from tallyloom.llm.word_codes import tokenize, word_hashes
from tallyloom.llm.word_numbers import Ranking
from tallyloom.session import materialize, materialize_and_clean_shuffle, scratch_scope

ROOT = 0

_INPUT_BYTES_PER_BUCKET = 32 * 2**20
# A window uses more memory than a pair count, so windows are partitioned into this many times more buckets.
_WINDOW_WEIGHT = 4
_PAIRS_BEFORE_MERGING = 2**20
# Each extra scoring pass reduces peak disk usage, but shuffles the model again.
_SCORING_WAVES = 2


@dataclass(frozen=True)
class Tree:
    """The trunk's nodes, parents first. ``backoff`` is the interpolation weight of the parent's distribution."""

    key: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    backoff: np.ndarray

    @property
    def retained(self) -> np.ndarray:
        """Mask of the nodes that contribute their own distribution rather than backing off entirely."""
        return (self.backoff < 1) | (self.depth == 0)

    @functools.cached_property
    def states(self) -> np.ndarray:
        """The longest retained suffix of each node."""
        state = np.arange(len(self.key))
        for _ in range(self.depth.max()):
            state = np.where(self.retained[state], state, self.parent[state])
        return state

    def own_probability(
        self, node: np.ndarray, count: np.ndarray, left_out: int
    ) -> np.ndarray:
        """Return a token's discounted probability at a non-root node, before backoff.

        With ``left_out=1``, return the leave-one-out estimate, which excludes one occurrence of the token.
        """
        return discounted_probability(
            count, self.total[node], self.distinct[node], left_out
        )

    def root_probability(self, count: np.ndarray, left_out: int) -> np.ndarray:
        """Return a token's probability at the root, using add-one smoothing instead of discounting."""
        return (count - left_out + 1) / (
            self.total[ROOT] - left_out + self.distinct[ROOT] + 1
        )


class SuffixTreeModel(NamedTuple):
    """The trunk, plus a table of each ``word`` with the ``nodes`` it follows and its ``counts`` at those nodes.

    ``branches`` has one row per retained context outside the trunk, with word ids assigned by ``ranking``.
    """

    tree: Tree
    counts: DataFrame
    branches: DataFrame
    max_depth: int
    ranking: Ranking


class _PairCounts(NamedTuple):
    """Counts of (word, node) pairs, sorted by word and node. ``word`` is an index into ``words``."""

    words: pa.Array
    word: np.ndarray
    node: np.ndarray
    count: np.ndarray


def fit(
    docs: DataFrame,
    max_depth: int = 4,
    trunk_share: float = 5e-5,
    min_count: int = 8,
    min_divergence: float = 0.01,
) -> SuffixTreeModel:
    """Fit a model on all tokens of ``docs``, including duplicate rows. Empty input gives any text probability 1.

    Every context of up to ``max_depth`` tokens that occurs at least ``min_count`` times is a candidate. It is retained
    if its smoothed distribution diverges from its parent's by ``min_divergence`` nats per token. The divergence is a
    leave-one-out estimate, because sparse counts always differ from their parent's. The same estimate selects the
    backoff weight.

    ``trunk_share`` affects only where contexts are stored, not which are retained. Those that precede at least this
    fraction of all tokens go in the trunk, which has at most ``2 * max_depth / trunk_share`` nodes besides the root.
    """
    if max_depth < 0 or not 0 < trunk_share <= 1:
        raise ValueError(
            "max_depth must not be negative, and trunk_share must be above 0 and at most 1"
        )
    texts = select_id_and_text(docs)
    tree = _build_candidate_tree(texts, max_depth, trunk_share, min_count)
    counts = materialize_and_clean_shuffle(_count_pairs(texts, tree), "next-words")
    tree = _with_totals(tree, counts)
    is_frequent = tree.total >= min_count
    for depth in range(1, max_depth + 1):
        if (is_candidate := is_frequent & (tree.depth == depth)).any():
            tree = _retain_divergent(tree, counts, is_candidate, min_divergence)
    ranking = Ranking.of(
        counts.select("word", F.col("counts")[ROOT].alias("count")),
        int(tree.total[ROOT]),
    )
    branch_counts = _count_branches(
        texts,
        tree,
        ranking,
        _build_frequent_pair_filter(tree, counts, min_count),
        max_depth,
        min_count,
    )
    branch_counts = materialize_and_clean_shuffle(branch_counts, "branch-counts")
    branches = materialize_and_clean_shuffle(
        _retain_branches(tree, ranking, counts, branch_counts, min_divergence),
        "branches",
    )
    return SuffixTreeModel(tree, counts, branches, max_depth, ranking)


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score each text, predicting every token from the longest retained context before it.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two base-10 log
    probabilities: ``base_score`` from the root alone and ``score`` from the full tree. A null or empty text is one end
    token. Every row is scored in full, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives empty output. The per-token terms of ``score`` are single precision.

    Scoring runs eagerly in several passes and materializes each one, so only one pass's shuffle files are on disk at a
    time.
    """
    tree = model.tree
    bloom_filter = suffix_branches.build_bloom_filter(model.branches)

    def partition_model(rows: pa.RecordBatch, buckets: int) -> BucketPayloads:
        masks = rows["word"].is_valid(), rows["word"].is_null()
        words, contexts = (
            rows.filter(mask) if mask.false_count else rows for mask in masks
        )
        return [
            *_partition_retained_pairs(tree, words, buckets),
            *suffix_branches.partition_contexts(contexts, buckets),
        ]

    # Pad with empty arrays, because Spark is much slower at passing long runs of null arrays to Python.
    trunk = model.counts.withColumns(
        {"next_words": F.array(), "next_counts": F.array()}
    )
    branches = model.branches.withColumns({"nodes": F.array(), "counts": F.array()})

    def run_scoring_pass(pass_index: int) -> DataFrame:
        scored = distributed_lookup(
            select_id_and_text(docs).where(
                F.pmod(F.xxhash64("doc_id", "text"), _SCORING_WAVES) == pass_index
            ),
            functools.partial(
                _build_token_requests,
                tree,
                model.ranking,
                bloom_filter,
                model.max_depth,
            ),
            functools.partial(_build_model_lookup, tree),
            functools.partial(_aggregate_scores, tree),
            "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
            table=LookupTable(
                trunk.unionByName(branches, allowMissingColumns=True), partition_model
            ),
        )
        return materialize_and_clean_shuffle(scored, "scores")

    return functools.reduce(
        DataFrame.union, map(run_scoring_pass, range(_SCORING_WAVES))
    )


def _extensible_positions(positions: np.ndarray) -> np.ndarray:
    """Filter the sorted positions of frequent length-n contexts to those whose length-(n + 1) context may be frequent.

    A context is at most as frequent as its prefix without the newest token, which is the previous position's context.
    """
    return positions[1:].compress(np.diff(positions) == 1)


def _block_contexts(
    hashes: np.ndarray, codes: np.ndarray, max_depth: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the contexts that occur at least ``threshold`` times in a block, one batch per depth."""
    context = np.roll(codes, 1)
    counts = np.bincount(codes)
    keys = mix(np.zeros_like(hashes), hashes)
    parents = np.zeros_like(keys)
    positions = np.flatnonzero((counts >= threshold).take(context))
    for depth in range(1, max_depth + 1):
        if depth > 1:
            positions = _extensible_positions(positions)
            positions = positions.compress(
                codes.take(positions - (depth - 1)) != codes[-1]
            )
            parent, oldest_token, order, offsets = group_pairs(
                context.take(positions), codes.take(positions - depth)
            )
            parents = keys[parent]
            keys = mix(keys[parent], hashes[oldest_token])
            counts = np.diff(offsets)
            frequent = np.flatnonzero(counts >= threshold)
            positions = positions.take(
                order.take(index_ranges(offsets[frequent], counts[frequent]))
            )
            context[positions] = np.repeat(frequent, counts[frequent])
            positions.sort()
        columns = {
            "key": keys.view(np.int64),
            "parent": parents.view(np.int64),
            "seen": counts,
        }
        yield pa.record_batch({"depth": np.full(len(counts), depth), **columns}).filter(
            counts >= threshold
        )


def _build_candidate_tree(
    texts: DataFrame, max_depth: int, trunk_share: float, min_count: int
) -> Tree:
    """Build a trunk containing every context that meets ``trunk_share`` and ``min_count``, plus some rarer ones.

    Each block emits only the contexts whose local frequency reaches half of ``trunk_share``. The undercount is
    therefore less than half of ``trunk_share`` of all tokens, and a frequent context keeps more than the other half.
    """

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            _, hashes, codes = tokenize(block["text"])
            yield pa.record_batch(
                {"depth": [0], "key": [0], "parent": [0], "seen": [len(codes)]}
            )
            yield from _block_contexts(
                hashes, codes, max_depth, trunk_share / 2 * len(codes)
            )

    block_counts = texts.select("text").mapInArrow(
        count_contexts, "depth bigint, key bigint, parent bigint, seen bigint"
    )
    contexts = materialize(
        block_counts.groupBy("depth", "key", "parent").agg(F.sum("seen").alias("seen")),
        "contexts",
    )
    error_bound = trunk_share / 2 * (contexts.agg(F.max("seen")).first()[0] or 0)
    candidates = contexts.where(
        (F.col("depth") > 0)
        & (F.col("seen") >= max(error_bound, min_count - error_bound))
    )
    nodes = candidates.toArrow().sort_by([("depth", "ascending"), ("key", "ascending")])
    key, depth, parent = (
        np.append(0, nodes[name].to_numpy()) for name in ("key", "depth", "parent")
    )
    zeros = np.zeros(len(key), np.int64)
    return Tree(
        key.view(np.uint64),
        depth,
        pd.Index(key).get_indexer(parent),
        zeros,
        zeros,
        np.ones(len(key)),
    )


def _deepest_nodes(tree: Tree, hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return each token's longest preceding context that is in the tree."""
    index = pd.Index(tree.key)
    node_by_word = np.maximum(
        index.get_indexer(mix(np.zeros_like(hashes), hashes)), ROOT
    ).astype(np.int32)
    nodes = np.roll(node_by_word.take(codes), 1)
    positions = np.flatnonzero(nodes != ROOT)
    for depth in range(2, tree.depth.max() + 1):
        positions = _extensible_positions(positions)
        child = index.get_indexer(
            mix(
                tree.key.take(nodes.take(positions)),
                hashes.take(codes.take(positions - depth)),
            )
        )
        positions = positions.compress(child >= 0)
        nodes[positions] = child.compress(child >= 0)
    return nodes


def _count_pairs(texts: DataFrame, tree: Tree) -> DataFrame:
    stage_buckets = fan_outs(texts, _INPUT_BYTES_PER_BUCKET)

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            words, hashes, codes = tokenize(block["text"])
            words, new_index, bucket_slices = _partition_words(
                words, hashes, stage_buckets[0]
            )
            keys, count = np.unique(
                _pair_keys(new_index[codes], _deepest_nodes(tree, hashes, codes)),
                return_counts=True,
            )
            yield payloads_to_batch(
                _pack_pairs(
                    _PairCounts(words, keys >> 32, keys.astype(np.int32), count),
                    bucket_slices,
                )
            )

    def merge_and_repartition(columns: list, stage: int) -> BucketPayloads:
        pairs = _merge_pair_counts([columns])
        return _partition_pairs(
            pairs,
            word_hashes(pairs.words) // np.uint64(math.prod(stage_buckets[:stage])),
            stage_buckets[stage],
        )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _propagate_suffix_counts(tree, _merge_pair_counts(chunks))
            for _, chunks in iter_buckets(batches)
        )

    payloads = relay(
        texts.select("text").mapInArrow(count_blocks, PAYLOAD_SCHEMA),
        stage_buckets,
        merge_and_repartition,
    )
    return payloads.mapInArrow(
        count_buckets, "word string, nodes array<int>, counts array<bigint>"
    )


def _propagate_suffix_counts(tree: Tree, deepest_counts: _PairCounts) -> pa.RecordBatch:
    """Roll up counts from each token's deepest node to all of that node's suffixes, returning one row per word."""
    words, *level = deepest_counts
    levels = [level]
    while (non_root := levels[-1][1] != ROOT).any():
        word, node, count = (column.compress(non_root) for column in levels[-1])
        levels.append([word, tree.parent[node], count])
    pairs = _sum_pair_counts(words, *concat_payloads(levels))
    offsets = lengths_to_offsets(np.bincount(pairs.word))
    nodes = to_list_array(pairs.node, offsets)
    counts = to_list_array(pairs.count, offsets)
    return pa.record_batch({"word": words, "nodes": nodes, "counts": counts})


def _with_totals(tree: Tree, counts: DataFrame) -> Tree:
    pairs = counts.select(F.inline(F.arrays_zip("nodes", "counts")))
    sums = (
        pairs.groupBy("nodes")
        .agg(F.sum("counts").alias("total"), F.count("*").alias("distinct"))
        .toArrow()
    )
    total, distinct = np.zeros((2, len(tree.key)), np.int64)
    node = sums["nodes"].to_numpy()
    total[node], distinct[node] = sums["total"].to_numpy(), sums["distinct"].to_numpy()
    return replace(tree, total=total, distinct=distinct)


def _retain_divergent(
    tree: Tree, counts: DataFrame, is_candidate: np.ndarray, min_divergence: float
) -> Tree:
    """Give each candidate the backoff weight maximising divergence from its parent, subject to ``min_divergence``."""
    gain_cols = [f"gain_{i}" for i in range(len(BACKOFF_WEIGHTS))]

    def compute_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = np.zeros((len(gain_cols), len(tree.key)))
        for pairs in map(_pairs_from_rows, batches):
            rows = np.flatnonzero(is_candidate.take(pairs.node))
            word, node, count = (column.take(rows) for column in pairs[1:])
            parent_prob = _smoothed_probability(
                tree, _build_count_lookup(pairs), word, tree.parent[node], left_out=1
            )
            ratio = tree.own_probability(node, count, left_out=1) / parent_prob
            for gain, weight in zip(gains, BACKOFF_WEIGHTS):
                gain += np.bincount(
                    node, count * np.log(weight + (1 - weight) * ratio), len(gain)
                )
        yield pa.record_batch(
            {
                "node": np.flatnonzero(is_candidate),
                **dict(zip(gain_cols, gains[:, is_candidate])),
            }
        )

    # Each word's nodes are sorted, so the last one shows whether it follows any node that is deep enough.
    relevant_counts = counts.where(
        F.element_at("nodes", -1) >= int(is_candidate.argmax())
    )
    partial_gains = relevant_counts.mapInArrow(
        compute_gains,
        ", ".join(["node bigint", *(f"{name} double" for name in gain_cols)]),
    )
    sums = (
        partial_gains.groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in gain_cols))
        .toArrow()
    )
    node = sums["node"].to_numpy()
    divergence = (
        np.array([sums[name].to_numpy() for name in gain_cols]) / tree.total[node]
    )
    backoff = tree.backoff.copy()
    backoff[node] = best_backoff(divergence, min_divergence)
    return replace(tree, backoff=backoff)


def _smoothed_probability(
    tree: Tree,
    get_count: Callable[..., np.ndarray],
    word: np.ndarray,
    node: np.ndarray,
    left_out: int = 0,
) -> np.ndarray:
    """Return each word's probability given its node, interpolated over the node's retained suffixes."""
    rows = np.arange(len(word))
    node = tree.states.take(node)
    probability = np.zeros(len(word))
    weight = np.ones(len(word))
    while len(non_root := np.flatnonzero(node != ROOT)):
        rows = rows.take(non_root)
        node = node.take(non_root)
        remaining_weight = weight.take(rows)
        backoff = tree.backoff.take(node)
        node_prob = tree.own_probability(
            node, get_count(word.take(rows), node), left_out
        )
        probability[rows] += remaining_weight * (1 - backoff) * node_prob
        weight[rows], node = remaining_weight * backoff, tree.states.take(
            tree.parent.take(node)
        )
    return probability + weight * tree.root_probability(get_count(word), left_out)


def _build_frequent_pair_filter(
    tree: Tree, counts: DataFrame, min_count: int
) -> np.ndarray:
    """Build a Bloom filter of the (node, next word) pairs that occur at least ``min_count`` times."""

    def hash_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in map(_pairs_from_rows, batches):
            word, node = (
                column.compress(pairs.count >= min_count)
                for column in (pairs.word, pairs.node)
            )
            keys = mix(tree.key.take(node), word_hashes(pairs.words).take(word))
            yield pa.record_batch({"context": keys.view(np.int64)})

    frequent = counts.where(F.col("counts")[ROOT] >= min_count).mapInArrow(
        hash_pairs, "context bigint"
    )
    with scratch_scope(counts.sparkSession):
        return suffix_branches.build_bloom_filter(
            materialize(frequent, "frequent-pairs")
        )


def _max_candidate_lengths(
    tree: Tree,
    pair_filter: np.ndarray,
    max_depth: int,
    hashes: np.ndarray,
    codes: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Return the length of each token's longest preceding context that may be frequent.

    A context is at most as frequent as any n-gram it contains, and a node plus its next word is such an n-gram.
    """
    # For each token, the minimum node depth at which the (node, token) pair is infrequent.
    min_rare_depth = np.full(len(codes), max_depth, np.min_scalar_type(2 * max_depth))
    for chunk in cache_sized_slices(len(codes)):
        node = nodes[chunk]
        word = hashes.take(codes[chunk])
        rows = np.arange(len(node))
        while len(rows):
            rare = np.flatnonzero(
                ~suffix_branches.might_contain(
                    pair_filter, mix(tree.key.take(node), word.take(rows))
                )
            )
            rows, node = rows.take(rare), node.take(rare)
            min_rare_depth[chunk][rows] = tree.depth.take(node)
            rows = rows.compress(node != ROOT)
            node = tree.parent.take(node.compress(node != ROOT))
    max_lengths = np.full_like(min_rare_depth, max_depth)
    for gap in range(max_depth):
        max_lengths = np.minimum(max_lengths, np.roll(min_rare_depth, gap + 1) + gap)
    return max_lengths


def _build_windows(
    tree: Tree,
    max_depth: int,
    word_ids: np.ndarray,
    codes: np.ndarray,
    nodes: np.ndarray,
    max_lengths: np.ndarray | None = None,
) -> tuple[Windows, np.ndarray]:
    """Return the windows and positions of the tokens whose context extends beyond their deepest trunk node.

    ``max_lengths`` optionally caps each token's context length.
    """
    is_end = codes == codes[-1]
    lengths = np.full(len(codes), max_depth, np.min_scalar_type(max_depth))
    for distance in range(max_depth - 1, 0, -1):
        lengths[np.roll(is_end, distance)] = distance
    if max_lengths is not None:
        lengths = np.minimum(lengths, max_lengths)
    depth = tree.depth.astype(lengths.dtype).take(nodes)
    positions = np.flatnonzero(depth < lengths)
    spans = (
        positions.astype(np.min_scalar_type(len(codes))),
        depth.take(positions),
        (lengths - depth).take(positions),
    )
    tokens = LazyTokenRows(
        word_ids.take(codes), *spans, shape=(len(positions), 1 + max(max_depth, 1))
    )
    return Windows(nodes.take(positions), tokens), positions


def _count_branches(
    texts: DataFrame,
    tree: Tree,
    ranking: Ranking,
    pair_filter: np.ndarray,
    max_depth: int,
    min_count: int,
) -> DataFrame:
    """Return serialized branch ``counts`` per bucket. Contexts known to be below ``min_count`` are not shuffled."""
    stage_buckets = fan_outs(texts, _INPUT_BYTES_PER_BUCKET // _WINDOW_WEIGHT)

    def partition_and_pack(windows: Windows, stage: int) -> BucketPayloads:
        bucket_rows = suffix_branches.partition_windows(
            windows, tree.key, stage_buckets[stage], math.prod(stage_buckets[:stage])
        )
        return [
            (bucket, pack(*windows.columns(rows), level=PAYLOAD_COMPRESSION_LEVEL))
            for bucket, rows in bucket_rows.items()
        ]

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
            _, hashes, codes = tokenize(block["text"])
            nodes = _deepest_nodes(tree, hashes, codes)
            max_lengths = _max_candidate_lengths(
                tree, pair_filter, max_depth, hashes, codes, nodes
            )
            word_ids = ranking.numbers_of(hashes)
            yield payloads_to_batch(
                partition_and_pack(
                    _build_windows(
                        tree, max_depth, word_ids, codes, nodes, max_lengths
                    )[0],
                    0,
                )
            )

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in iter_buckets(batches):
            yield pa.record_batch(
                {
                    "counts": [
                        suffix_branches.count(
                            concat_payloads(list(chunks)), tree.key, min_count
                        )
                    ]
                }
            )

    payloads = texts.select("text").mapInArrow(emit_windows, PAYLOAD_SCHEMA)
    return relay(
        payloads,
        stage_buckets,
        lambda columns, stage: partition_and_pack(Windows.of(columns), stage),
    ).mapInArrow(count_buckets, "counts binary")


def _retain_branches(
    tree: Tree,
    ranking: Ranking,
    counts: DataFrame,
    branch_counts: DataFrame,
    min_divergence: float,
) -> DataFrame:
    """Look up the trunk probabilities that the branches back off to, and retain the divergent branch contexts."""

    def build_requests(
        block: pa.RecordBatch, buckets: int
    ) -> tuple[bytes, BucketPayloads]:
        payloads = block["text"].to_pylist()
        trunk_pairs = [
            suffix_branches.trunk_pairs(unpack(payload)) for payload in payloads
        ]
        words, node = concat_payloads(trunk_pairs)
        codes, word_ids = pd.factorize(words)
        hashes = ranking.hashes_of(word_ids)
        requests, pair_index = _build_pair_requests(
            hashes.view(np.int64), hashes, codes, tree.states[node], buckets
        )
        offsets = lengths_to_offsets([len(node) for _, node in trunk_pairs])
        layout = pack(
            pair_index.astype(np.uint32),
            offsets,
            *(np.frombuffer(payload, np.int8) for payload in payloads),
        )
        return layout, [
            (bucket, pack(*columns)) for bucket, columns in requests.items()
        ]

    def build_bucket_lookup(parcels: Iterable[bytes]) -> Callable[[bytes], bytes]:
        pairs = _merge_pair_counts(map(unpack, parcels))
        get_count = _build_count_lookup(pairs)
        get_word_index = build_hash_lookup(
            word_hashes(pairs.words), np.arange(len(pairs.words)), -1
        )

        def handle_request(request: bytes) -> bytes:
            hashes, pairs_per_word, node = unpack(request)
            word = np.repeat(get_word_index(hashes.view(np.uint64)), pairs_per_word)
            return pack(_smoothed_probability(tree, get_count, word, node, left_out=1))

        return handle_request

    def prune_branches(layout: bytes, answers: list[bytes]) -> pa.Table:
        pair_index, offsets, *payloads = unpack(layout)
        trunk_probs = np.concatenate(
            [np.zeros(0), *(unpack(response)[0] for response in answers)]
        )[pair_index]
        return pa.Table.from_batches(
            rows
            for payload, probs in zip(payloads, np.split(trunk_probs, offsets[1:-1]))
            for rows in suffix_branches.retain_divergent(
                unpack(payload.tobytes()), probs, min_divergence
            )
        )

    # Only pairs that occur more than once in a branch are requested, and those also do so at every ancestor node.
    table = LookupTable(
        counts.where(F.col("counts")[ROOT] > 1),
        functools.partial(_partition_retained_pairs, tree, min_count=2),
    )
    # Pass the serialized counts as the text column, so they are batched by size and carried through the lookup.
    return distributed_lookup(
        branch_counts.toDF("text"),
        build_requests,
        build_bucket_lookup,
        prune_branches,
        suffix_branches.BRANCH_SCHEMA,
        table,
    )


def _partition_retained_pairs(
    tree: Tree, rows: pa.RecordBatch, buckets: int, min_count: int = 1
) -> BucketPayloads:
    pairs = _pairs_from_rows(rows)
    indices = np.flatnonzero(
        tree.retained.take(pairs.node) & (pairs.count >= min_count)
    )
    retained = _PairCounts(pairs.words, *(column.take(indices) for column in pairs[1:]))
    return _partition_pairs(retained, word_hashes(pairs.words), buckets)


def _build_pair_requests(
    words: pa.Array | np.ndarray,
    hashes: np.ndarray,
    codes: np.ndarray,
    nodes: np.ndarray,
    buckets: int,
) -> tuple[dict[int, list], np.ndarray]:
    """Return the deduplicated (word, node) pairs by bucket, and each input pair's index among all of them."""
    words, new_index, bucket_slices = _partition_words(words, hashes, buckets)
    word, node, order, group_offsets = group_pairs(new_index.take(codes), nodes)
    pairs_per_word, node = np.bincount(word).astype(np.uint32), node.astype(np.uint32)
    pair_index = np.empty(len(codes), np.int32)
    pair_index[order] = parent_indices(group_offsets)
    offsets = lengths_to_offsets(pairs_per_word)
    requests = {
        bucket: [
            words[word_slice],
            pairs_per_word[word_slice],
            node[offsets[word_slice.start] : offsets[word_slice.stop]],
        ]
        for bucket, word_slice in bucket_slices
    }
    return requests, pair_index


def _build_token_requests(
    tree: Tree,
    ranking: Ranking,
    sieve: np.ndarray,
    max_depth: int,
    block: pa.RecordBatch,
    buckets: int,
) -> tuple[bytes, BucketPayloads]:
    """Build each token's lookup requests, bucketed by word for the trunk and by branch for longer contexts."""
    words, hashes, codes = tokenize(block["text"])
    nodes = _deepest_nodes(tree, hashes, codes)
    pair_requests, pair_index = _build_pair_requests(
        words, hashes, codes, tree.states.take(nodes), buckets
    )
    windows, positions = _build_windows(
        tree, max_depth, ranking.numbers_of(hashes), codes, nodes
    )
    windows, matched_rows, window_index = suffix_branches.prune_windows(
        windows, tree.key, sieve
    )
    bucket_rows = suffix_branches.partition_windows(windows, tree.key, buckets)
    empty = np.zeros(0, np.uint32)
    requests = [
        (
            bucket,
            pack(
                *bucket_pairs,
                *windows.columns(bucket_rows.get(bucket, empty)),
                level=PAYLOAD_COMPRESSION_LEVEL,
            ),
        )
        for bucket in sorted({*pair_requests, *bucket_rows})
        for bucket_pairs in [pair_requests.get(bucket, [words[:0], empty, empty])]
    ]
    # Score terms are indexed in response order: pairs first, then windows.
    matched_positions = positions.take(matched_rows)
    window_index = invert_permutation(
        np.concatenate([empty, *bucket_rows.values()])
    ).take(window_index)
    pair_by_window = np.empty(len(windows.node), np.int32)
    term_index = pair_index.astype(np.int64)
    pair_by_window[window_index], term_index[matched_positions] = (
        pair_index.take(matched_positions),
        pair_index.max() + 1 + window_index,
    )
    offsets = np.append(0, np.flatnonzero(codes == codes[-1]) + 1)
    # Summation is order-independent, so sort and delta-encode the (term, document) keys to keep the payload small.
    deltas = np.diff(
        np.sort(term_index * len(block) + parent_indices(offsets)), prepend=0
    ).view(np.uint64)
    return (
        pack(
            *id_columns(block["doc_id"]),
            pair_by_window,
            deltas,
            level=PAYLOAD_COMPRESSION_LEVEL,
        ),
        requests,
    )


def _build_trunk_lookup(
    tree: Tree, chunks: Iterable[list]
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Build a function that returns each requested word's count and each pair's trunk probability."""
    pairs = _merge_pair_counts(chunks)
    get_count = _build_count_lookup(pairs)
    index = pd.Index(pairs.words.cast(pa.binary()).to_numpy(zero_copy_only=False))

    def lookup(
        words: pa.Array, pairs_per_word: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word = index.get_indexer(words.cast(pa.binary()).to_numpy(zero_copy_only=False))
        return get_count(word), _smoothed_probability(
            tree, get_count, np.repeat(word, pairs_per_word), node
        )

    return lookup


def _build_model_lookup(
    tree: Tree, parcels: Iterable[bytes]
) -> Callable[[bytes], bytes]:
    trunk_chunks, branch_chunks = [], []
    for columns in map(unpack, parcels):
        (trunk_chunks if isinstance(columns[0], pa.Array) else branch_chunks).append(
            columns
        )
    trunk_lookup = _build_trunk_lookup(tree, trunk_chunks)
    branch_lookup = suffix_branches.build_context_lookup(branch_chunks, tree.key)

    def handle_request(request: bytes) -> bytes:
        words, pairs_per_word, node, *windows = unpack(request)
        count, probability = trunk_lookup(words, pairs_per_word, node)
        terms = np.log10(probability), *branch_lookup(Windows.of(windows))
        return pack(
            pairs_per_word,
            count,
            *(term.astype(np.float32) for term in terms),
            level=PAYLOAD_COMPRESSION_LEVEL,
        )

    return handle_request


def _aggregate_scores(tree: Tree, layout: bytes, answers: list[bytes]) -> pa.Table:
    doc_ids, null_mask, pair_by_window, deltas = unpack(layout)
    pairs_per_word, word_count, trunk_scores, branch_prob, trunk_weight = (
        concat_payloads(list(map(unpack, answers)))
    )
    word = parent_indices(lengths_to_offsets(pairs_per_word))
    trunk_scores = trunk_scores.astype(np.float64)
    keys = np.cumsum(deltas.view(np.int64))
    term_index = keys // len(doc_ids)
    doc_index = keys - term_index * len(doc_ids)
    word = np.append(word, word.take(pair_by_window)).take(term_index)
    branch_scores = np.log10(
        branch_prob + trunk_weight * (10**trunk_scores).take(pair_by_window)
    )
    n_tokens = np.bincount(doc_index)
    oov_doc_index = doc_index.compress((word_count == 0).take(word))
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "n_tokens": n_tokens,
            "n_known": n_tokens - np.bincount(oov_doc_index, minlength=len(doc_ids)),
            "train_tokens": np.full(len(doc_ids), tree.total[ROOT]),
            "base_score": np.bincount(
                doc_index,
                np.log10(tree.root_probability(word_count, left_out=0)).take(word),
            ),
            "score": np.bincount(
                doc_index, np.append(trunk_scores, branch_scores).take(term_index)
            ),
        }
    )


def _pair_keys(word: np.ndarray, node: np.ndarray) -> np.ndarray:
    return word.astype(np.int64) << 32 | node


def _sum_pair_counts(
    words: pa.Array, word: np.ndarray, node: np.ndarray, count: np.ndarray
) -> _PairCounts:
    """Group by (word, node) and sum the counts."""
    word, node, order, offsets = group_pairs(word, node)
    return _PairCounts(
        words,
        word,
        node.astype(np.int32),
        np.diff(lengths_to_offsets(count.take(order)).take(offsets)),
    )


def _build_count_lookup(pairs: _PairCounts) -> Callable[..., np.ndarray]:
    """Build a function that looks up word counts at the given nodes (the root by default). Missing pairs give 0."""
    root = np.flatnonzero(pairs.node == ROOT)
    non_root = np.flatnonzero(pairs.node != ROOT)
    # Every word has a root count. The trailing 0 is for unknown words, whose index is -1.
    root_counts = np.append(pairs.count.take(root), 0)

    def hash_pairs(word: np.ndarray, node: np.ndarray) -> np.ndarray:
        return scramble(_pair_keys(word, node).view(np.uint64))

    lookup = build_hash_lookup(
        hash_pairs(pairs.word.take(non_root), pairs.node.take(non_root)),
        pairs.count.take(non_root),
        0,
    )

    def get_count(word: np.ndarray, node: np.ndarray | None = None) -> np.ndarray:
        return (
            root_counts.take(word) if node is None else lookup(hash_pairs(word, node))
        )

    return get_count


def _partition_words(
    words: pa.Array | np.ndarray, hashes: np.ndarray, buckets: int
) -> tuple[pa.Array | np.ndarray, np.ndarray, list[tuple[int, slice]]]:
    """Return the words sorted by bucket, each word's new index, and each bucket's slice."""
    order, bucket_slices = partition_by_bucket(assign_buckets(hashes, buckets))
    return words.take(order), invert_permutation(order), bucket_slices


def _partition_pairs(
    pairs: _PairCounts, hashes: np.ndarray, buckets: int
) -> BucketPayloads:
    """Partition the pairs by word hash into one payload per bucket."""
    words, new_index, bucket_slices = _partition_words(pairs.words, hashes, buckets)
    return _pack_pairs(
        _sum_pair_counts(words, new_index[pairs.word], pairs.node, pairs.count),
        bucket_slices,
    )


def _pack_pairs(
    pairs: _PairCounts, bucket_slices: list[tuple[int, slice]]
) -> BucketPayloads:
    pairs_per_word = np.bincount(pairs.word).astype(np.uint32)
    offsets = lengths_to_offsets(pairs_per_word)
    node, count = (
        column.astype(np.min_scalar_type(column.max(initial=0)))
        for column in (pairs.node, pairs.count)
    )
    return [
        (
            bucket,
            pack(
                pairs.words[word_slice],
                pairs_per_word[word_slice],
                node[pair_slice],
                count[pair_slice],
                level=PAYLOAD_COMPRESSION_LEVEL,
            ),
        )
        for bucket, word_slice in bucket_slices
        for pair_slice in [slice(offsets[word_slice.start], offsets[word_slice.stop])]
    ]


def _merge_pair_counts(chunks: Iterable[list]) -> _PairCounts:
    """Incrementally sum unpacked pair-count payloads, using memory proportional to the number of distinct pairs."""

    def merge(tables: list) -> _PairCounts:
        words, pairs_per_word, node, count = concat_payloads(tables)
        distinct, codes = dictionary_encode(words)
        return _sum_pair_counts(distinct, np.repeat(codes, pairs_per_word), node, count)

    buffer = [[pa.array([], pa.string()), *np.zeros((3, 0), np.int32)]]
    size = 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(buffer[-1][2])
        if size > max(_PAIRS_BEFORE_MERGING, len(buffer[0][2])):
            pairs = merge(buffer)
            buffer = [[pairs.words, np.bincount(pairs.word), pairs.node, pairs.count]]
            size = 0
    return merge(buffer)


def _pairs_from_rows(rows: pa.RecordBatch) -> _PairCounts:
    word = parent_indices(
        lengths_to_offsets(pc.list_value_length(rows["nodes"]).to_numpy())
    )
    return _PairCounts(
        rows["word"],
        word,
        rows["nodes"].flatten().to_numpy(),
        rows["counts"].flatten().to_numpy(),
    )
