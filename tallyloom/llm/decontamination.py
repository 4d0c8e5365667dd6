"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A mask selects which tokens in a short window are hashed into a seed. The default masks are lossless for the default
settings: for any 2 substitutions in 13 tokens, at least one mask placement avoids both. The benchmark and corpus are
joined on seed, and each hit is verified by comparing the 64-bit hashes of the surrounding tokens. Hot seeds shared by
many items, such as those from a prompt template, are verified by key lookup instead of pairwise comparison.
Shorter items use a contiguous mask as long as the token run that is guaranteed to contain no substitutions.

A token is an NFKC-normalised, lowercased word with everything except letters, marks and digits removed.
"""

import functools
import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import alias_columns, any_of, with_pushdown_barrier
from tallyloom.llm.blocks import (
    to_list_array,
    dictionary_encode,
    lengths_to_offsets,
    split_words,
    iter_text_blocks,
    xxh64,
)
from tallyloom.llm.documents import select_id_and_text, exclude_documents
from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize

SEED_MASKS = ("1111111", "1110100111", "11001110101")
# The context positions around a seed must fit in a 64-bit mask.
MAX_LENGTH = 32
# Roughly the number of lookup keys per hit with the default settings, so pairwise comparison breaks even here.
HOT_SEED_THRESHOLD = 512

_BLOOM_BITS_PER_SEED = 512
_MAX_BLOOM_ADDRESS_BITS = 28
_SEEDS_PER_BATCH = 2**15
_CONTEXT_COLUMNS = ["seed", "around", "inside"]
_SEED_SCHEMA = "id bigint, n_tokens bigint, place bigint, seed bigint, around array<bigint>, inside bigint"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    length: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = SEED_MASKS,
    crowd: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Find windows of ``length`` tokens that match a benchmark item with at most ``substitutions`` mismatches.

    ``benchmark`` has ``item_id`` and ``text`` columns. Shorter items must match in full, with ``substitutions`` scaled
    to their length and rounded down: by default one for 7 or more tokens, otherwise none. A single-token item thus
    matches every text containing that token, and only items with no tokens can never match. Raises ``ValueError`` if
    ``masks`` could miss an overlap.

    Returns one row per ``doc_id`` and ``item_id``, with the number of verified ``seeds`` and the token positions
    ``first_hit`` and ``last_hit``. Items that match the same span of a text each get their own row.

    Seeds shared by more than ``crowd`` passages are verified by key lookup instead of pairwise comparison. This
    threshold does not affect the result.
    """
    _validate_mask_coverage(masks, length, substitutions)
    sizes_by_mask = _overlap_sizes_by_mask(masks, length, substitutions)
    reach = max(max(sizes) - len(mask) for mask, sizes in sizes_by_mask.items())
    extract_seeds = functools.partial(_extract_seeds, before=reach, after=length)
    item_seeds = extract_seeds(
        select_id_and_text(benchmark, "item_id"), sieve=None, masks=sizes_by_mask
    )
    required_length = F.least("n_tokens", F.lit(length))
    passage_columns = alias_columns(
        {
            "expected": F.col("around"),
            "inside_item": F.col("inside"),
            "needed": required_length,
        }
    )
    passages = materialize(
        item_seeds.select(
            "seed", *passage_columns, F.col("id").alias("item_id")
        ).distinct(),
        "item-seeds",
    )
    passage_sizes = _sizes(passages)
    active_masks = {
        mask: sizes
        for mask, sizes in sizes_by_mask.items()
        if passage_sizes.intersection(sizes)
    }
    corpus_seeds = materialize(
        extract_seeds(
            select_id_and_text(docs),
            sieve=_build_bloom_filter(passages),
            masks=active_masks,
        ),
        "corpus-seeds",
    )
    # Deduplicate contexts so that a passage repeated within or across texts is verified only once.
    contexts = materialize(corpus_seeds.select(_CONTEXT_COLUMNS).distinct(), "contexts")
    matches = materialize(
        _match_contexts(
            contexts, passages, length, substitutions, reach, crowd
        ).distinct(),
        "verified",
    )
    hits = join_lookup(
        corpus_seeds.select("id", "place", _context_hash()),
        matches,
        ["context"],
        "inner",
    )
    return hits.groupBy(F.col("id").alias("doc_id"), "item_id").agg(
        F.count("*").alias("seeds"),
        F.min("place").alias("first_hit"),
        F.max("place").alias("last_hit"),
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the sorted matching ``item_ids`` for each input row.

    Rows that share an id, including a null id, are evaluated together. Null or empty text never matches, and long
    text is searched in full. Duplicate rows are preserved and other columns are ignored. Empty input gives empty
    output, and an empty benchmark flags nothing.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, **options).groupBy(
        F.col("doc_id").alias("found_id")
    )
    matched_items = overlaps_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    joined = docs.select("doc_id").join(
        matched_items, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    )
    item_ids = F.coalesce("item_ids", F.array()).alias("item_ids")
    return joined.select(
        "doc_id", F.col("item_ids").isNotNull().alias("contaminated"), item_ids
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` whose id has no benchmark overlap, preserving all columns."""
    # Use a constant item id so that a passage shared by many items yields one overlap instead of one per item.
    return exclude_documents(
        docs, find_overlaps(docs, benchmark.withColumn("item_id", F.lit(0)), **options)
    )


def _validate_mask_coverage(
    masks: Sequence[str], length: int, substitutions: int
) -> None:
    if length > MAX_LENGTH:
        raise ValueError(f"length must be at most {MAX_LENGTH}")
    if not masks or not all(
        re.fullmatch("1([01]*1)?", mask) and len(mask) <= length for mask in masks
    ):
        raise ValueError(
            f"A mask is up to {length} ones and zeros, and begins and ends with a one"
        )
    placements = [
        {shift + pos for pos in _mask_positions(mask)}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for substituted in combinations(range(length), substitutions):
        if not any(placement.isdisjoint(substituted) for placement in placements):
            raise ValueError(
                f"No mask fits around substitutions at the positions {substituted} of {length} tokens"
            )


def _overlap_sizes_by_mask(
    masks: Sequence[str], length: int, substitutions: int
) -> dict[str, list[int]]:
    """Map each mask to the overlap sizes it detects. ``k`` substitutions leave one of ``k + 1`` segments intact."""
    sizes_by_mask = {mask: [length] for mask in masks}
    for size in range(1, length):
        sizes_by_mask.setdefault(
            "1" * (size // (size * substitutions // length + 1)), []
        ).append(size)
    return sizes_by_mask


def _sizes(passages: DataFrame) -> set[int]:
    return {row.needed for row in passages.select("needed").distinct().collect()}


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, flag in enumerate(mask) if flag == "1"]


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(texts)
    vocabulary, codes = dictionary_encode(words)
    tokens = pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKC"))
    needs_stripping = pc.invert(pc.utf8_is_alnum(tokens))
    stripped = pc.replace_substring_regex(
        tokens.filter(needs_stripping), r"[^\p{L}\p{M}\p{N}]+", ""
    )
    tokens = pc.replace_with_mask(tokens, needs_stripping, stripped)
    is_token = (pc.binary_length(tokens).to_numpy() > 0)[codes]
    return xxh64(tokens)[codes[is_token]], lengths_to_offsets(is_token)[offsets]


def _extract_seeds(
    texts: DataFrame,
    sieve: np.ndarray | None,
    masks: Mapping[str, list[int]],
    before: int,
    after: int,
) -> DataFrame:
    """Return one row per seed that passes the Bloom filter ``sieve``.

    ``place`` is the seed's token position, ``around`` holds the context token hashes, and ``inside`` is a bitmask of
    the context positions that fall within the text. If ``sieve`` is None, the texts are treated as benchmark items and
    each is seeded only with the masks for its size.
    """

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            tokens, offsets = _token_hashes(block["text"])
            lengths = np.diff(offsets)
            for mask, sizes in masks.items():
                seeds = np.full(
                    max(len(tokens) - len(mask) + 1, 0), int(mask, 2), np.uint64
                )
                for pos in _mask_positions(mask):
                    seeds ^= tokens[pos : pos + len(seeds)]
                    seeds *= np.uint64(0x9E3779B97F4A7C15)
                if sieve is None:
                    uses_mask = np.isin(np.minimum(lengths, after), sizes)
                    candidates = np.flatnonzero(
                        np.repeat(uses_mask, lengths)[: len(seeds)]
                    )
                else:
                    candidates = _probe_bloom_filter(seeds, sieve)
                for starts in np.array_split(
                    candidates, len(candidates) // _SEEDS_PER_BATCH + 1
                ):
                    text_index = np.searchsorted(offsets, starts, side="right") - 1
                    text_start = offsets[text_index]
                    text_end = offsets[text_index + 1]
                    context_positions = starts[:, None] + np.arange(-before, after)
                    in_bounds = (context_positions >= text_start[:, None]) & (
                        context_positions < text_end[:, None]
                    )
                    context_tokens = np.where(
                        in_bounds,
                        tokens.view(np.int64)[context_positions * in_bounds],
                        0,
                    )
                    columns = {
                        "id": block.column(0).take(text_index),
                        "n_tokens": text_end - text_start,
                        "place": starts - text_start,
                        "seed": seeds[starts].view(np.int64),
                        "around": to_list_array(
                            context_tokens.ravel(),
                            np.arange(len(starts) + 1) * (before + after),
                        ),
                        "inside": in_bounds @ 2 ** np.arange(before + after),
                    }
                    yield pa.record_batch(columns).filter(
                        starts + len(mask) <= text_end
                    )

    sanitised = texts.withColumn("text", F.make_valid_utf8("text"))
    return sanitised.mapInArrow(extract_from_batches, _SEED_SCHEMA)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter (at most 32 MB) that prunes most corpus seeds before the join, with no false negatives."""
    address_bits = min(
        (_BLOOM_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(),
        _MAX_BLOOM_ADDRESS_BITS,
    )
    addresses = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(2**address_bits - 1)
        for shift in _bloom_shifts(address_bits)
    ]
    bitset_words = (
        seeds.select(F.explode(F.array(*addresses)).alias("address"))
        .groupBy(F.shiftright("address", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(address % 64)))").alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(2 ** (address_bits - 6), np.int64)
    bloom_filter[bitset_words["cell"].to_numpy()] = bitset_words["bits"].to_numpy()
    return bloom_filter


def _bloom_shifts(address_bits: int) -> tuple[int, int]:
    return 64 - address_bits, 64 - 2 * address_bits


def _probe_bloom_filter(seeds: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that have both bits set in the Bloom filter ``sieve``."""
    address_bits = len(sieve).bit_length() + 5

    def is_set(values: np.ndarray, shift: int) -> np.ndarray:
        address = values.view(np.int64) >> shift & (2**address_bits - 1)
        return (sieve[address >> 6] >> (address & 63) & 1).astype(bool)

    first_shift, second_shift = _bloom_shifts(address_bits)
    candidates = np.flatnonzero(is_set(seeds, first_shift))
    return candidates[is_set(seeds[candidates], second_shift)]


def _context_hash() -> Column:
    return F.xxhash64("seed", "around").alias("context")


def _match_contexts(
    contexts: DataFrame,
    passages: DataFrame,
    length: int,
    substitutions: int,
    reach: int,
    crowd: int,
) -> DataFrame:
    """Pair each ``context`` with the ``item_id`` of every matching passage that shares its seed.

    Hot seeds (more than ``crowd`` passages) are matched by key lookup, and the rest by pairwise comparison.
    """
    hot_seeds = (
        passages.groupBy("seed").count().filter(F.col("count") > crowd).select("seed")
    )
    candidates = join_lookup(
        contexts, passages.join(hot_seeds, "seed", "left_anti"), ["seed"], "inner"
    )
    pairwise_matches = _verify_candidates(
        candidates, length, substitutions, reach
    ).select(_context_hash(), "item_id")
    hot_contexts = join_lookup(contexts, hot_seeds, ["seed"], "left_semi")
    if hot_contexts.isEmpty():
        return pairwise_matches

    hot_contexts = materialize(hot_contexts, "contexts")
    hot_passages = passages.join(
        hot_contexts.select("seed").distinct(), "seed", "left_semi"
    )
    build_keys = functools.partial(
        _build_match_keys,
        sizes=_sizes(hot_passages),
        length=length,
        substitutions=substitutions,
        reach=reach,
    )
    passage_keys = build_keys(
        hot_passages.withColumnsRenamed({"expected": "around", "inside_item": "inside"})
    )
    passages_by_key = passage_keys.filter("size = needed").groupBy("seed", "view")
    items_by_key = passages_by_key.agg(
        F.sort_array(F.collect_set(F.struct("item_id"))).alias("items")
    )
    item_groups = materialize(
        items_by_key.withColumn("group", F.xxhash64(F.size("items"), "items")), "views"
    )
    context_keys = build_keys(
        hot_contexts.withColumn("context", _context_hash())
    ).select("context", "seed", "view")
    # A context can match the same item group through many keys, so deduplicate before exploding the group.
    matched_groups = (
        join_lookup(context_keys, item_groups.drop("items"), ["seed", "view"], "inner")
        .select("context", "group")
        .distinct()
    )
    group_members = item_groups.dropDuplicates(["group"]).select(
        "group", F.inline("items")
    )
    lookup_matches = join_lookup(
        materialize(matched_groups, "groups"), group_members, ["group"], "inner"
    )
    return pairwise_matches.union(lookup_matches.select(pairwise_matches.columns))


def _build_match_keys(
    seeds: DataFrame, sizes: set[int], length: int, substitutions: int, reach: int
) -> DataFrame:
    """Generate one row per window of ``size`` tokens around a seed and per combination of substituted positions.

    The join key ``view`` hashes the remaining tokens, so two windows match if and only if they share a key.
    """

    def build_substitution_masks_sql(size: int) -> str:
        position_sets = combinations(range(size), size * substitutions // length)
        mask_literals = ", ".join(
            f"{sum(2**pos for pos in substituted)}L" for substituted in position_sets
        )
        return f"named_struct('size', {size}, 'choices', array({mask_literals}))"

    windows = (
        seeds.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(reach))))
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(build_substitution_masks_sql, sorted(sizes)))}))",
        )
        .withColumn("run", F.expr("shiftleft(shiftleft(1L, size) - 1, start)"))
        .filter("(run & inside) = run")
        .withColumn("changed", F.explode("choices"))
    )
    unchanged_tokens = F.expr(
        "filter(around, (token, at) -> bit_get(run ^ shiftleft(changed, start), at) = 1)"
    )
    return windows.withColumn("view", F.xxhash64("run", "changed", unchanged_tokens))


def _verify_candidates(
    candidates: DataFrame, length: int, substitutions: int, reach: int
) -> DataFrame:
    """Keep candidates where a window of ``length`` tokens covers enough of the item within the substitution limit."""
    mismatches = [
        F.col("around")[pos] != F.col("expected")[pos] for pos in range(reach + length)
    ]
    mismatch_mask = sum(
        F.shiftleft(flag.cast("bigint"), pos) for pos, flag in enumerate(mismatches)
    )
    aligned_mask = F.col("inside").bitwiseAND(F.col("inside_item"))
    required_length = F.col("needed")
    max_mismatches = F.floor(required_length * substitutions / length)

    def window_matches(start: int) -> Column:
        window_mask = aligned_mask.bitwiseAND(2**length - 1 << start)
        return (F.bit_count(window_mask) >= required_length) & (
            F.bit_count(window_mask.bitwiseAND(F.col("differences"))) <= max_mismatches
        )

    with_mismatches = candidates.withColumn(
        "differences", with_pushdown_barrier(mismatch_mask)
    )
    return with_mismatches.filter(any_of(map(window_matches, range(reach + 1))))
