"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and give each a threshold of -1 or more, so that they sum to ``distance - m + 1``.
Two fingerprints within ``distance`` are then within the threshold in at least one partition. Any such allocation is
valid, so each fingerprint uses the one that minimises its expected candidates. A threshold of -1 skips the partition.
"""

import functools
import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize

BITS = 64

BitPartition = Sequence[int]

_HISTOGRAM_BITS = 11
_JOIN_KEYS = ["part", "key"]


def find_hamming_edges(
    points: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return edges from ``high`` to ``low`` ids with the same connected components as all pairs within ``distance``.

    ``points`` must be a materialized table of distinct ``fingerprint`` values, each with a unique ``id``. By default,
    ``num_partitions`` (the number of bit partitions) is derived from the number of points.

    A bucket holds the points that share a key in one partition. Probing buckets larger than ``max_bucket_size`` would
    take quadratic time, so points that belong to or probe them are linked by ``_meet_in_the_middle_edges`` instead.
    """
    count, correlation = _bit_correlation(points)
    parts = partition_bits(
        correlation, num_partitions or _best_partition_count(count, distance)
    )
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_bit_mask(part)) for part in parts)
    )
    index = points.select("id", "fingerprint", F.posexplode(keys).alias(*_JOIN_KEYS))
    generate_probes = functools.partial(
        _generate_probes,
        parts,
        _distance_histograms(points, parts, distance),
        count,
        distance,
    )
    probes = points.mapInArrow(
        generate_probes, "id bigint, fingerprint bigint, part int, key bigint"
    )

    hot_keys = materialize(
        index.groupBy(_JOIN_KEYS)
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select(_JOIN_KEYS),
        "crowded",
    )
    if hot_keys.isEmpty():
        return _join_and_verify(probes, index, distance)
    unskewed_probes, unskewed_index = (
        join_lookup(side, hot_keys, _JOIN_KEYS, "left_anti") for side in (probes, index)
    )
    hot_points = (
        join_lookup(probes.unionByName(index), hot_keys, _JOIN_KEYS, "left_semi")
        .select("id", "fingerprint")
        .distinct()
    )
    return _join_and_verify(unskewed_probes, unskewed_index, distance).unionByName(
        _meet_in_the_middle_edges(hot_points, distance)
    )


def partition_bits(correlation: np.ndarray, num_partitions: int) -> list[BitPartition]:
    """Split the bits into evenly sized partitions, greedily adding the bit most correlated with the current partition.

    Grouping correlated bits makes each partition's key distribution more skewed, which increases the benefit of
    per-fingerprint threshold allocation.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, parts = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        part = []
        while len(part) < size:
            affinity = (
                abs_correlation[np.ix_(unassigned, part)].sum(axis=1)
                if part
                else abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1)
            )
            part.append(unassigned.pop(int(affinity.argmax())))
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Compute the minimum-cost thresholds by dynamic programming, indexed by partition and point.

    ``costs[part, threshold + 1, point]`` is the cost of probing a partition with a threshold from -1 to the distance.
    """
    num_partitions, num_choices, num_points = costs.shape
    min_cost = np.full((num_choices, num_points), np.inf)
    min_cost[0] = 0
    best_choice = np.zeros(costs.shape, np.int64)
    for part in range(num_partitions):
        candidate_costs = [
            min_cost[budget::-1] + costs[part, : budget + 1]
            for budget in range(num_choices)
        ]
        best_choice[part] = [cost.argmin(axis=0) for cost in candidate_costs]
        min_cost = np.array([cost.min(axis=0) for cost in candidate_costs])
    thresholds = np.empty((num_partitions, num_points), np.int64)
    remaining_budget = np.full(num_points, num_choices - 1)
    for part in reversed(range(num_partitions)):
        thresholds[part] = (
            best_choice[part, remaining_budget, np.arange(num_points)] - 1
        )
        remaining_budget -= thresholds[part] + 1
    return thresholds


def _best_partition_count(count: int, distance: int) -> int:
    """Choose the partition count with the lowest estimated cost, assuming uniformly random bits.

    Narrow partitions need fewer probes, while wide ones produce fewer candidates.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radii = [
            len(chunk) for chunk in np.array_split(range(distance + 1), num_partitions)
        ]
        return sum(
            math.comb(width, num_flips)
            for radius in radii
            for num_flips in range(radius)
        ) * (1 + count / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def _bit_correlation(points: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of points and the correlation matrix of their fingerprint bits."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            )
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {
                "cell": np.arange(cooccurrence.size),
                "both": cooccurrence.ravel().astype(np.int64),
            }
        )

    partial_counts = points.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell bigint, both bigint"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("both").alias("both")).toArrow()
    cooccurrence = np.zeros((BITS + 1, BITS + 1))
    cooccurrence.flat[totals["cell"].to_numpy()] = totals["both"].to_numpy()
    count = int(cooccurrence[BITS, BITS])
    joint_probs = cooccurrence[:BITS, :BITS] / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()).clip(min=1e-9)
    return count, covariance / np.outer(stddev, stddev)


def _distance_histograms(
    points: DataFrame, parts: list[BitPartition], distance: int
) -> list[list[tuple[BitPartition, np.ndarray]]]:
    """For each short segment of each partition, compute the fraction of points at each distance from every value."""
    segments_by_part = [
        np.array_split(part, math.ceil(len(part) / _HISTOGRAM_BITS)) for part in parts
    ]
    keys = [
        F.col("fingerprint").bitwiseAND(_bit_mask(segment))
        for segments in segments_by_part
        for segment in segments
    ]
    counts = (
        points.select(F.posexplode(F.array(*keys)).alias("section", "key"))
        .groupBy("section", "key")
        .count()
    )
    segment_id, key, count = (column.to_numpy() for column in counts.toArrow().columns)
    segment_id_iter = iter(range(len(keys)))

    def compute_distribution(segment: BitPartition) -> np.ndarray:
        in_segment = segment_id == next(segment_id_iter)
        values = np.arange(2 ** len(segment))
        histogram = np.bincount(
            _extract_bits(key[in_segment], segment), count[in_segment], len(values)
        ) / max(count[in_segment].sum(), 1)
        flip_masks = [
            _flip_masks(range(len(segment)), num_flips)
            for num_flips in range(distance + 1)
        ]
        return np.array(
            [histogram[values[:, None] ^ masks].sum(axis=1) for masks in flip_masks]
        )

    return [
        [(segment, compute_distribution(segment)) for segment in segments]
        for segments in segments_by_part
    ]


def _generate_probes(
    parts: list[BitPartition],
    shares: list,
    count: int,
    distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield every probe key within each point's allocated threshold for each partition."""
    flip_masks = [
        [_flip_masks(part, num_flips) for num_flips in range(distance + 1)]
        for part in parts
    ]
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        ids = batch["id"].to_numpy()
        costs = np.zeros((len(parts), distance + 2, len(batch)))
        for part_index, segments in enumerate(shares):
            probe_counts = np.array(
                [[len(distance_masks)] for distance_masks in flip_masks[part_index]]
            )
            costs[part_index, 1:] = np.cumsum(
                probe_counts
                + count * _estimate_distance_distribution(fingerprints, segments),
                axis=0,
            )
        for part_index, thresholds in enumerate(allocate_thresholds(costs)):
            base_keys = fingerprints & _bit_mask(parts[part_index])
            for num_flips, masks in enumerate(flip_masks[part_index]):
                active_rows = np.flatnonzero(thresholds >= num_flips)
                rows = np.repeat(active_rows, len(masks))
                part, key = np.full(len(rows), part_index, np.int32), base_keys[
                    rows
                ] ^ np.tile(masks, len(active_rows))
                yield pa.record_batch(
                    {
                        "id": ids[rows],
                        "fingerprint": fingerprints[rows],
                        "part": part,
                        "key": key,
                    }
                )


def _estimate_distance_distribution(
    fingerprints: np.ndarray, segments: list[tuple[BitPartition, np.ndarray]]
) -> np.ndarray:
    """Estimate the fraction of points at each distance within a partition, assuming its segments are independent."""

    def convolve(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.array(
            [
                (first[total::-1] * second[: total + 1]).sum(axis=0)
                for total in range(len(first))
            ]
        )

    return functools.reduce(
        convolve,
        (
            distribution[:, _extract_bits(fingerprints, segment)]
            for segment, distribution in segments
        ),
    )


def _join_and_verify(probes: DataFrame, index: DataFrame, distance: int) -> DataFrame:
    probe_side = probes.select(
        *_JOIN_KEYS, F.col("id").alias("high"), F.col("fingerprint").alias("own")
    )
    candidates = probe_side.join(index.withColumnRenamed("id", "low"), _JOIN_KEYS)
    within_distance = (
        F.bit_count(F.col("own").bitwiseXOR(F.col("fingerprint"))) <= distance
    )
    return candidates.filter((F.col("low") < F.col("high")) & within_distance).select(
        "high", "low"
    )


def _meet_in_the_middle_edges(points: DataFrame, distance: int) -> DataFrame:
    """Build edges without pairwise comparison, so that the running time is independent of point density.

    Two points are within ``distance`` if and only if some midpoint is within half that distance of both, rounded down
    for one and up for the other. All points around a midpoint are linked to the lowest id within the smaller radius.
    """
    inner_radius = distance // 2
    outer_radius = distance - distance // 2
    flip_masks = np.concatenate(
        [_flip_masks(range(BITS), num_flips) for num_flips in range(outer_radius + 1)]
    )
    exploded = points.withColumn("step", F.explode(F.lit(flip_masks)))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("step")))
    hub_id = F.min(F.when(F.bit_count("step") <= inner_radius, F.col("id"))).over(
        midpoint_window
    )
    edges = exploded.select("id", hub_id.alias("hub")).filter(
        F.col("id") != F.col("hub")
    )
    return edges.select(
        F.greatest("id", "hub").alias("high"), F.least("id", "hub").alias("low")
    )


def _bit_mask(bits: BitPartition) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2 ** int(bit) for bit in bits)


def _flip_masks(bits: BitPartition, num_flips: int) -> np.ndarray:
    return np.array(
        [_bit_mask(flipped_bits) for flipped_bits in combinations(bits, num_flips)],
        np.int64,
    )


def _extract_bits(fingerprints: np.ndarray, bits: BitPartition) -> np.ndarray:
    """Extract the given bits from each fingerprint and pack them into the low bits of an integer."""
    return sum((fingerprints >> bit & 1) << pos for pos, bit in enumerate(bits))
