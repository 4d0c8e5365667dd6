"""The work on one block of walks or one tile of distances, done with NumPy inside a task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# The functions travel inside the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def advance_walks(walks: pa.Table, exits: pa.Table) -> pa.Table:
    """Let all ``walks`` take their nearest unvisited exit, step by step, until none has one.

    ``exits`` has every ``town`` of the matrix with its nearest exits in order. A walk that ends in a town which has
    further exits is ``stalled``.
    """
    names = exits["town"].combine_chunks()
    taken = walks["towns"].combine_chunks()
    roads = exits["exits"].combine_chunks()
    bounds = roads.offsets.to_numpy() - roads.offsets[0].as_py()
    km = roads.flatten().field("km").to_numpy()
    target, stops = (
        pc.index_in(towns, names).to_numpy()
        for towns in (roads.flatten().field("dst"), taken.flatten())
    )
    walk = pc.list_parent_indices(taken).to_numpy()
    totals = walks["km_so_far"].combine_chunks().flatten().to_numpy()
    visited = np.zeros((len(walks), len(names)), bool)
    visited[walk, stops] = True
    last = np.cumsum(np.bincount(walk)) - 1
    here = stops[last]
    travelled = totals[last]
    moving = np.arange(len(walks))
    steps = [(walk, stops, totals)]
    while len(moving):
        road = _first_unvisited_edge(
            visited, moving, target, bounds[here[moving]], bounds[here[moving] + 1]
        )
        moving, road = moving[road >= 0], road[road >= 0]
        here[moving], visited[moving, target[road]] = target[road], True
        travelled[moving] += km[road]
        steps.append((moving, here[moving], travelled[moving]))

    walk, stops, totals = map(np.concatenate, zip(*steps))
    order = np.argsort(walk, kind="stable")
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(walk))), pa.int32())
    return pa.table(
        {
            "file_name": walks["file_name"],
            "origin": walks["origin"],
            "towns": pa.ListArray.from_arrays(offsets, names.take(stops[order])),
            "km_so_far": pa.ListArray.from_arrays(offsets, totals[order]),
            "stalled": exits["has_more"].take(here),
        }
    )


def relax_tile(key: tuple[pa.Scalar, ...], cells: pa.Table, pivot: int) -> pa.Table:
    """One tile after the Floyd-Warshall steps through the towns of the ``pivot`` band.

    ``cells`` holds the known distances from the tile's rows or that band, to the tile's columns or that band.
    """
    file_name, row_band, column_band = key
    origins, destinations = (
        cells[end].combine_chunks().dictionary_encode()
        for end in ("origin", "destination")
    )
    rows = origins.indices.to_numpy()
    columns = destinations.indices.to_numpy()
    km = np.full((len(origins.dictionary), len(destinations.dictionary)), np.inf)
    km[rows, columns] = cells["shortest_km"].to_numpy()
    row_bands = np.zeros(km.shape[0], int)
    column_bands = np.zeros(km.shape[1], int)
    row_bands[rows], column_bands[columns] = (
        cells["origin_band"].to_numpy(),
        cells["destination_band"].to_numpy(),
    )
    own_column = (
        pc.index_in(origins.dictionary, destinations.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    for via in np.flatnonzero((row_bands == pivot) & (own_column >= 0)):
        np.minimum(km, km[:, [own_column[via]]] + km[via], out=km)
    km[own_column >= 0, own_column[own_column >= 0]] = np.inf
    in_tile = np.outer(
        row_bands == row_band.as_py(), column_bands == column_band.as_py()
    )
    rows, columns = np.nonzero(np.isfinite(km) & in_tile)
    return pa.table(
        {
            "file_name": pa.repeat(file_name, len(rows)),
            "origin": origins.dictionary.take(rows),
            "destination": destinations.dictionary.take(columns),
            "shortest_km": km[rows, columns].astype(np.int64),
            "bands": pa.repeat(cells["bands"][0], len(rows)),
        }
    )


def _first_unvisited_edge(
    visited: np.ndarray,
    walks: np.ndarray,
    target: np.ndarray,
    first: np.ndarray,
    end: np.ndarray,
) -> np.ndarray:
    """Each walk's first road, from ``first`` up to ``end``, to a town that it has not visited; -1 if there is none.

    That is usually among the nearest, so ever more roads are looked at for ever fewer walks.
    """
    found = np.full(len(walks), -1)
    searching = np.flatnonzero(first < end)
    seen = 0
    while len(searching):
        roads = np.minimum(
            first[searching, None] + np.arange(seen, 2 * seen + 16),
            end[searching, None] - 1,
        )
        is_open = ~visited[walks[searching, None], target[roads]]
        seen = 2 * seen + 16
        has_one = is_open.any(axis=1)
        found[searching[has_one]] = roads[has_one, is_open[has_one].argmax(axis=1)]
        searching = searching[~has_one & (first[searching] + seen < end[searching])]
    return found
