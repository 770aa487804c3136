"""Approximate nearest neighbours by hierarchical navigable small-world graphs.

Rows are dealt into shards of bounded size. Each shard's graph is stored as flat arrays of
neighbours, one per layer; every query walks all shards' graphs and the results are merged.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text_bytes import mix
from .vector_blocks import best_rows, finite_vectors, nearest_copies, packed, search_blocks

#: Rows per shard and queries per block.
SHARD_ROWS, QUERY_ROWS = 8192, 512

#: Links a node chooses in a layer; it also gets up to as many from others.
LINKS = 16

#: Near nodes a node chooses its links from.
NEAR = 40

#: Nodes a walk keeps in view on the lowest layer and on those above. It goes on to the next
#: layer from all of them, so that it reaches every cluster that looks near from above.
VIEW, VIEW_ABOVE = 96, 24


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def layer_links(unit: np.ndarray) -> np.ndarray:
    """Neighbours of every node of one layer, -1 where it has fewer.

    A node links to near nodes that are nearer to it than to any link it already has, so
    that links point in different directions, then to the nearest others. Links are
    returned by the nodes they reach, nearest first.
    """
    n, near = len(unit), min(NEAR, len(unit) - 1)
    own = np.full((n, LINKS), -1, np.int32)
    for start in range(0, n, 512):
        rows = np.arange(start, min(n, start + 512))
        likeness = unit[rows] @ unit.T
        likeness[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        found = np.take_along_axis(found, np.argsort(-np.take_along_axis(likeness, found, 1), axis=1), 1)
        to_node = np.take_along_axis(likeness, found, 1)
        between = unit[found] @ unit[found].transpose(0, 2, 1)
        chosen = np.zeros(found.shape, bool)
        for c in range(near):
            closer = (between[:, c] > to_node[:, c : c + 1]) & chosen
            chosen[:, c] = ~closer.any(axis=1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :LINKS]
        own[rows, : order.shape[1]] = np.take_along_axis(found, order, 1)
    source, slot = np.nonzero(own >= 0)
    target = own[source, slot]
    one_way = ~(own[target] == source[:, None]).any(axis=1)
    source, target = source[one_way], target[one_way]
    order = np.lexsort((-np.einsum("ij,ij->i", unit[source], unit[target]), target))
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    returned = np.full((n, LINKS), -1, np.int32)
    fits = place < LINKS
    returned[target[fits], place[fits]] = source[fits]
    return np.hstack([own, returned])


def build_graph(unit: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Nodes in the order of their top layer, highest first, and the links of every layer,
    lowest first: layer ``l`` holds the first ``len(links[l])`` nodes."""
    draw = mix(np.arange(1, len(unit) + 1, dtype=np.uint64)) / 2.0**64
    top = np.floor(-np.log(np.maximum(draw, 1e-18)) / np.log(LINKS)).astype(int)
    order = np.argsort(-top, kind="stable")
    unit, top = unit[order], top[order]
    sizes = [int((top >= layer).sum()) for layer in range(top.max() + 1)]
    return order, [layer_links(unit[:size]) for size in sizes if size > 1]


def walk(unit: np.ndarray, links: np.ndarray, queries: np.ndarray, nodes: np.ndarray, view: int) -> np.ndarray:
    """From the start ``nodes`` of every query (-1: none), follow links to the ``view`` most alike found."""
    n = len(queries)
    every = np.arange(n)[:, None]
    seen = np.zeros((n, len(links) + 1), bool)
    seen[every, nodes] = True
    seen[:, -1] = True  # stands for missing links
    near = np.full((n, view), -1)
    near[:, : nodes.shape[1]] = nodes
    likeness = np.full((n, view), -np.inf)
    likeness[:, : nodes.shape[1]] = np.where(nodes >= 0, np.einsum("imj,ij->im", unit[nodes], queries), -np.inf)
    visited = near < 0
    active = np.arange(n)
    while len(active):
        step = np.argmin(visited[active], axis=1)
        visited[active, step] = True
        found = links[near[active, step]]
        new = ~seen[active[:, None], found]
        seen[active[:, None], found] = True
        alike = np.where(new, np.einsum("imj,ij->im", unit[found], queries[active]), -np.inf)
        pool = np.hstack([likeness[active], alike])
        best = np.argsort(-pool, axis=1, kind="stable")[:, :view]
        likeness[active] = np.take_along_axis(pool, best, 1)
        near[active] = np.take_along_axis(np.hstack([near[active], np.where(new, found, -1)]), best, 1)
        visited[active] = np.take_along_axis(np.hstack([visited[active], ~new]), best, 1)
        active = active[~visited[active].all(axis=1)]
    return near


def _indexed(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
    """One node per distinct vector; its ids follow each other in ``ids``."""
    _, first, node = np.unique(matrix, axis=0, return_index=True, return_inverse=True)
    unit = _unit(matrix[first])
    order, links = build_graph(unit)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    node = place[node.ravel()]
    rows = np.argsort(node, kind="stable")
    return {
        "ids": ids[rows].tobytes(), "nodes": node[rows].tobytes(), "matrix": matrix[first][order].tobytes(),
        "sizes": np.array([len(x) for x in links], np.int64).tobytes(), "links": b"".join(x.astype(np.int32).tobytes() for x in links),
    }


def _search(k: int):
    def run(index: dict, asked: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = index["dim"]
        read = lambda block, name, kind=np.int64: np.frombuffer(block[name], kind)
        matrix, queries = read(index, "matrix", float).reshape(-1, dim), read(asked, "matrix", float).reshape(-1, dim)
        unit, wanted = _unit(matrix), _unit(queries)
        flat, layers = read(index, "links", np.int32).reshape(-1, 2 * LINKS), []
        for size in read(index, "sizes"):
            layers.append(flat[:size])
            flat = flat[size:]
        near = np.zeros((len(queries), 1), int)
        for links in layers[:0:-1]:
            near = walk(unit, links, wanted, near, VIEW_ABOVE)
        near = walk(unit, layers[0], wanted, near, max(VIEW, k + 1))[:, : k + 1] if layers else near
        ids, nodes = read(index, "ids"), read(index, "nodes")
        query, slot = np.nonzero(near >= 0)
        found = near[query, slot]
        low, high = np.searchsorted(nodes, found), np.searchsorted(nodes, found, "right")
        query, found, low, count = query, found, low, high - low
        rows = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        score = np.einsum("ij,ij->i", wanted[query], unit[found])
        return best_rows(read(asked, "ids"), np.repeat(query, count), ids[rows], np.repeat(score, count), k)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` picks, the ``k`` nearest other rows found, by cosine:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.

    Vectors that are null, empty, zero, or hold a null or non-finite component take no
    part. Vectors only meet others of their length. Ids are whole numbers; rows with an id
    that occurs twice count as one another's copies, never as a neighbour of themselves.
    """
    valid = lambda df: finite_vectors(df, id_col, vector_col).filter(F.exists("vector", lambda x: x != 0))
    rows = cut_lineage(nearest_copies(valid(vectors), k))
    index, shards = packed(rows, SHARD_ROWS, _indexed, ["ids", "nodes", "matrix", "sizes", "links"])
    plain = lambda ids, matrix: {"ids": ids.tobytes(), "matrix": matrix.tobytes()}
    asked, count = packed(cut_lineage(valid(vectors.filter(is_query)).distinct()), QUERY_ROWS, plain, ["ids", "matrix"], by=("id", "vector"))
    return search_blocks(index, asked, (shards, count), k, _search(k), "double")
