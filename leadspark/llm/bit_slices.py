"""Exact top-k search by integer inner product over a bit-sliced index.

A block stores its quantised attributes as bitmaps, one per attribute and bit, with one bit
per row. A query's weights add these up with bitmap arithmetic, all rows at once, and the
slices of the sums give the best rows from the most significant slice downward. Rounding
has a bound, so the rows around the boundary are known; their products are computed exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .vector_blocks import best_rows, finite_vectors, nearest_copies, packed, search_blocks

#: Rows per block of the index, queries per block, and queries whose sums are added up together.
BLOCK_ROWS, QUERY_ROWS, TOGETHER = 8192, 2048, 128

#: Bits of a quantised attribute or weight, without its sign.
BITS = 5


def _steps(matrix: np.ndarray) -> int:
    """The rounding step that leaves ``BITS`` bits."""
    return max(1, -(-int(np.abs(matrix).max(initial=0)) // (2 ** (BITS - 1) - 1)))


def _narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest type that holds them all."""
    kinds = (np.int16, np.int32, np.int64)
    return values.astype(next(t for t in kinds if np.abs(values).max(initial=0) <= np.iinfo(t).max))


def _sliced(ids: np.ndarray, matrix: np.ndarray) -> dict[str, bytes]:
    values = matrix.astype(np.int64)
    step = _steps(values)
    rough = np.rint(values / step).astype(np.int64)
    shifted = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), np.uint8)
    shifted[: len(ids)] = rough + 2 ** (BITS - 1)
    slices = np.packbits(np.stack([(shifted >> b) & 1 for b in range(BITS)]).transpose(2, 0, 1), axis=2)
    rest = np.sqrt(((values - rough * step) ** 2).sum(axis=1).max())
    size = np.sqrt((values.astype(float) ** 2).sum(axis=1).max())
    return {"ids": ids.tobytes(), "matrix": _narrow(values).tobytes(), "slices": slices.tobytes(), "bounds": np.array([step, rest, size]).tobytes()}


def add_slices(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Slices of the sums of weight times attribute, lowest first, for every query.

    A negative weight counts the complement of its attribute, which only shifts the sums.
    Bitmaps of one significance are added three at a time; carries go to the next.
    """
    columns: list[list[np.ndarray]] = [[]]
    out = []
    flip = np.where(weights < 0, np.uint64(2**64 - 1), np.uint64(0))
    weights = np.abs(weights)
    significance = 0
    while significance < len(columns) or significance < 2 * BITS - 1:
        waiting = columns[significance] if significance < len(columns) else []
        while len(columns) < significance + 2:
            columns.append([])
        carries = columns[significance + 1]
        for b in range(BITS):
            if not 0 <= significance - b < BITS:
                continue
            asked = np.where((weights >> (significance - b)) & 1, np.uint64(2**64 - 1), np.uint64(0))
            for d in np.flatnonzero(asked.any(axis=0)):
                waiting.append((slices[d, b] ^ flip[:, d, None]) & asked[:, d, None])
                if len(waiting) == 3:
                    _add(waiting, carries)
        while len(waiting) > 1:
            _add(waiting, carries)
        out.append(waiting[0] if waiting else np.zeros((len(weights), slices.shape[2]), np.uint64))
        if not carries and significance >= 2 * BITS - 2:
            break
        significance += 1
    return out


def _add(waiting: list[np.ndarray], carries: list[np.ndarray]) -> None:
    """Replace the last two or three bitmaps by their sum's low bit and carry."""
    a, b = waiting.pop(), waiting.pop()
    half = a ^ b
    if waiting:
        c = waiting.pop()
        carries.append((a & b) | (half & c))
        half = half ^ c
    else:
        carries.append(a & b)
    waiting.append(half)


def rows_at_least(sums: list[np.ndarray], rows: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """Bitmaps of the rows whose sum is at most ``slack`` below the query's ``k``-th highest."""
    above, equal = np.zeros_like(sums[0]), np.broadcast_to(rows, sums[0].shape)
    bound = np.zeros(len(slack), np.int64)
    for i in range(len(sums) - 1, -1, -1):
        more = above | (equal & sums[i])
        enough = np.bitwise_count(more).sum(axis=1, dtype=np.int64) >= k
        bound += enough.astype(np.int64) << i
        above = np.where(enough[:, None], above, more)
        equal = equal & np.where(enough[:, None], sums[i], ~sums[i])
    bound = np.maximum(bound - slack, 0)
    above, equal = np.zeros_like(sums[0]), np.broadcast_to(rows, sums[0].shape)
    for i in range(len(sums) - 1, -1, -1):
        one = ((bound >> i) & 1 == 1)[:, None]
        above = above | np.where(one, np.uint64(0), equal & sums[i])
        equal = equal & np.where(one, sums[i], ~sums[i])
    return above | equal


def _search(k: int):
    def run(index: dict, asked: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = index["dim"]
        ids, query_ids = (np.frombuffer(block["ids"], np.int64) for block in (index, asked))
        values, queries = (_matrix(block["matrix"], len(n), dim) for block, n in ((index, ids), (asked, query_ids)))
        slices = np.frombuffer(index["slices"], np.uint64).reshape(dim, BITS, -1)
        bounds = np.frombuffer(index["bounds"], float)
        parts = [_best(ids, values, slices, bounds, query_ids[a : a + TOGETHER], queries[a : a + TOGETHER], k) for a in range(0, len(queries), TOGETHER)]
        return tuple(np.concatenate(c) for c in zip(*parts))

    return run


def _matrix(data: bytes, rows: int, dim: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * dim)}").reshape(rows, dim).astype(np.int64)


def _best(ids: np.ndarray, values: np.ndarray, slices: np.ndarray, bounds: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    step, rest, size = bounds
    query_step = np.maximum(1, -(-np.abs(queries).max(axis=1) // (2 ** (BITS - 1) - 1)))
    weights = np.rint(queries / query_step[:, None]).astype(np.int64)
    rough = weights * query_step[:, None]
    # A product differs from its rough one by no more than these lengths allow.
    length = lambda m: np.sqrt((m.astype(float) ** 2).sum(axis=1))
    off = length(queries - rough) * size + length(rough) * rest
    slack = np.ceil(2 * off / (step * query_step) + 1e-6).astype(np.int64) + 1
    rows = np.packbits(np.arange(slices.shape[2] * 64) < len(ids)).view(np.uint64)
    near = rows_at_least(add_slices(slices, weights), rows, min(k + 1, len(ids)), slack)
    query, row = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1)[:, : len(ids)])
    score = np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[query[a : a + 65536]], values[row[a : a + 65536]]) for a in range(0, len(query), 65536))])
    return best_rows(query_ids, query, ids[row], score, k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row that ``is_query`` picks, the ``k`` other rows with the highest inner
    product of the vectors' components times ``scale``, rounded down: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (long); ties go to the smaller id.

    Vectors that are null, empty, or hold a null or non-finite component take no part, nor
    do those with a component so large that the sum of as many squares as the vector has
    components would leave a long: about 2**28.5 after scaling, for 64 components. Vectors
    only meet others of their length.
    """
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    fits = F.forall("vector", lambda x: F.abs(x) < F.floor(F.sqrt(2.0**63 / F.size("vector"))))
    valid = lambda df: finite_vectors(df, id_col, vector_col).withColumn("vector", scaled).filter(fits)
    index, blocks = packed(cut_lineage(nearest_copies(valid(vectors), k)), BLOCK_ROWS, _sliced, ["ids", "matrix", "slices", "bounds"])
    plain = lambda ids, matrix: {"ids": ids.tobytes(), "matrix": _narrow(matrix.astype(np.int64)).tobytes()}
    asked, count = packed(cut_lineage(valid(vectors.filter(is_query)).distinct()), QUERY_ROWS, plain, ["ids", "matrix"], by=("id", "vector"))
    return search_blocks(index, asked, (blocks, count), k, _search(k), "long")
