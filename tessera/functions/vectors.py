"""Vector helpers: column predicates and expressions, and the NumPy kernels run inside tasks.

Scores are squared Euclidean distances computed in double precision from the stored float
values, summed in dimension order. The JVM expression and the NumPy kernels below add the
terms in the same order, so a score is bit-identical whichever path computed it, and ties
between identical vectors stay ties. Only ``squared_l2_products``, made for full cross products, rounds
the last digits of distant pairs differently.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_dimension(vec: str | Column, dim: int) -> Column:
    """Vector is present with exactly ``dim`` elements, none of them null."""
    v = _col(vec)
    return v.isNotNull() & (F.size(v) == dim) & F.forall(v, lambda x: x.isNotNull())


def is_zero_vector(vec: str | Column) -> Column:
    """Every element is zero (such a vector has no direction and cannot be searched)."""
    return F.forall(_col(vec), lambda x: x == 0)


def usable_vector(vec: str | Column, dim: int) -> Column:
    """Searchable: present, of the expected dimension, and not all zero."""
    v = _col(vec)
    return has_dimension(v, dim) & ~is_zero_vector(v)


def squared_l2(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two array columns, in doubles, summed in element order."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, t: acc + t)


def squared_l2_pairs(qv: np.ndarray, cv: np.ndarray) -> np.ndarray:
    """Exact scores of aligned pairs: ``qv[i]`` against ``cv[i]``, summed in element order."""
    q = np.asarray(qv, dtype=np.float64)
    c = np.asarray(cv, dtype=np.float64)
    acc = np.zeros(q.shape[0], dtype=np.float64)
    for j in range(q.shape[1]):
        d = q[:, j] - c[:, j]
        acc += d * d
    return acc


def squared_l2_matrix(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact scores of every row of ``q`` against every row of ``c`` (shape ``len(q) x len(c)``)."""
    q = np.asarray(q, dtype=np.float64)
    c = np.asarray(c, dtype=np.float64)
    acc = np.zeros((q.shape[0], c.shape[0]), dtype=np.float64)
    for j in range(q.shape[1]):
        d = q[:, j, None] - c[None, :, j]
        acc += d * d
    return acc


#: A score below this share of both squared lengths loses digits in a matrix product.
CLOSE = 0.01
#: Close pairs whose exact score is computed at once.
CLOSE_PAIRS = 1 << 14


def squared_l2_products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Scores like :func:`squared_l2_matrix` by one matrix product in doubles, many times faster.

    Close pairs, and those with a value that is not finite, get their exact score, so it is zero for
    identical vectors. The others agree to 11 digits.
    """
    q, c = np.asarray(q, dtype=np.float64), np.asarray(c, dtype=np.float64)
    with np.errstate(invalid="ignore", over="ignore"):
        lengths = np.einsum("ij,ij->i", q, q)[:, None] + np.einsum("ij,ij->i", c, c)
        scores = q @ c.T
        scores *= -2
        scores += lengths
        lengths *= CLOSE
        row, col = np.nonzero(~(scores > lengths))
        for i in range(0, len(row), CLOSE_PAIRS):
            some = slice(i, i + CLOSE_PAIRS)
            scores[row[some], col[some]] = squared_l2_pairs(q[row[some]], c[col[some]])
    return scores


def arrow_list_to_matrix(arr, dim: int) -> np.ndarray:
    """Dense ``(rows, dim)`` float32 matrix from an Arrow list array of equal-length vectors.

    ``dim`` may be -1 when there is a row.
    """
    import pyarrow as pa

    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, dim), dtype=np.float32)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    return flat.reshape(len(arr), dim)
