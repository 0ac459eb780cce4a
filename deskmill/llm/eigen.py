"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi (Veselic and Hari, 1989).

For a matrix ``G @ G.T``, rotating pairs of columns of ``G`` preserves the product. Once all columns are orthogonal,
their squared norms are the eigenvalues and their directions the eigenvectors. Small eigenvalues are computed with high
relative accuracy, which matters because whitening divides by their square roots.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SWEEPS = 60
# Rounding error tolerated in the scatter matrix sums, in machine epsilons per dimension.
_ROUNDING_ERROR_FACTOR = 16


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor ``G`` of shape ``(size, rank)`` that is lower triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension is treated as linearly dependent
    when its residual is within rounding error of zero, relative to its own original variance.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    tolerance = residual * size * _ROUNDING_ERROR_FACTOR * _EPSILON
    unused = np.ones(size, bool)
    for rank in range(size):
        eligible = unused & (residual > tolerance)
        if not eligible.any():
            return factor[:, :rank]
        pivot = np.where(eligible, residual, 0).argmax()
        column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = unused * column / np.sqrt(residual[pivot])
        residual -= factor[:, rank] ** 2
        unused[pivot] = False
    return factor


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the columns with Jacobi rotations, rotating disjoint pairs together in round-robin order."""
    size, rank = factor.shape
    columns = np.vstack([factor.T, np.zeros((rank % 2, size))])
    order = np.arange(len(columns))
    half = len(columns) // 2
    for _ in range(_MAX_SWEEPS):
        num_rotations = 0
        for _ in range(len(order) - 1):
            num_rotations += _rotate(columns, order[:half], order[half:][::-1])
            order[1:] = np.roll(order[1:], 1)
        if not num_rotations:
            return columns[:rank].T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _rotate(columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray) -> int:
    """Orthogonalize each pair in place using the smaller rotation angle, and return the number of pairs rotated."""
    left = columns[left_idx]
    right = columns[right_idx]
    left_sq_norm = np.vecdot(left, left)
    right_sq_norm = np.vecdot(right, right)
    dot = np.vecdot(left, right)
    needs_rotation = np.abs(dot) > _EPSILON * columns.shape[1] * np.sqrt(
        left_sq_norm
    ) * np.sqrt(right_sq_norm)
    ratio = (right_sq_norm - left_sq_norm)[needs_rotation, None] / (
        2 * dot[needs_rotation, None]
    )
    tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
    cosine = 1 / np.hypot(1, tangent)
    columns[left_idx[needs_rotation]] = cosine * (
        left[needs_rotation] - tangent * right[needs_rotation]
    )
    columns[right_idx[needs_rotation]] = cosine * (
        tangent * left[needs_rotation] + right[needs_rotation]
    )
    return int(needs_rotation.sum())


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Signs are normalized so that each eigenvector's largest-magnitude entry is positive.
    """
    rotated = one_sided_jacobi(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    signs = np.sign(rotated[np.abs(rotated).argmax(axis=0), np.arange(len(norms))])
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (rotated * signs / norms)[:, order]
