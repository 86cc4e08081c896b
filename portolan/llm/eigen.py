"""Leading eigenpairs of a symmetric matrix that is only known by its products.

Block Jacobi-Davidson: the search space grows by approximate solutions of the
projected correction equation of every eigenpair that has not settled, and the
best pairs of the space are taken by Rayleigh-Ritz. The correction equations
are solved by a few MINRES steps, all of them side by side, so that one product
with a few columns serves every equation.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: A pair has settled when its residual is below this share of the largest eigenvalue.
TOLERANCE = 64 * np.finfo(float).eps
INNER_STEPS = 2
_ROUNDS = 500

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right``, the vector of smallest residual that ``steps`` products reach.

    ``product`` may differ by column, but takes all of them at once.
    """
    size = np.linalg.norm(right, axis=0)
    basis, diagonal, beside = [right / np.where(size, size, 1)], [], []
    for _ in range(steps):
        new = product(basis[-1])
        diagonal.append(np.einsum("ij,ij->j", basis[-1], new))
        for _ in range(2):  # full orthogonalisation keeps short runs accurate
            for q in basis:
                new = new - q * np.einsum("ij,ij->j", q, new)
        length = np.linalg.norm(new, axis=0)
        length[length <= 1e-14 * np.abs(diagonal[0])] = 0  # the space is exhausted
        beside.append(length)
        basis.append(new / np.where(length, length, 1))
    found = np.zeros_like(right)
    for j in range(right.shape[1]):
        small = np.zeros((steps + 1, steps))
        for i in range(steps):
            small[i, i], small[i + 1, i] = diagonal[i][j], beside[i][j]
            if i:
                small[i - 1, i] = beside[i - 1][j]
        weights = np.linalg.lstsq(small, size[j] * np.eye(steps + 1)[0], rcond=1e-13)[0]
        found[:, j] = sum(w * q[:, j] for w, q in zip(weights, basis))
    return found


def _new_directions(basis: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span what ``found`` adds to ``basis``."""
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
        found = found / np.maximum(np.linalg.norm(found, axis=0), 1e-300)
    u, s, _ = np.linalg.svd(found, full_matrices=False)
    new = u[:, s > 1e-8]
    new = new - basis @ (basis.T @ new)
    return np.linalg.qr(new)[0]


def leading_eigenpairs(product: Product, size: int, count: int, inner_steps: int = INNER_STEPS,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix (``size`` rows) with the columns it is
    given. Settled pairs are locked: they stay in the search space, and every
    correction is orthogonal to them, but none is computed for them.
    """
    count = min(count, size)
    space = np.linalg.qr(np.random.default_rng(7).normal(size=(size, min(size, 3 * count))))[0]
    image, most = product(space), max(12 * count, 3 * count + 1)
    for _ in range(_ROUNDS):
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        best = space @ turn[:, :count]
        rest = image @ turn[:, :count] - best * values[:count]
        open_ = np.flatnonzero(np.linalg.norm(rest, axis=0) > tolerance * abs(values[0]))
        if not len(open_) or space.shape[1] == size:
            return values[:count], best / np.linalg.norm(best, axis=0)
        if space.shape[1] + len(open_) > most:
            space, image = (x @ turn[:, :3 * count] for x in (space, image))
        away = lambda x: x - best @ (best.T @ x)
        shifted = lambda x: away(product(away(x)) - away(x) * values[open_])
        new = _new_directions(space, minres(shifted, -away(rest[:, open_]), inner_steps))
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])
    raise ArithmeticError(f"eigenpairs did not settle in {_ROUNDS} rounds")
