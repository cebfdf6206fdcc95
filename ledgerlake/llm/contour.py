"""Leading eigenvectors of a symmetric matrix by contour integration.

Solves with the matrix shifted to points on a circle in the complex plane add up to a projector onto the eigenvectors
whose eigenvalues lie inside the circle. Applied to some random vectors it leaves their part in that space, from which
the Rayleigh-Ritz step reads the eigenvectors. Inertia counts tell how many there must be.
"""

from __future__ import annotations

import numpy as np

NODES = 8
ROUNDS = 60
# Eigenvalues nearer to each other than this share of the largest are looked for together.
NEAR = 1e-9


class Inertia:
    """Counts of eigenvalues on either side of any shift, by Sylvester's law: they are the signs of an elimination's pivots.

    The matrix is reduced to three diagonals once, with reflections, so that a count takes one pass over its rows.
    """

    def __init__(self, matrix: np.ndarray):
        rest, self.squares = matrix.copy(), []
        for _ in range(len(matrix) - 1):
            side, rest, corner = rest[1:, 0].copy(), rest[1:, 1:], rest[0, 0]
            self.squares.append((float(corner), float(side @ side)))
            side[0] += np.copysign(np.linalg.norm(side), side[0])
            if side.any():
                side /= np.linalg.norm(side)
                turned = rest @ side
                turned -= (side @ turned) * side
                rest = rest - 2 * (np.outer(side, turned) + np.outer(turned, side))
        self.squares.append((float(rest[0, 0]), 0.0))
        self.least = np.finfo(float).tiny ** 0.5

    def above(self, shift: float) -> int:
        """Eigenvalues above ``shift``."""
        count, pivot, square = 0, 1.0, 0.0
        for corner, following in self.squares:
            pivot = corner - shift - square / pivot
            if abs(pivot) < self.least:
                pivot = -self.least
            count, square = count + (pivot > 0), following
        return count


def _eigenvalue(inertia: Inertia, rank: int, low: float, high: float) -> float:
    """Where the eigenvalue of this rank (1: the largest) lies between two bounds, by inertia counts."""
    least = NEAR / 10 * high
    while high - low > least:
        middle = (low + high) / 2
        low, high = (middle, high) if inertia.above(middle) >= rank else (low, middle)
    return (low + high) / 2


def _intervals(matrix: np.ndarray, inertia: Inertia, wanted: int) -> list[tuple[float, float]]:
    """Centres and radii of circles that hold the ``wanted`` largest eigenvalues, each far from all other eigenvalues."""
    top = float(np.abs(matrix).sum(1).max()) * 1.01
    places: list[float] = []
    while len(places) < len(matrix) and (len(places) <= wanted or places[-2] - places[-1] <= NEAR * top):
        places.append(_eigenvalue(inertia, len(places) + 1, -NEAR * top, top))
    if len(places) == len(matrix):
        places.append(places[-1] - top)
    places = [places[0] + top, *places]
    breaks = [k for k in range(1, len(places)) if places[k - 1] - places[k] > NEAR * top]
    circles = []
    for first, after in zip(breaks, breaks[1:]):
        distance = min(places[first - 1] - places[first], places[after - 1] - places[after]) / 2
        circles.append(((places[first] + places[after - 1]) / 2, (places[first] - places[after - 1]) / 2 + distance))
    return circles


def _inside(matrix: np.ndarray, inertia: Inertia, centre: float, radius: float, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues inside a circle, and their eigenvectors."""
    size = len(matrix)
    held = inertia.above(centre - radius) - inertia.above(centre + radius)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi / 2 * (points + 1))
    solves = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    vectors = draw.normal(size=(size, min(size, held + 4)))
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (radius * t * (solve @ vectors)).real for w, t, solve in zip(weights, turns, solves))
        basis = np.linalg.qr(projected)[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ mix
        found = np.abs(values - centre) < radius
        error = np.abs(matrix @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0)
        if found.sum() == held and error <= 1e-15 * size * np.abs(values).max():
            break
    if found.sum() != held:
        raise ArithmeticError(f"{held} eigenvalues lie within {radius} of {centre}, but {found.sum()} were found")
    return values[found], vectors[:, found]


def leading_eigenvectors(matrix: np.ndarray, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero don't count, so there may be fewer. The largest entry of each vector
    is positive.
    """
    size, scale = len(matrix), float(np.trace(matrix))
    if not scale > 0:
        return np.zeros(0), np.zeros((size, 0))
    matrix = matrix / scale
    inertia, draw = Inertia(matrix), np.random.default_rng(seed)
    wanted = min(wanted, inertia.above(size * np.finfo(float).eps))
    values, vectors = zip(*(_inside(matrix, inertia, c, r, draw) for c, r in _intervals(matrix, inertia, wanted)))
    values, vectors = np.concatenate(values), np.concatenate(vectors, 1)
    best = np.argsort(-values)[:wanted]
    vectors = vectors[:, best]
    return values[best] * scale, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(best))])
