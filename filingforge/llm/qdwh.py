"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of a shifted matrix maps eigenvalues above the shift to +1 and those below to -1, which gives the
projector onto the upper invariant subspace. The matrix decouples into one block for that subspace and one for its
complement, and each is split recursively until it is diagonal. Only matrix products and QR factorisations are needed.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps

_MAX_SHIFT_ATTEMPTS = 64


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    Each iteration chooses the weights that maximise the lower bound on the singular values. Six iterations are enough
    to bring a singular value from machine epsilon to 1.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON
    while 1 - lower_bound > 5 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = (
            root
            + np.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def descending_eigenpairs(matrix: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """Yield eigenvalues in descending order, each with a unit eigenvector whose largest-magnitude entry is positive.

    Subspaces are split lazily, so the first few pairs cost less than a full decomposition. Repeated eigenvalues get
    an arbitrary but deterministic orthonormal basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    tolerance = 10 * EPSILON * np.linalg.norm(matrix / scale)
    stack = [(matrix / scale, np.eye(len(matrix)))]
    rng = np.random.default_rng(0)
    while stack:
        block, basis = stack.pop()
        diagonal = block.diagonal()
        if np.linalg.norm(block - np.diag(diagonal)) > tolerance:
            for subspace in _split_spectrum(block, rng):
                sub_block = subspace.T @ block @ subspace
                stack.append(((sub_block + sub_block.T) / 2, basis @ subspace))
            continue
        for index in np.argsort(-diagonal, kind="stable"):
            vector = basis[:, index]
            yield float(diagonal[index] * scale), vector * np.sign(
                vector[np.abs(vector).argmax()]
            )


def _split_spectrum(
    block: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a chosen shift.

    The first shift is the median of the diagonal, which tends to bisect the spectrum. If it equals an eigenvalue or
    lies outside the spectrum, retry with random shifts near the mean eigenvalue, which has eigenvalues on both sides.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - block.trace() / size * identity
    spread = np.linalg.norm(centred)
    shift = np.median(centred.diagonal())
    for _ in range(_MAX_SHIFT_ATTEMPTS):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            # Two subspace iterations find the projector's range; the remaining QR columns span its complement.
            initial_basis = np.linalg.qr(
                projector @ rng.standard_normal((size, rank))
            ).Q
            upper, lower = np.hsplit(
                np.linalg.qr(projector @ initial_basis, "complete").Q, [rank]
            )
            if (
                np.linalg.norm(lower.T @ centred @ upper)
                <= 20 * np.sqrt(size) * EPSILON * spread
            ):
                return lower, upper
        shift = centred.trace() / size + rng.uniform(-1, 1) * spread / size
    raise np.linalg.LinAlgError("no shift separates the eigenvalues")
