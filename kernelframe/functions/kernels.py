"""Kernels: symmetric, positive semi-definite similarities between two vectors."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from kernelframe.functions.dense import (
    EPSILON,
    row_dots,
    row_slices,
    squared_distances,
    squared_norms,
)

RBF_PRECISION = 1e-13

KernelBlockFunction = Callable[[slice, slice], np.ndarray]


class Kernel:
    """Base class for kernels evaluated on batches of vectors."""

    def matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between the rows of ``left`` and the rows of ``right``."""
        raise NotImplementedError

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate the kernel on each row of ``left`` and the corresponding row of ``right``."""
        raise NotImplementedError

    def patches(self, left: np.ndarray, right: np.ndarray) -> KernelBlockFunction:
        """Return a function that computes a block of :meth:`matrix`, for matrices too large to fit in memory."""
        return lambda row_slice, col_slice: self.matrix(
            left[row_slice], right[col_slice]
        )

    @property
    def spec(self) -> str | None:
        """The spec string that :func:`kernel_from_spec` parses into this kernel, or ``None`` if there is none."""
        return None


@dataclass(frozen=True)
class DotKernel(Kernel):
    """Linear (dot product) kernel."""

    def matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left @ right.T

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return row_dots(left, right)

    @property
    def spec(self) -> str:
        return "dot"


@dataclass(frozen=True)
class RbfKernel(Kernel):
    """Radial basis function kernel: ``exp(-gamma * squared distance)``."""

    gamma: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.gamma < math.inf:
            raise ValueError(f"gamma must be finite and positive, not {self.gamma}")

    def matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        exponents = squared_distances(left, right, atol=RBF_PRECISION / self.gamma)
        exponents *= -self.gamma
        return np.exp(exponents, out=exponents)

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.exp(-self.gamma * squared_norms(left - right))

    def patches(self, left: np.ndarray, right: np.ndarray) -> KernelBlockFunction:
        """Precompute both operands when rounding error permits, so each block needs only one matrix product."""
        with np.errstate(over="ignore", invalid="ignore"):
            origin = right.sum(axis=0) / max(1, len(right))
            a = (left - origin) * math.sqrt(self.gamma)
            b = (right - origin) * math.sqrt(self.gamma)
            a_norms = squared_norms(a)
            b_norms = squared_norms(b)
            if (
                not 4 * EPSILON * (a_norms.max(initial=0) + b_norms.max(initial=0))
                < RBF_PRECISION
            ):
                return Kernel.patches(self, left, right)
        a_terms = np.column_stack([a, -a_norms, np.ones(len(a))])
        b_terms = np.column_stack([2 * b, np.ones(len(b)), -b_norms])

        def compute_block(row_slice, col_slice):
            exponents = a_terms[row_slice] @ b_terms[col_slice].T
            return np.exp(exponents, out=exponents)

        return compute_block

    @property
    def spec(self) -> str:
        return f"rbf_{float(self.gamma)!r}"


@dataclass(frozen=True)
class CustomKernel(Kernel):
    """Kernel defined by an arbitrary Python function of two vectors.

    ``vectorized`` is required. If True, the function is called once per block and must reduce over the
    last axis and broadcast over the others, like ``lambda a, b: (a * b).sum(axis=-1)``.
    If False, it is called once per pair, which is about a hundred times slower.
    """

    function: Callable[[np.ndarray, np.ndarray], np.ndarray | float]
    vectorized: bool = field(kw_only=True)

    def matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        values = np.empty((len(left), len(right)))
        for chunk in row_slices(len(left), right.size):
            values[chunk] = self.paired(left[chunk, None, :], right[None, :, :])
        return values

    def paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.vectorized:
            return np.asarray(self.function(left, right), dtype=np.float64)
        return np.vectorize(
            self.function, otypes=[np.float64], signature="(d),(d)->()"
        )(left, right)


def kernel_from_spec(spec: str) -> Kernel:
    """Parse a kernel spec from the command line or a saved model: ``dot``, ``rbf`` or ``rbf_<gamma>``."""
    name, _, gamma = spec.partition("_")
    if name == "rbf":
        return RbfKernel(float(gamma)) if gamma else RbfKernel()
    if spec == "dot":
        return DotKernel()
    raise ValueError(f"unknown kernel {spec!r}; expected dot, rbf or rbf_<gamma>")
