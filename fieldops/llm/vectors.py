"""Vectors read from Arrow list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def finite_vector(value: pa.Scalar) -> np.ndarray | None:
    """The components as doubles, or None for a null vector or one with null or non-finite parts."""
    if not value.is_valid or value.values is None or value.values.null_count or not len(value.values):
        return None
    x = value.values.to_numpy(zero_copy_only=False).astype("f8")
    return x if np.isfinite(x).all() else None
