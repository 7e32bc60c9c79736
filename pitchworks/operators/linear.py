"""Distributed solver for sparse linear systems that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from pitchworks.operators.joins import broadcast_if_small
from pitchworks.session import checkpoint

_VARIABLE_KEYS = ["system", "node"]


def conjugate_gradient(
    equations: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Jointly solve symmetric positive definite systems, returning `system`, `node` and `solution`.

    `equations` has `system`, `node`, `diagonal` and `constant`; `off_diagonal` has the remaining matrix
    entries as `system`, `node`, `other` and `weight`. Uses a Jacobi (diagonal) preconditioner. Each
    iteration makes one pass over `off_diagonal`, until every absolute residual is within `tolerance`.
    """
    equations = checkpoint(equations)
    off_diagonal = checkpoint(off_diagonal)
    num_unknowns = equations.count()
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    diagonal = col("diagonal")
    state = equations.select(
        *_VARIABLE_KEYS,
        "diagonal",
        lit(0.0).alias("solution"),
        col("constant").alias("residual"),
        (col("constant") / diagonal).alias("direction"),
    )
    for _ in range(max_iterations):
        directions = state.select("system", col("node").alias("other"), "direction")
        off_diagonal_sums = (
            off_diagonal.join(
                broadcast_if_small(directions, num_unknowns), ["system", "other"]
            )
            .groupBy(_VARIABLE_KEYS)
            .agg(F.sum(col("weight") * direction).alias("image"))
        )
        joined_df = state.join(
            broadcast_if_small(off_diagonal_sums, num_unknowns), _VARIABLE_KEYS, "left"
        )
        state = checkpoint(
            joined_df.withColumn("image", zeroifnull(matvec) + diagonal * direction)
        )
        max_residual, residual_sq_norm, curvature, cross_term, matvec_sq_norm = (
            state.agg(
                F.max(F.abs(residual)),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if max_residual is None or max_residual <= tolerance:
            return state.select(*_VARIABLE_KEYS, "solution")
        step = residual_sq_norm / curvature
        next_residual_sq_norm = max(
            residual_sq_norm - 2 * step * cross_term + step * step * matvec_sq_norm, 0.0
        )
        next_residual = residual - step * matvec
        state = state.select(
            *_VARIABLE_KEYS,
            "diagonal",
            (col("solution") + step * direction).alias("solution"),
            next_residual.alias("residual"),
            (
                next_residual / diagonal
                + next_residual_sq_norm / residual_sq_norm * direction
            ).alias("direction"),
        )
    raise ArithmeticError(f"No convergence within {max_iterations} iterations")
