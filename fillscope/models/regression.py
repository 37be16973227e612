"""Least-squares cost models, solved from sufficient statistics aggregated on the cluster."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fillscope.functions.columns import all_not_null, all_positive
from fillscope.scratch import checkpoint

# Two regressors count as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12

# Maximum error of the exchange effects versus the exact solution, in percent of the mid price.
_SOLVER_TOLERANCE = 1e-11


def fit_impact_model(executions: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit ``cost = intercept + spread_coef * spread + size_coef * sqrt(order_size)`` per exchange.

    ``executions`` come from ``spreads.quoted_executions``. The coefficients and ``rmse`` are null
    where spread and size are collinear or either is constant, because the fit is then not unique.
    """
    spread = F.col("spread")
    size = F.sqrt("order_size")
    cost = F.col("cost")
    moments = (
        executions.filter(all_not_null("mic_exchange") & all_positive("order_size"))
        .groupBy("mic_exchange")
        .agg(
            F.count("*").alias("order_count"),
            ((F.min(spread) < F.max(spread)) & (F.min(size) < F.max(size))).alias(
                "both_vary"
            ),
            F.avg(spread).alias("mean_spread"),
            F.avg(size).alias("mean_size"),
            F.avg(cost).alias("mean_cost"),
            F.var_pop(spread).alias("spread_spread"),
            F.var_pop(size).alias("size_size"),
            F.var_pop(cost).alias("cost_cost"),
            F.covar_pop(spread, size).alias("spread_size"),
            F.covar_pop(spread, cost).alias("spread_cost"),
            F.covar_pop(size, cost).alias("size_cost"),
        )
        .filter(F.col("order_count") >= min_orders)
    )
    stats = moments
    variance_product = stats.spread_spread * stats.size_size
    determinant = variance_product - stats.spread_size * stats.spread_size
    divisor = F.when(
        stats.both_vary & (determinant > _COLLINEARITY_TOLERANCE * variance_product),
        determinant,
    )
    spread_coef = (
        stats.spread_cost * stats.size_size - stats.size_cost * stats.spread_size
    ) / divisor
    size_coef = (
        stats.size_cost * stats.spread_spread - stats.spread_cost * stats.spread_size
    ) / divisor
    residual_variance = (
        stats.cost_cost - spread_coef * stats.spread_cost - size_coef * stats.size_cost
    )
    return moments.select(
        "mic_exchange",
        "order_count",
        (
            stats.mean_cost
            - spread_coef * stats.mean_spread
            - size_coef * stats.mean_size
        ).alias("intercept"),
        spread_coef.alias("spread_coef"),
        size_coef.alias("size_coef"),
        F.when(residual_variance < 0, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )


def exchange_cost_effects(executions: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Estimate each exchange's effect on cost, controlling for the mix of securities traded there.

    Cost is modelled as a per-security intercept plus a per-exchange effect, with a ridge
    ``penalty`` on the effects. ``adjusted_cost`` is the overall mean cost plus the effect.

    The optimal intercepts follow from the effects, which leaves one linear equation per exchange.
    The solver iterates over aggregates per security and exchange, never over individual orders.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique")
    security_window = Window.partitionBy("security_id")
    group_stats = checkpoint(
        executions.filter(all_not_null("mic_exchange"))
        .groupBy("security_id", "mic_exchange")
        .agg(F.count("*").alias("orders"), F.sum("cost").alias("cost"))
        .withColumn("share", F.col("orders") / F.sum("orders").over(security_window))
        .withColumn(
            "excess",
            F.col("cost") - F.col("share") * F.sum("cost").over(security_window),
        )
    )
    exchange_totals = group_stats.groupBy("mic_exchange").agg(
        F.sum("orders").alias("order_count"),
        (F.sum("cost") / F.sum("orders")).alias("mean_cost"),
        F.sum("excess").alias("excess"),
        (F.sum(F.col("orders") * (1 - F.col("share"))) + penalty).alias("diagonal"),
    )
    overall_mean = group_stats.agg(
        F.try_divide(F.sum("cost"), F.sum("orders"))
    ).scalar()
    return exchange_totals.join(
        _solve_effects(group_stats, exchange_totals, penalty), "mic_exchange"
    ).select(
        "mic_exchange",
        "order_count",
        "mean_cost",
        (overall_mean + F.col("effect")).alias("adjusted_cost"),
    )


def _solve_effects(
    group_stats: DataFrame, exchange_totals: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the effects that explain each exchange's ``excess`` cost over per-security means."""
    exchanges = exchange_totals.toArrow()
    indices = np.arange(len(exchanges))

    def to_effects_df(effects: np.ndarray) -> DataFrame:
        columns = {
            "mic_exchange": exchanges["mic_exchange"],
            "place": indices,
            "effect": effects,
        }
        return group_stats.sparkSession.createDataFrame(pa.table(columns))

    effect = F.col("effect")
    mean_effect = F.sum(F.col("share") * effect).over(Window.partitionBy("security_id"))
    explained = (F.col("orders") * (effect - mean_effect)).alias("explained")

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        contributions = group_stats.join(to_effects_df(effects), "mic_exchange").select(
            "place", explained
        )
        sums = (
            contributions.groupBy("place")
            .agg(F.sum("explained").alias("explained"))
            .toArrow()
        )
        return sums.sort_by("place")["explained"].to_numpy() + penalty * effects

    excess, diagonal = (exchanges[name].to_numpy() for name in ("excess", "diagonal"))
    return to_effects_df(
        _conjugate_gradients(
            apply_normal_matrix, excess, diagonal, _SOLVER_TOLERANCE * penalty
        )
    )


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    target: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve ``matvec(x) = target`` with Jacobi-preconditioned conjugate gradients.

    The matrix must be positive definite and have the given ``diagonal``.
    """
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    while np.linalg.norm(residual) > tolerance:
        product = matvec(direction)
        rho = residual @ (residual / diagonal)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal + residual @ (residual / diagonal) / rho * direction
        )
    return solution
