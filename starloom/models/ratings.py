"""Business ratings adjusted for reviewer bias and regularized for low review counts.

Each rating is modeled as the global mean plus a business bias plus a user bias, with a ridge
penalty on all biases. Given the business biases, the optimal user biases have a closed form.
Eliminating them leaves a symmetric system ``A x = b`` with one equation per business.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import repeated_lookup
from starloom.runtime import ScratchSpace, materialize
from starloom.sources.raw import RawTables, SourcesLike

Step = Callable[[DataFrame], DataFrame]

_MAX_ITERATIONS = 500


def adjusted_business_ratings(
    spark: SparkSession,
    sources: SourcesLike,
    penalty: float = 5.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return each business's mean rating and its rating adjusted for reviewer bias.

    ``adjusted_stars`` is guaranteed to be within ``tolerance`` of the exact least-squares solution.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the offsets are not unique")
    ratings = (
        RawTables(spark, sources)
        .reviews.select("user_id", "business_id", "stars")
        .dropna()
    )
    with ExitStack() as stack:
        scratch = stack.enter_context(ScratchSpace())
        pairs, metrics = scratch.keep_measured(
            ratings.groupBy("user_id", "business_id").agg(
                F.count("*").alias("n"), F.sum("stars").alias("star_sum")
            ),
            mean=F.try_divide(F.sum("star_sum"), F.sum("n")),
        )
        mean = metrics["mean"] or 0.0
        with_users = stack.enter_context(repeated_lookup(pairs, ["user_id"]))
        with_businesses = stack.enter_context(repeated_lookup(pairs, ["business_id"]))
        equations = scratch.keep(_build_linear_system(pairs, with_users, mean, penalty))
        matvec = partial(_multiply_matrix_vector, with_users, with_businesses, penalty)
        biases = _solve_conjugate_gradient(equations, matvec, tolerance, scratch)
        adjusted = (mean + F.col("x")).alias("adjusted_stars")
        return materialize(
            biases.select("business_id", "review_count", "average_stars", adjusted)
        )


def _build_linear_system(
    pairs: DataFrame, with_users: Step, mean: float, penalty: float
) -> DataFrame:
    """Compute each business's right-hand side ``b`` and ``diagonal`` and ``row_sum`` of ``A``."""
    n, regularized_count = F.col("n"), F.col("load")
    centered_sum = F.col("star_sum") - n * mean
    user_stats = pairs.groupBy("user_id").agg(
        (F.sum(n) + penalty).alias("load"), F.sum(centered_sum).alias("user_excess")
    )
    return (
        with_users(user_stats)
        .groupBy("business_id")
        .agg(
            F.sum(n).alias("review_count"),
            (F.sum("star_sum") / F.sum(n)).alias("average_stars"),
            F.sum(centered_sum - n / regularized_count * F.col("user_excess")).alias(
                "b"
            ),
            (penalty + F.sum(n - n / regularized_count * n)).alias("diagonal"),
            (penalty * (1 + F.sum(n / regularized_count))).alias("row_sum"),
        )
    )


def _multiply_matrix_vector(
    with_users: Step, with_businesses: Step, penalty: float, state: DataFrame
) -> DataFrame:
    """Add the column ``w = A z`` by aggregating the reviews by user and then by business.

    Building ``A`` explicitly would require every pair of businesses that a user reviewed.
    """
    n, z = F.col("n"), F.col("z")
    user_biases = (
        with_businesses(state.select("business_id", "z"))
        .groupBy("user_id")
        .agg((F.sum(n * z) / (F.sum(n) + penalty)).alias("offset"))
    )
    bias_sums = (
        with_users(user_biases)
        .groupBy("business_id")
        .agg(F.sum(n * F.col("offset")).alias("echo"))
    )
    product = (F.col("review_count") + penalty) * z - F.col("echo")
    return state.join(bias_sums, "business_id").withColumn("w", product).drop("echo")


def _solve_conjugate_gradient(
    equations: DataFrame, matvec: Step, tolerance: float, scratch: ScratchSpace
) -> DataFrame:
    """Add the solution ``x`` using Chronopoulos-Gear conjugate gradient (one pass per iteration).

    ``r`` is the residual, ``z`` the Jacobi-preconditioned residual, ``p`` the search direction and
    ``s = A p``. ``A`` has no positive off-diagonal entries, so the maximum of ``|r| / row_sum``
    bounds the error.
    """
    x, r, z, w, p, s = map(F.col, "xrzwps")
    state = equations.withColumnRenamed("b", "r").withColumns(
        dict.fromkeys("xps", F.lit(0.0))
    )
    alpha = 1.0
    previous_rz = math.inf
    previous_state = equations
    for _ in range(_MAX_ITERATIONS):
        state, metrics = scratch.keep_measured(
            matvec(state.withColumn("z", r / F.col("diagonal"))),
            rz=F.sum(r * z),
            wz=F.sum(w * z),
            error_bound=F.max(F.abs(r) / F.col("row_sum")),
        )
        scratch.release(previous_state)
        previous_state = state
        if (metrics["error_bound"] or 0.0) <= tolerance:
            return state
        beta = metrics["rz"] / previous_rz
        alpha = metrics["rz"] / (metrics["wz"] - beta * metrics["rz"] / alpha)
        previous_rz = metrics["rz"]
        state = state.withColumns({"p": z + beta * p, "s": w + beta * s})
        state = state.withColumns({"x": x + alpha * p, "r": r - alpha * s})
    raise RuntimeError(f"the offsets did not come within {tolerance} of the solution")
