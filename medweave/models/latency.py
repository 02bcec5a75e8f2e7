"""Estimate the transfer latency added per megabyte and per network chunk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medweave.functions.generic import integer_divide
from medweave.functions.timing import MEGABYTE, size_label_bytes
from medweave.operators.transfers import timings

# The two features are treated as collinear if at most this fraction of one's variance is unexplained by the other.
COLLINEARITY_TOLERANCE = 1e-12


def fit_chunk_overhead(attempts: DataFrame) -> DataFrame:
    """Fit ``seconds = intercept + per_megabyte * megabytes + per_chunk * chunks`` by ordinary least squares.

    Returns one row with ``timings``, the coefficients, ``rmse`` and ``r2``. If there is no unique solution, only
    ``timings`` is non-null. With two features the fit has a closed form in the covariances, so it takes one pass.
    """
    size = F.col("image_bytes")
    chunk_size = size_label_bytes(F.col("pdu_label"))
    samples = timings(
        attempts.filter(
            (size > 0)
            & (chunk_size > 0)
            & F.col("pdu_label").rlike(r"\A[0-9]{1,9}[KM]")
        ),
        (size / MEGABYTE).alias("m"),
        (integer_divide(size - 1, chunk_size) + 1).alias("c"),
    ).withColumnRenamed("seconds", "s")
    covariance_columns = ["mm", "cc", "ss", "mc", "ms", "cs"]
    moments = samples.agg(
        F.count("*").alias("timings"),
        *(F.avg(name).alias(name) for name in "mcs"),
        *(F.covar_pop(*pair).alias(pair) for pair in covariance_columns),
    )
    var_m, var_c, var_s, cov_mc, cov_ms, cov_cs = map(F.col, covariance_columns)
    determinant = F.when(
        var_m * var_c - cov_mc * cov_mc > COLLINEARITY_TOLERANCE * var_m * var_c,
        var_m * var_c - cov_mc * cov_mc,
    )
    per_megabyte = (cov_ms * var_c - cov_cs * cov_mc) / determinant
    per_chunk = (cov_cs * var_m - cov_ms * cov_mc) / determinant
    residual_variance = var_s - per_megabyte * cov_ms - per_chunk * cov_cs
    residual_variance = F.when(residual_variance < 0, 0.0).otherwise(residual_variance)
    return moments.select(
        "timings",
        (F.col("s") - per_megabyte * F.col("m") - per_chunk * F.col("c")).alias(
            "intercept"
        ),
        per_megabyte.alias("per_megabyte"),
        per_chunk.alias("per_chunk"),
        F.sqrt(residual_variance).alias("rmse"),
        (1 - F.try_divide(residual_variance, var_s)).alias("r2"),
    )
