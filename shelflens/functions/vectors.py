"""Expressions over vector columns. All arithmetic is in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at this precision so that summation order never affects tie-breaking.
SCORE_DECIMALS = 6


def is_finite(vector: Column | str) -> Column:
    """Check that a non-empty vector has no null, NaN or infinite elements."""
    # array_contains returns null rather than false if the array contains a null.
    no_null_or_nan = F.array_contains(
        vector, F.lit(float("nan")).cast("float")
    ).eqNullSafe(False)
    return (
        no_null_or_nan
        & (F.array_min(vector) > float("-inf"))
        & (F.array_max(vector) < float("inf"))
    )


def is_valid_vector(vector: Column | str, dim: int) -> Column:
    """Check that the vector has exactly `dim` elements, all finite. The result is never null."""
    return F.array_size(vector).eqNullSafe(dim) & is_finite(vector)


def is_zero(vector: Column | str) -> Column:
    """Check whether a valid vector is all zeros, and therefore has no direction."""
    return (F.array_max(vector) == 0) & (F.array_min(vector) == 0)


def dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element by `divisor`, which should be a plain column reference. Return zeros if it is 0."""
    return F.transform(
        vector, lambda x: F.when(divisor > 0, x / divisor).otherwise(0.0)
    )


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity, or 0 if either vector is all zeros."""
    return F.coalesce(
        F.try_divide(dot(left, right), norm(left) * norm(right)), F.lit(0.0)
    )


def score(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity, rounded to the precision used to report and rank search results."""
    return F.round(cosine(left, right), SCORE_DECIMALS)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 128-bit hash to use as a grouping or join key in place of wide values."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    )
