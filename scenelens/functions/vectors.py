"""Vector column expressions that stay inside the JVM.

Arrays are combined with Spark's higher-order functions, so cosine, norms
and distances need no Python worker.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# Floor applied to each vector length before dividing, so a zero vector has
# cosine 0 with everything instead of dividing by zero.
COSINE_EPS = 1e-6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(a, b) -> Column:
    """Sum of element-wise products, in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def norm(a) -> Column:
    """Euclidean length, in double."""
    return F.sqrt(
        F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    )


def element_sum(a) -> Column:
    """Sum of all elements, in double."""
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def is_zero(a) -> Column:
    """True when every element is 0."""
    return F.forall(_col(a), lambda x: x == 0)


def cosine(a, b, eps: float = COSINE_EPS) -> Column:
    """a.b / (max(|a|, eps) * max(|b|, eps)); null when lengths differ."""
    a, b = _col(a), _col(b)
    value = dot(a, b) / (F.greatest(norm(a), F.lit(eps)) * F.greatest(norm(b), F.lit(eps)))
    return F.when(F.size(a) == F.size(b), value)


def squared_distance(a, b) -> Column:
    """Sum of squared element differences, in double."""
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: (x.cast("double") - y.cast("double")) ** 2),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def fingerprint(a) -> Column:
    """A 256-bit digest of an array's values, equal exactly when all values are.

    -0.0 is folded into 0.0 first so that numerically equal vectors share a
    digest. Distinct counts shuffle this digest instead of the whole vector.
    """
    text = F.concat_ws(",", F.transform(_col(a), lambda x: (x + F.lit(0.0)).cast("string")))
    return F.sha2(text, 256)


def to_vector(a) -> Column:
    """Plain numeric array to an MLlib dense vector (JVM-side)."""
    return array_to_vector(_col(a))


def to_array(v) -> Column:
    """MLlib vector back to a plain array of doubles (JVM-side)."""
    return vector_to_array(_col(v), "float64")
