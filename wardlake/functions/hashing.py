"""Hash-based surrogate keys and fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"


def surrogate_key(*parts: str | Column) -> Column:
    """Return the SHA-256 hex digest of the parts, cast to strings and joined by `||`.

    Null parts are skipped and the separator is not escaped. Downstream consumers store these keys,
    so the algorithm must not change.
    """
    columns = [F.col(part) if isinstance(part, str) else part for part in parts]
    return F.sha2(
        F.concat_ws(KEY_SEPARATOR, *[column.cast("string") for column in columns]), 256
    )


def multiset_fingerprint(column: str) -> Column:
    """Return an aggregate fingerprint of a group's non-null values, including duplicates.

    The fingerprint holds the sums of two differently seeded 64-bit hashes, so it is
    order-independent, supports map-side aggregation and avoids collecting a group's rows.
    """

    def sum_hashes(seed: int) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(F.lit(seed), column))
        return F.sum(hashed.cast("decimal(20,0)")).alias(f"sum_{seed}")

    return F.struct(sum_hashes(1), sum_hashes(2))
