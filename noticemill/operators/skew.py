"""Key salting for skew that Spark cannot handle automatically: windows and joins against an aggregate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col

from noticemill.session import get_shuffle_partitions

# Each salt of a hot key gets about a quarter of an average task's rows, so that they hash evenly across tasks.
SALTS_PER_TASK = 4
# Keys are counted in hash buckets. With many buckets per salt, few non-skewed keys collide with a hot key.
BUCKETS_PER_SALT = 32


class HotKeys:
    """Detect keys with too large a share of ``rows`` for one task, and compute how many salts each needs.

    Key frequencies are estimated from a histogram over a fixed number of hash buckets, aggregated almost
    entirely map-side. The estimates affect only partitioning, never the result.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]):
        self._key = list(key)
        total_salts = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
        self._bucket = f"pmod(xxhash64({', '.join(key)}), {total_salts * BUCKETS_PER_SALT}) AS key_bucket"
        histogram = rows.selectExpr(self._bucket).groupBy("key_bucket").count()
        # The shuffle partition count bounds the histogram size, so it is safe to sum in a single task.
        total_rows = F.sum("count").over(Window.partitionBy(col("key_bucket") < 0))
        salt_counts = histogram.select(
            "key_bucket", ceil(col("count") / total_rows * total_salts).alias("slices")
        )
        # Fewer than total_salts buckets can each hold more than 1 / total_salts of the rows,
        # so the broadcast size is bounded by the shuffle partition count, regardless of data volume.
        self._hot = broadcast(salt_counts.filter("slices > 1"))

    def with_slice_count(self, rows: DataFrame) -> DataFrame:
        """Add ``slices``, the number of salts for the row's key (1 for non-skewed keys)."""
        joined = rows.selectExpr("*", self._bucket).join(
            self._hot, "key_bucket", "left"
        )
        return joined.selectExpr(*rows.columns, "coalesce(slices, 1) AS slices")

    def scatter(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Add the salt column ``slice``, assigned by hashing ``row_id``."""
        salt_expr = f"pmod(xxhash64({row_id}), slices) AS slice"
        return self.with_slice_count(rows).selectExpr(*rows.columns, salt_expr)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, adding the salt column ``slice``."""
        return self.with_slice_count(rows).selectExpr(
            *rows.columns, "explode(sequence(0, slices - 1)) AS slice"
        )

    def left_join(self, rows: DataFrame, row_id: str, lookup: DataFrame) -> DataFrame:
        """Left join ``rows`` to ``lookup``, which has one row per key, salting hot keys by ``row_id``."""
        return (
            self.scatter(rows, row_id)
            .join(self.replicate(lookup), [*self._key, "slice"], "left")
            .drop("slice")
        )
