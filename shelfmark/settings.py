"""Size thresholds for choosing execution strategies. They are read from the session config and never affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured table size for a broadcast join. Larger tables are shuffled.
BROADCAST_TABLE_BYTES = ConfigLimit("spark.shelfmark.broadcastTableBytes", 64 * MIB)

# Maximum size of a numeric model (cluster centroids) to broadcast. Larger models remain DataFrames.
BROADCAST_MODEL_BYTES = ConfigLimit("spark.shelfmark.broadcastModelBytes", 256 * MIB)

# Size of the vector blocks compared in a single task of a nearest neighbour search.
BLOCK_BYTES = ConfigLimit("spark.shelfmark.blockBytes", 48 * MIB)

# Number of buckets in a new streaming sink table. Each micro-batch rewrites only the affected buckets.
TABLE_BUCKETS = ConfigLimit("spark.shelfmark.tableBuckets", 16)

# Join keys with more rows than this are treated as skewed and split into chunks of roughly this size.
HOT_KEY_ROWS = ConfigLimit("spark.shelfmark.hotKeyRows", 1000)

# Maximum size of a delivered file read whole by a single task. Larger files are read line by line in parallel.
WHOLE_FILE_BYTES = ConfigLimit("spark.shelfmark.wholeFileBytes", 64 * MIB)
