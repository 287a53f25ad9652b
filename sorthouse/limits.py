"""Limits on how much a job collects, broadcasts or holds in a single array.

Each is a Spark config, so a cluster with more memory can raise it for a session or a single job:
``spark.conf.set("spark.sorthouse.maxClasses", 50_000)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Limit:
    name: str
    default: int
    unit: str

    @property
    def setting(self) -> str:
        return f"spark.sorthouse.{self.name}"

    def value(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, None) or self.default)

    def check(self, spark: SparkSession, amount: int) -> None:
        """Raise a ``ValueError`` naming the config key if ``amount`` exceeds the limit."""
        if amount > (limit := self.value(spark)):
            raise ValueError(
                f"There are more than {limit:,} {self.unit}; see {self.setting}."
            )

    def collect(self, df: DataFrame) -> list[Row]:
        """Collect a DataFrame, raising without fetching it in full if it exceeds the limit."""
        rows = df.limit(self.value(df.sparkSession) + 1).collect()
        self.check(df.sparkSession, len(rows))
        return rows


# A job that would exceed one of these limits fails before fetching the data.
CLASSES = Limit("maxClasses", 10_000, "classes")
FEATURES = Limit("maxFeatures", 10_000, "features")
MODELS = Limit("maxModels", 10_000, "model keys or versions")
MODEL_PARAMETERS = Limit(
    "maxModelParameters", 20_000_000, "weights and tree nodes to load"
)
NETWORK_BYTES = Limit("maxNetworkBytes", 512 * 2**20, "bytes in the network")

# Above this limit, ranking is split across several tasks. Results are unchanged.
RANKED_SCORES = Limit("maxRankedScores", 1_000_000, "scores for one task to rank")

# Above this limit, joins fall back to multiple scans or a shuffle. Results are unchanged.
BROADCAST_KEYS = Limit("maxBroadcastKeys", 2_000_000, "keys to broadcast")

# Boosted models whose cached scores would exceed this are fitted in batches. Results are unchanged.
SCORE_BYTES = Limit(
    "maxScoreBytes", 256 * 2**20, "bytes of cached boosting scores per core"
)

# Larger images are rejected as too_large. The default is the most a Java array can hold.
PIXELS = Limit("maxPixels", 700_000_000, "pixels in the picture")
