"""A SparkSession with the settings these jobs are designed around.

- Adaptive execution re-plans at runtime: small team-season tables become
  broadcast joins only when their measured size is under the threshold,
  skewed partitions of a hot team are split, and shuffle partitions are
  coalesced to the data actually produced.
- Captured pages are large rows, so Arrow batches handed to the page parser
  are bounded by count and bytes.
- Time is UTC, as the feeds are.
- Streaming state is kept in RocksDB so exact distinct counts can grow past memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.showConsoleProgress": "false",
    # no web server unless the caller asks for one
    "spark.ui.enabled": "false",
    # streaming state (distinct members per team-season) lives on local disk, not the heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "turnstile", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the defaults above; ``conf`` entries override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(DEFAULTS)
    settings.update({k: str(v) for k, v in (conf or {}).items()})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()
