"""Session settings and the shared work folder.

Jobs that write tables or streaming checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``; on a cluster that is shared storage,
so the written tables survive the loss of any executor. Only when the session
has no such folder (a local run or a test) does :func:`work_root` create one.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings every job in this package assumes. Timestamps in the trip data are
# wall-clock values without zone; UTC keeps any zone-aware expression neutral.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.caseSensitive": "false",
    # The fused scan-clean-enrich stage generates one large method; above 8000
    # bytes of bytecode HotSpot never JIT-compiles it and it runs interpreted.
    # At this limit Spark falls back to per-operator code generation instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str = "local[*]", app_name: str = "meterline",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """A session configured as the jobs expect (UI off, AQE on, UTC)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Where published tables made from a tables folder live, the same in every session.

    A folder of ``spark.sql.warehouse.dir``, which is shared storage on a cluster.
    """
    name = hashlib.md5(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/meterline/{name}"


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, for scratch tables and stream state.

    On a cluster this must be shared storage named by ``spark.checkpoint.dir``;
    a machine-local folder would be invisible to the other executors, so a
    missing setting is an error there. Only a local-mode session without the
    setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-work-"))
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        root = sc.getCheckpointDir()
    return root.rstrip("/")
