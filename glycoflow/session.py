"""Session settings and the shared working folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: zone-free timestamps and adaptive execution.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}

# For plans that send Python many short rows. Spark measures a batch again after every row unless its bytes have no limit,
# which took most of the time. The number of rows in a batch stays limited.
SHORT_ROWS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def build_session(master: str = "local[*]", app_name: str = "glycoflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (exports, merges, stream sinks and
    lineage cuts) write below it. The setting is read from the session; it is
    never invented here, because a machine-local folder is wrong on a cluster.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/glycoflow/{purpose}-{uuid.uuid4().hex}"


def session_with(spark: SparkSession, **settings: str) -> SparkSession:
    """A session beside ``spark`` on the same cluster, with its SQL settings and these; ``spark`` keeps its own."""
    own = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def materialize(df, settings: dict[str, str] | None = None):
    """Write ``df`` once as Parquet below the shared checkpoint folder and return it read back.

    Used where a result is read several times (model fitting loops, cross-
    validation, meals read by many branches): it computes the plan once, cuts
    the lineage, survives lost executors and holds no executor memory. SQL
    ``settings`` hold for this computation only.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "table")
    if not settings:
        df.write.parquet(path)
        return spark.read.parquet(path)
    own, view = session_with(spark, **settings), f"table_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)  # the only kind of view that both sessions see
    try:
        own.table(f"{own.conf.get('spark.sql.globalTempDatabase')}.{view}").write.parquet(path)
    finally:
        own.catalog.dropGlobalTempView(view)
    return spark.read.parquet(path)
