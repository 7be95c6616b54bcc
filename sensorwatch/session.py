"""Where jobs that write keep their output.

Jobs that write tables, sink folders or stream checkpoints put them under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir`` (or set
with ``SparkContext.setCheckpointDir``), so that the output survives the loss
of any executor.  When no checkpoint folder is set, one is made inside the
session's warehouse folder; on a cluster that must be shared storage as well.
Each run takes a new sub-folder.
"""

import uuid

from pyspark.sql import SparkSession

FALLBACK_FOLDER = "_sensorwatch_checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse folder
    if it was unset.

    Raises ``ValueError`` on a cluster whose warehouse folder is on each
    machine's own disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is local")
        sc.setCheckpointDir(f"{warehouse}/{FALLBACK_FOLDER}")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/sensorwatch/{job}-{uuid.uuid4().hex}"
