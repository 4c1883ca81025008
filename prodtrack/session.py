"""Session settings and the shared working folder of stateful jobs."""

import tempfile

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans joins
# from measured sizes (broadcasting only sides found small at run time),
# coalesces small shuffle partitions and splits skewed ones.
# Shuffles start from many partitions that adaptive execution merges to about
# the advisory size, so one setting suits both a small plant and a large
# cluster; raise spark.sql.shuffle.partitions with the cluster's cores.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (shared by the cluster).

    Only a local session without that setting gets a fresh folder of its own;
    a cluster session without it raises, since a machine-local folder would be
    lost with the machine.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="prodtrack-work-")
    sc.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Steps that run Python on executors (the ordered fold of declarations,
    workbook decoding) refer to functions of this package; the package is
    zipped once per application and added with ``addPyFile``, Spark's own way
    of shipping Python code to every executor.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="prodtrack-code-")) / "prodtrack.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for f in sorted(root.rglob("*.py")):
            z.write(f, f.relative_to(root.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
