"""Clean tables, written once and read by every job until their input changes.

A clean table lies in the checkpoint folder, under a name made from the names,
sizes and times of its input files.  Applications that share the folder thus
share the table, and changed input gives a new one.  Only a completely written
table is read, and each writer has a folder of its own, so neither a lost
application nor a second writer does harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fennec.session import checkpoint_root

#: Per application and input, the table that it wrote last.
_WRITTEN: dict[tuple, str] = {}


def files_version(spark: SparkSession, *paths: str) -> tuple:
    """Count and checksum of the names, sizes and times of the files below ``paths``, which aren't opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def _file_system(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def written_once(table: DataFrame, name: str, source: str) -> DataFrame:
    """``table``, made from the files at ``source``: read as written before, or else written now.

    When the input has changed, the table that this application wrote for the
    earlier input is deleted; those of other applications stay.
    """
    spark = table.sparkSession
    count, checksum = files_version(spark, source)
    folder = f"{checkpoint_root(spark)}/clean-{name}-{count}-{(checksum or 0) % (1 << 64):016x}"
    pattern, files = _file_system(spark, f"{folder}/*/_SUCCESS")
    complete = files.globStatus(pattern)
    if complete:
        path = complete[0].getPath().getParent().toString()
    else:
        path = f"{folder}/{uuid.uuid4().hex[:12]}"
        table.write.parquet(path)
        key = (spark.sparkContext.applicationId, name, source)
        outdated, _WRITTEN[key] = _WRITTEN.get(key), path
        if outdated:
            old_path, files = _file_system(spark, outdated)
            files.delete(old_path, True)
    return spark.read.schema(table.schema).parquet(path)
