"""Tables published as whole versions.

A version's rows are written to a folder of their own first.  Then one row in
the table's list of versions, a single file that appears at once, makes them
the version that readers get.  A crash before that leaves the last version as
it was.  Every version has a label; one that is published already is not
written again, so a repeated batch or a job that starts over changes nothing.

A table has one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONS = "number long, label string, folder string, schema string"


def versions(spark: SparkSession, path: str) -> list:
    """The published versions of a table in order: rows with number, label, folder and schema."""
    try:
        return sorted(spark.read.schema(VERSIONS).parquet(f"{path}/versions").collect(), key=lambda v: v.number)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def publish_version(df: DataFrame, path: str, label: str) -> str | None:
    """Publish ``df`` as the table's next version; returns its folder, or None when the label is published already."""
    spark = df.sparkSession
    before = versions(spark, path)
    if any(v.label == label for v in before):
        return None
    number, folder = (before[-1].number + 1 if before else 1), f"{path}/data/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    row = spark.createDataFrame([(number, label, folder, df.schema.json())], VERSIONS).coalesce(1)
    row.write.mode("append").partitionBy("number").parquet(f"{path}/versions")
    return folder


def read_version(spark: SparkSession, path: str, label: str | None = None) -> DataFrame:
    """The rows of the version with the label, or of the last one."""
    found = [v for v in versions(spark, path) if label in (None, v.label)]
    if not found:
        raise ValueError(f"{path} has no version {label or 'yet'}")
    return spark.read.schema(StructType.fromJson(json.loads(found[-1].schema))).parquet(found[-1].folder)


def drop_version(spark: SparkSession, path: str, folder: str) -> None:
    """Delete a version that the calling job published itself in this run."""
    number = next((v.number for v in versions(spark, path) if v.folder == folder), None)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Its row goes first, so that no reader is sent to a folder that is going.
    for old in ([] if number is None else [f"{path}/versions/number={number}"]) + [folder]:
        target = jvm.org.apache.hadoop.fs.Path(old)
        target.getFileSystem(conf).delete(target, True)
