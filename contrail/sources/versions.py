"""Publish several tables together.

Every run writes its tables to new folders. One small manifest file then names the folder
of each table, and readers follow the newest manifest. So a reader sees all tables of one
run or none of them, and a run that fails half-way changes nothing for anyone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _manifests(spark: SparkSession, root: str):
    jvm, path = spark.sparkContext._jvm, f"{root}/_manifests"
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return jvm, fs, path, sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())


def new_version(root: str) -> str:
    """A folder for the tables of one run; nobody reads it before it is published."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def published_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every table in the newest manifest; nothing before the first one."""
    _, _, path, numbers = _manifests(spark, root)
    return json.loads(spark.read.text(f"{path}/{numbers[-1]:08d}.json", wholetext=True).first()[0]) if numbers else {}


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(published_tables(spark, root)[table])


def publish(spark: SparkSession, root: str, tables: dict[str, str]) -> int:
    """Make ``tables`` (name to folder) the current ones; returns the manifest's number.
    Tables of the last manifest that are not named stay. The file is written aside and
    renamed, so it is never seen half-written, and a second writer of the same number fails."""
    current = published_tables(spark, root)
    jvm, fs, path, numbers = _manifests(spark, root)
    number = numbers[-1] + 1 if numbers else 1
    aside, final = (jvm.org.apache.hadoop.fs.Path(f"{path}/{name}") for name in (f"{uuid.uuid4().hex}.tmp", f"{number:08d}.json"))
    out = fs.create(aside, False)
    out.write(json.dumps({**current, **tables}, indent=1).encode())
    out.close()
    if fs.exists(final) or not fs.rename(aside, final):
        raise RuntimeError(f"another run published version {number} of {root} meanwhile")
    return number
