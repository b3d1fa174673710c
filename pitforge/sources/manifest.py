"""Versioned state of a stored table, such as which folder holds each partition now.

A version is one small JSON file. Writers commit the next version only if nobody else has since the state was read, so of
two that run at once one wins and the other starts again from the new state. Readers see a whole version or the one before.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _files(spark: SparkSession, root: str):
    """Hadoop's file calls for the folder of versions under ``root``."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{root.rstrip('/')}/versions")
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    return hadoop, files, folder


def read(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the last version; 0 and nothing if there is none."""
    hadoop, files, folder = _files(spark, root)
    if not files.exists(folder):
        return 0, {}
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    versions = sorted(n for n in names if n.startswith("v") and n.endswith(".json"))
    if not versions:
        return 0, {}
    text = spark.read.text(hadoop.Path(folder, versions[-1]).toString(), wholetext=True).collect()[0][0]
    return int(versions[-1][1:-5]), json.loads(text)


def commit(spark: SparkSession, root: str, seen: int, content: dict) -> bool:
    """Makes ``content`` the version after ``seen``. False if another writer has committed that version before."""
    hadoop, files, folder = _files(spark, root)
    files.mkdirs(folder)
    draft = hadoop.Path(folder, f"draft-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps(content, sort_keys=True).encode()))
    out.close()
    context = spark.sparkContext
    options = context._gateway.new_array(hadoop.Options.Rename, 0)  # without options an existing file is an error
    try:
        hadoop.FileContext.getFileContext(folder.toUri(), context._jsc.hadoopConfiguration()).rename(
            files.makeQualified(draft), files.makeQualified(hadoop.Path(folder, f"v{seen + 1:012d}.json")), options)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    return True
