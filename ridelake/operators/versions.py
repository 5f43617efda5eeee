"""Numbered records of what is current.

A job that replaces something of several parts (folders of data, a model, the
files behind a copy) writes the new parts first and a record of them last.
Readers take the newest record, so they never see half of a change, and a run
that stopped midway leaves nothing to clean up before the next one.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

from ridelake.session import output_root


class ChangedMeanwhile(RuntimeError):
    """Another run wrote the record that this one was about to write."""


def _file_system(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    _, path, fs = _file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json"))


def read_record(spark: SparkSession, folder: str, number: int | None = None) -> tuple[int, dict]:
    """The record with ``number``, or the newest one; ``(0, {})`` where there is none yet."""
    if number is None:
        number = max(_numbers(spark, folder), default=0)
        if not number:
            return 0, {}
    jvm, _, fs = _file_system(spark, folder)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}.json"))
    try:
        return number, json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def add_record(spark: SparkSession, folder: str, details: dict, after: int) -> int:
    """Write the record that follows number ``after`` and return its number.

    Fails if another run has written it meanwhile: what this run prepared then
    rests on a state that is no longer current.
    """
    jvm, _, fs = _file_system(spark, folder)
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{after + 1}.json")
    prepared = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(prepared, False)
    try:
        stream.write(bytearray(json.dumps(details, sort_keys=True).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(prepared, target):
        fs.delete(prepared, False)
        raise ChangedMeanwhile(f"{folder} was changed by another run; take the newest record and start again")
    return after + 1


def replace_record(spark: SparkSession, folder: str, details: dict) -> int:
    """Make ``details`` the newest record, whatever the one before it says; of runs at the same time the last one counts."""
    while True:
        try:
            return add_record(spark, folder, details, read_record(spark, folder)[0])
        except ChangedMeanwhile:
            continue


def source_state(spark: SparkSession, path: str) -> str:
    """Stands for the files at ``path`` (a file or folder): their names, sizes and times of change."""
    _, path, fs = _file_system(spark, path)
    files = fs.listFiles(path, True)
    lines = []
    while files.hasNext():
        status = files.next()
        lines.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(lines)).encode()).hexdigest()


def records_of(spark: SparkSession, name: str, source: str) -> str:
    """The folder with the records of what job ``name`` has made from ``source``."""
    return f"{output_root(spark)}/records/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def remember(spark: SparkSession, name: str, source: str, state: str, path: str, **details) -> None:
    """Record what was made at ``path`` from ``source`` when its files were in ``state`` (see :func:`source_state`)."""
    replace_record(spark, records_of(spark, name, source), details | {"path": path, "source_state": state})


def remembered(spark: SparkSession, name: str, source: str) -> dict | None:
    """What :func:`remember` recorded last, unless source files changed since or what was made (``path``) is gone."""
    _, details = read_record(spark, records_of(spark, name, source))
    if not details or details["source_state"] != source_state(spark, source):
        return None
    _, path, fs = _file_system(spark, details["path"])
    return details if fs.exists(path) else None
