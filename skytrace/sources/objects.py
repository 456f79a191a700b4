"""Landing the objects of a bucket in the raw folder.

A file appears under its name only when it is complete: its bytes are first written beside it
under a name of their own, then moved. A task that fails midway, or runs twice, therefore
leaves no partial file behind, and a file that is there is never written again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.operators.listing import new_objects

# Folder within the raw folder for files under way and for the lists of fetched objects.
WORK_FOLDER = "_fetched"


def raw_folder_writer(folder: str):
    """Functions (missing, store, proof) on the files of ``folder``, to be used inside tasks."""

    def opened():
        from pyarrow import fs
        return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)

    def missing(name: str) -> bool:
        from posixpath import normpath
        if name.startswith("/") or normpath(name).startswith(".."):
            raise ValueError(f"object name leads out of the folder: {name}")
        system, root = opened()
        return not system.get_file_info(f"{root}/{name}").is_file

    def store(name: str, content) -> None:
        from posixpath import dirname
        if not missing(name):
            return
        system, root = opened()
        under_way = f"{root}/{WORK_FOLDER}/under-way/{uuid.uuid4().hex}"
        for path in (under_way, f"{root}/{name}"):
            system.create_dir(dirname(path), recursive=True)
        with system.open_output_stream(under_way, compression=None) as out:
            out.write(content)
        system.move(under_way, f"{root}/{name}")

    def proof(name: str) -> tuple[int, str]:
        from hashlib import sha256
        system, root = opened()
        digest, size = sha256(), 0
        with system.open_input_stream(f"{root}/{name}", compression=None) as stored:
            while piece := stored.read(1 << 22):
                digest.update(piece)
                size += len(piece)
        return size, digest.hexdigest()

    return missing, store, proof


def land_new_objects(objects: DataFrame, contents: DataFrame, present_names: DataFrame, folder: str) -> DataFrame:
    """Store every listed object not yet present under its name in ``folder``, and list what this run fetched.

    ``objects`` is the bucket's listing, ``contents`` has object_name, last_modified and
    content of its versions. Each run adds its list to the folder's log (``_fetched``), so
    the next run fetches nothing again. An object whose content is missing is listed but
    counts as not landed. Returns object_name, size_bytes and last_modified.
    """
    spark, log = objects.sparkSession, f"{folder.rstrip('/')}/{WORK_FOLDER}/listed"
    try:
        landed = spark.read.parquet(log).where("landed").select("object_name")
        present_names = present_names.select("object_name").union(landed)
    except AnalysisException:  # the first run into this folder
        pass
    missing, store, _ = raw_folder_writer(folder)

    def stored(batches):
        import pyarrow as pa

        for batch in batches:
            for name, content in zip(batch["object_name"].to_pylist(), batch["content"]):
                if missing(name) and content.is_valid:
                    store(name, content.as_buffer())
            kept = batch.select(["object_name", "size_bytes", "last_modified"])
            yield pa.RecordBatch.from_arrays([*kept.columns, batch["content"].is_valid()], [*kept.schema.names, "landed"])

    versions = contents.select("object_name", "last_modified", "content").dropDuplicates(["object_name", "last_modified"])
    fetched = new_objects(objects, present_names).join(versions, ["object_name", "last_modified"], "left")
    run = f"{log}/run={uuid.uuid4().hex}"
    fetched.select("object_name", "size_bytes", "last_modified", "content").mapInArrow(
        stored, "object_name string, size_bytes long, last_modified timestamp_ntz, landed boolean").write.parquet(run)
    return spark.read.parquet(run).select("object_name", "size_bytes", "last_modified")


def land_contents(contents: DataFrame, present_names: DataFrame, folder: str) -> DataFrame:
    """Store the newest version of every object that the raw folder lacks, and prove each file complete.

    ``contents`` has object_name, last_modified and content of each version; objects named in
    ``present_names`` or already stored below ``folder`` are left as they are, newer versions
    included. Returns one row per file that this run landed, as read back from the folder:
    object_name, size_bytes and sha256. A second run lands nothing.

    The list of files to land is written first. If the run fails later, a repetition finds
    the files that did land and goes on with the others.
    """
    spark = contents.sparkSession
    missing, store, proof = raw_folder_writer(folder)

    def lacking(batches):
        import pyarrow as pa
        for batch in batches:
            yield batch.filter(pa.array([missing(name) for name in batch["object_name"].to_pylist()], pa.bool_()))

    def stored(batches):
        for batch in batches:
            for name, content in zip(batch["object_name"].to_pylist(), batch["content"]):
                store(name, content.as_buffer())
            yield batch.select(["object_name"])

    def proven(batches):
        import pyarrow as pa
        for batch in batches:
            proofs = [proof(name) for name in batch["object_name"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["object_name"], pa.array([size for size, _ in proofs], pa.int64()),
                 pa.array([digest for _, digest in proofs], pa.string())], ["object_name", "size_bytes", "sha256"])

    versions = contents.select("object_name", "last_modified").join(
        present_names.select("object_name"), "object_name", "left_anti")
    newest = versions.groupBy("object_name").agg(F.max("last_modified").alias("last_modified"))
    plan = f"{folder.rstrip('/')}/{WORK_FOLDER}/planned/run={uuid.uuid4().hex}"
    newest.mapInArrow(lacking, newest.schema).write.parquet(plan)
    planned = spark.read.schema(newest.schema).parquet(plan)
    (contents.join(planned, ["object_name", "last_modified"], "left_semi").select("object_name", "content")
             .mapInArrow(stored, "object_name string").write.format("noop").mode("overwrite").save())
    return planned.mapInArrow(proven, "object_name string, size_bytes bigint, sha256 string")
