"""Token counts of the documents in flat token files, which hold ids alone, without any index.

Each block of a file is searched for the end-of-document id on its own; a scan
over the blocks' counts then tells where the document that a block begins in
began, and which number it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockcover.llm.storage import stage

BLOCK_TOKENS = 1 << 20


def _searched(end_id: int, kind: str, size: int):
    def run(batches):
        for batch in batches:
            for path, start, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(length, start), dtype=kind)
                ends = np.flatnonzero(ids == end_id) + start // size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([start // size]), pa.array([start // size + len(ids)]), pa.array([ends], pa.list_(pa.int64()))],
                    names=["file", "start", "stop", "ends"])

    return run


def token_counts(spark: SparkSession, folder: str, end_id: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, start, n_tokens)`` for each document of the ``*.tokens`` files in ``folder``.

    ``kind`` is the ids' numpy type.  Documents are numbered from 0 in each file
    and ``n_tokens`` leaves out the end id, so two ends in a row are an empty
    document.  Tokens after the last end are a document of their own.  Empty
    files have none.
    """
    size = np.dtype(kind).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
             .select("path", (F.col("length") - F.col("length") % size).alias("length")).where("length > 0"))
    step = block_tokens * size
    blocks = (files.select("path", "length", F.explode(F.expr(f"sequence(0L, (length - 1) div {step})")).alias("block"))
              .select("path", (F.col("block") * step).alias("start"), F.least(F.lit(step), F.col("length") - F.col("block") * step).alias("size")))
    found = blocks.repartition("path", "start").mapInArrow(
        _searched(end_id, kind, size), "file string, start long, stop long, ends array<long>")
    found = stage(found)
    # The scan: what the blocks before this one say about its first document.  It reads two numbers of each block.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.select("file", "start", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("end")).select(
        "file", "start", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("number"),
        F.coalesce(F.max("end").over(before) + 1, F.lit(0)).alias("began"),
        F.lead("start").over(Window.partitionBy("file").orderBy("start")).isNull().alias("last"))
    scanned = found.join(blocks, ["file", "start"])
    stops = F.expr("""if(last and coalesce(try_element_at(ends, -1), began - 1) + 1 < stop, concat(ends, array(stop)), ends)""")
    return (scanned.withColumn("stops", stops)
            .select("file", "number", "began", "stops", F.posexplode("stops").alias("at", "stop"))
            .withColumn("start", F.expr("if(at = 0, began, stops[at - 1] + 1)"))
            .select("file", (F.col("number") + F.col("at")).alias("document"), "start", (F.col("stop") - F.col("start")).alias("n_tokens")))
