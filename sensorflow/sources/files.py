"""Gateway drops: JSON-lines files, one reading per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_reading_files(spark: SparkSession, folder: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """Lines of the `*.jsonl` files under `folder` as (file_path, value).

    Lines are read as text and decoded later against the fixed reading
    schema, with no inference. As a stream, each file is taken once per
    checkpoint, including a second copy dropped under another name.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl")
    if stream and max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value"))
