"""Task configs as files: one JSON document per task, where the task's run reads it."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from rtspark.session import ship_package
from rtspark.sources.exclusion_files import write_file


def file_name(text: str) -> str:
    """An id as one path segment, whatever characters it holds."""
    return text.replace("/", "%2F") if text.strip(".") else text.replace(".", "%2E")


def write_configs(configs: DataFrame, root: str) -> int:
    """Write each row's config to ``job_id/task_id.json`` below ``root``; a retried task writes
    the same files again. Returns the number of files."""
    def write(batches):
        for rows in batches:
            for job, task, text in zip(rows["job_id"], rows["task_id"], rows["config"], strict=True):
                write_file(root, f"{file_name(job)}/{file_name(task)}.json", text)
            yield pd.DataFrame({"files": [len(rows)]})

    ship_package(configs.sparkSession)
    counts = configs.select("job_id", "task_id", "config").mapInPandas(write, "files long")
    return counts.groupBy().sum("files").first()[0] or 0
