"""Write large numbers of small text files to a directory that is mounted on every node.

Without its native library, Hadoop's local file system spawns a process to set the permissions of
each directory, file and checksum. That takes far longer than writing a small file, so these tasks
bypass Hadoop and write their files directly.
"""

import os
from collections.abc import Iterable, Sequence
from itertools import groupby
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row

from millrace.files import unique_token


def write_line_files(
    df: DataFrame, path: str, line_col: str, partition_col: str, files_by: Sequence[str]
) -> None:
    """Write ``line_col`` to ``<path>/<partition_col>=*/part-<task>/<files_by>=*.txt``.

    ``df`` must already be partitioned by ``files_by``. Each task writes to a hidden staging
    directory and renames it on completion, so failed or retried attempts add no duplicate lines.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        staging_dir = f"_draft-{unique_token()}"
        part_dir = f"part-{TaskContext.get().partitionId():05d}"
        output_dirs = set()
        for (partition_value, *file_values), file_rows in groupby(
            rows, lambda row: row[:-1]
        ):
            if (
                output_dir := f"{path}/{_format_partition_name(partition_col, partition_value)}"
            ) not in output_dirs:
                os.makedirs(f"{output_dir}/{staging_dir}")
                output_dirs.add(output_dir)
            file_name = ",".join(map(_format_partition_name, files_by, file_values))
            with open(f"{output_dir}/{staging_dir}/{file_name}.txt", "wb") as file:
                file.writelines(f"{text or ''}\n".encode() for *_, text in file_rows)
        for output_dir in output_dirs:
            if not os.path.exists(f"{output_dir}/{part_dir}"):
                os.rename(f"{output_dir}/{staging_dir}", f"{output_dir}/{part_dir}")

    sort_cols = [partition_col, *files_by]
    df.select(*sort_cols, line_col).sortWithinPartitions(sort_cols).foreachPartition(
        write_partition
    )


def _format_partition_name(name: str, value: object) -> str:
    return f"{name}={quote(str(value), safe='')}"
