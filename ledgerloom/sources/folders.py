"""What request folders hold at this moment, on any file system that Arrow can open."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from ledgerloom.operators.shipping import ship_by_value


def list_folders(folders: DataFrame, before_look: Callable[[tuple], None] | None = None) -> DataFrame:
    """The ``.json`` files that lie directly in each folder, with their content as text.

    ``folders`` has ``inbox`` (its name), ``folder`` (where it is) and ``poll_id``
    (the number of this look). A folder without such files gives one row whose
    ``path`` is NULL, so that files that are gone are noticed. A file that is
    removed while it is read counts as gone.

    There may be many looks at a folder. One task takes all those at an inbox, by
    ``poll_id``, and calls ``before_look`` with the row of ``folders`` ahead of each,
    for example to wait until it is due.
    """

    def files(inbox: str, folder: str, poll_id: int) -> Iterator[tuple]:
        system, place = FileSystem.from_uri(folder)
        for info in system.get_file_info(FileSelector(place)):
            if info.type == FileType.File and info.base_name.endswith(".json"):
                try:
                    with system.open_input_stream(info.path, compression=None) as file:
                        text = file.read().decode(errors="replace")
                except FileNotFoundError:
                    continue
                yield inbox, poll_id, f"{inbox}/{info.base_name}", info.mtime_ns // 1000, text

    def listed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                if before_look:
                    before_look(row)
                found = list(files(row.inbox, row.folder, row.poll_id)) or [(row.inbox, row.poll_id, None, None, None)]
                yield pd.DataFrame(found, columns=["inbox", "poll_id", "path", "micros", "content"]).astype({"micros": "Int64"})

    tasks = folders.sparkSession.sparkContext.defaultParallelism
    rows = folders.repartition(tasks, "inbox").sortWithinPartitions("poll_id", "inbox").mapInPandas(
        listed, "inbox string, poll_id bigint, path string, micros bigint, content string"
    )
    return rows.selectExpr("inbox", "poll_id", "path", "timestamp_micros(micros) AS modified_at", "content")


ship_by_value(__name__)
