"""Build small statement-file frames for tests."""

from __future__ import annotations

import datetime as dt

from cardflow.schemas import STATEMENT_FILES

BASE_TIME = dt.datetime(2025, 1, 1)


def files_frame(spark, files):
    """``files``: list of (name, content bytes or str, optional modification time)."""
    rows = []
    for i, item in enumerate(files):
        name, content = item[0], item[1]
        mtime = item[2] if len(item) > 2 else BASE_TIME + dt.timedelta(days=i)
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((f"file:/landing/{name}", mtime, len(data), bytearray(data)))
    return spark.createDataFrame(rows, STATEMENT_FILES)
