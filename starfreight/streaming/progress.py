"""Where a stream keeps its progress between runs.

A source keeps one progress folder while its files only grow in number, so a new
file is read alone.  If a file that was read before has changed or is gone, the
results no longer follow from the source, and the stream starts in a new folder.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import SparkSession

from starfreight.config import shared_dir
from starfreight.sources.storage import LAYOUT_VERSION, list_dirs, list_files, new_version, publish_text, read_text


def progress_dir(spark: SparkSession, source: str, name: str, lookups: tuple[str, ...] = ()) -> str:
    """The folder in which job ``name`` over the files of ``source`` goes on.

    It also starts afresh when a file of one of the ``lookups`` has changed.
    """
    files = {path: state for s in (source, *lookups) for path, state in list_files(spark, s).items()}
    key = hashlib.sha1(f"{LAYOUT_VERSION}|{source}|{name}".encode()).hexdigest()[:16]
    root = f"{shared_dir(spark)}/streams/{name}-{key}"
    for run in reversed(list_dirs(spark, root)):
        seen = sorted(f for f in list_files(spark, f"{root}/{run}/seen") if f.endswith(".json"))
        if not seen:
            continue
        known = json.loads(read_text(spark, seen[-1]))
        if all(files.get(path) == state for path, state in known.items()):
            break
        run = new_version()
        known = {}
        break
    else:
        run, known = new_version(), {}
    if known != files:
        publish_text(spark, f"{root}/{run}/seen/{new_version()}.json", json.dumps(files, sort_keys=True))
    return f"{root}/{run}"
