"""Tables that several jobs need, built once and kept while their input files stay the same."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import SparkSession

from quarry import session
from quarry.sources.tables import child_names, create_mark, file_versions, path_exists


@lru_cache(maxsize=1)
def _library_version() -> str:
    """A digest of this library's modules, so that tables built by other rules aren't taken."""
    top = os.path.dirname(session.__file__)
    digest = hashlib.sha256()
    for folder, folders, files in os.walk(top):
        folders.sort()
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as f:
                digest.update(f.read())
    return digest.hexdigest()


def built_once(spark: SparkSession, name: str, inputs: list[str], build: Callable[[str], object]) -> str:
    """The folder in which ``build`` put its tables for these input files as they are now.

    A changed, added or removed file leads to a new folder. Two jobs that build at the same
    time both succeed, and later ones read what the first of them by name wrote.
    """
    root = session.checkpoint_root(spark)
    facts = [_library_version(), *[str(v) for path in inputs for v in file_versions(spark, path)]]
    marks = f"{root}/stored/{name}/{hashlib.sha256(chr(10).join(facts).encode()).hexdigest()[:32]}"
    for folder in sorted(child_names(spark, marks)):
        if path_exists(spark, f"{root}/{folder}"):
            return f"{root}/{folder}"
    folder = session.scratch_path(spark, name)
    build(folder)
    create_mark(spark, f"{marks}/{os.path.basename(folder)}")
    return folder
