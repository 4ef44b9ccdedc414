"""Helpers of the training-data operators: word patterns, ASCII case, files in the shared folder."""

from __future__ import annotations

import posixpath
import string
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that other scripts keep their spelling."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for an empty text."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row.

    The optimizer may copy a column's expression into a lambda that refers to it,
    which then runs it for every element; a lambda's own argument is safe.
    """
    return F.transform(F.array(value), use)[0]


def open_folder(uri: str):
    """A pyarrow file system and the path in it for a folder that all machines share."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)
    return system, path


def new_file(folder: str, suffix: str) -> str:
    """A file name no other task attempt uses; readers go by the list of finished files."""
    return posixpath.join(folder, f"{uuid.uuid4().hex}{suffix}")
