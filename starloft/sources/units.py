"""Atomic transactions across multiple tables."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from starloft.sources.files import Folder, Journal


@dataclass
class Transaction:
    """Pending versions keyed by journal path, and listeners called with the error on failure or None on success."""

    versions: dict[str, dict] = field(default_factory=dict)
    listeners: list[Callable[[Exception | None], None]] = field(default_factory=list)


active_transaction: ContextVar[Transaction | None] = ContextVar(
    "open_unit", default=None
)


@contextmanager
def all_or_nothing(spark: SparkSession, marker_folder: str) -> Iterator[None]:
    """Run the block in a transaction, whose commits are visible only inside it until it exits successfully.

    On success, each version file is written with a reference to a commit marker. Readers ignore these versions until
    the marker exists, so creating it publishes them atomically. A nested transaction joins the outer one.
    """
    if active_transaction.get():
        yield
        return
    transaction = Transaction()
    marker_name = uuid.uuid4().hex
    token = active_transaction.set(transaction)
    try:
        yield
        for journal_path, version in transaction.versions.items():
            marker_path = posixpath.relpath(
                f"{marker_folder}/{marker_name}", journal_path
            )
            Journal(spark, journal_path).add(version["number"], version, marker_path)
        Folder(spark, marker_folder).create_text(marker_name, "")
    except Exception as error:
        for listener in transaction.listeners:
            listener(error)
        raise
    finally:
        active_transaction.reset(token)
    for listener in transaction.listeners:
        listener(None)
