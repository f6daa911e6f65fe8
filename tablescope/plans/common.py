"""Helpers shared by the named jobs: opening table sets and result folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tablescope import __version__
from tablescope.operators.keys import constraints_of
from tablescope.session import path_join, shared_dir
from tablescope.sources.tables import SHOP_CATALOG, SHOP_SCHEMA, SHOP_TABLES, read_table, read_tables


def shop(spark: SparkSession, folder: str, names=SHOP_TABLES) -> dict[str, DataFrame]:
    return read_tables(spark, folder, names)


def shop_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys of the shop schema."""
    return constraints_of(read_table(spark, folder, "key_constraints"), SHOP_CATALOG, SHOP_SCHEMA)


def result_dir(spark: SparkSession, job: str, folder: str | None) -> str:
    """Folder in the shared checkpoint area for a job's written results over ``folder``.

    The library version is part of the path, so a newer version never resumes from
    progress or sinks that an older one wrote in another layout.
    """
    digest = hashlib.sha1((folder or "").rstrip("/").encode("utf-8")).hexdigest()[:12]
    return path_join(shared_dir(spark), "tablescope", __version__, job, digest)


def fresh_dir(base: str) -> str:
    """A new, uniquely named folder under ``base`` for one run's written result.

    Results are never written over an existing path, so no earlier output is removed.
    """
    return path_join(base, uuid.uuid4().hex)
