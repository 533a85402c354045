"""Document-collection jobs over ``users`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import collections as plan
from tessera.session import run_folder
from tessera.sources.files import bytes_per_folder
from tessera.sources.files import file_inventory as list_files
from tessera.sources.sinks import json_lines_export, json_lines_import, sink_if_absent
from tessera.sources.tables import USERS, read_table


def _u(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "users")


def count_adult_users(spark: SparkSession, root: str) -> DataFrame:
    return plan.count_adult_users(_u(spark, root))


def top_cities_adults(spark: SparkSession, root: str) -> DataFrame:
    return plan.top_cities_adults(_u(spark, root))


def find_first_user(spark: SparkSession, root: str) -> DataFrame:
    return plan.find_first_user(_u(spark, root))


def users_email_regex(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_email_regex(_u(spark, root))


def oldest_users(spark: SparkSession, root: str) -> DataFrame:
    return plan.oldest_users(_u(spark, root))


def users_insert_docs(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_insert_docs(_u(spark, root))


def user_update_one(spark: SparkSession, root: str) -> DataFrame:
    return plan.user_update_one(_u(spark, root))


def users_update_many(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_update_many(_u(spark, root))


def users_increment_age(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_increment_age(_u(spark, root))


def users_push_hobby(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_push_hobby(_u(spark, root))


def user_delete_one(spark: SparkSession, root: str) -> DataFrame:
    return plan.user_delete_one(_u(spark, root))


def users_delete_many(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_delete_many(_u(spark, root))


def users_unwind_addresses(spark: SparkSession, root: str) -> DataFrame:
    return plan.users_unwind_addresses(_u(spark, root))


def user_facets(spark: SparkSession, root: str) -> DataFrame:
    return plan.user_facets(_u(spark, root))


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return plan.duplicate_emails(_u(spark, root))


def user_wishlist_products(spark: SparkSession, root: str) -> DataFrame:
    return plan.user_wishlist_products(_u(spark, root), read_table(spark, root, "products"))


def users_json_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the users as one JSON document per line, then import the export
    under the collection's declared schema."""
    target = out or run_folder(spark, "users_json") + "/users"
    json_lines_export(_u(spark, root), target)
    return json_lines_import(spark, target, USERS)


def users_snapshot_if_absent(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the users to a target only when it does not exist yet. A second
    attempt, with a changed collection, leaves the first snapshot untouched;
    the snapshot is returned as stored."""
    target = out or run_folder(spark, "users_snapshot") + "/users"
    users = _u(spark, root)
    sink_if_absent(users, target)
    sink_if_absent(plan.users_update_many(users), target)
    return spark.read.schema(USERS).parquet(target)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the table folder with its size and modification time,
    plus the total bytes and file count of its folder."""
    files = list_files(spark, root)
    folders = bytes_per_folder(files).withColumnRenamed("bytes", "folder_bytes").withColumnRenamed("files", "folder_files")
    return files.join(folders, "folder", "left").select(
        "path", "name", "size", "modified", "folder", "folder_bytes", "folder_files"
    ).orderBy(F.col("path"))
