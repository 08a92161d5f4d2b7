"""Give Python tasks access to the file systems that Spark is configured for.

Python tasks cannot access Hadoop's file system classes, so they use Arrow's. Arrow does not read the Spark session
configuration, so it would miss any endpoint, key or name service set only through ``spark.hadoop.*``.
"""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from fundflow import filesystem

# Maps Hadoop S3A config keys (without their prefix) to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def open_store(spark: SparkSession, path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return an Arrow file system for ``path`` that can be serialized to tasks, and the path within it.

    S3 and HDFS use the session's settings. Other file systems use Arrow's default credential lookup.
    """
    uri = filesystem.qualify_path(spark, path)
    scheme, _, location = uri.partition("://")
    authority, _, relative_path = location.partition("/")
    if scheme in ("s3", "s3a"):
        options = get_s3_options(spark, authority)
        if not options.keys() & {"region", "endpoint_override"}:
            options["region"] = pyarrow.fs.resolve_s3_region(authority)
        return pyarrow.fs.S3FileSystem(**options), location
    if scheme == "hdfs":
        return (
            pyarrow.fs.HadoopFileSystem(
                f"hdfs://{authority}", 0, extra_conf=get_hdfs_settings(spark)
            ),
            f"/{relative_path}",
        )
    return pyarrow.fs.FileSystem.from_uri(quote(uri, safe="/:@"))


def can_open(spark: SparkSession, directory: str) -> bool:
    """Return whether Arrow can find ``directory``. It may not support the scheme, or lack a library or credentials."""
    try:
        arrow_fs, path = open_store(spark, directory)
        return arrow_fs.get_file_info(path).type == pyarrow.fs.FileType.Directory
    except (OSError, pyarrow.ArrowException):
        return False


def get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    """Convert the session's S3A settings to Arrow options.

    Settings specific to ``bucket`` take precedence, and Hadoop credential providers are also consulted.
    """
    hadoop_conf = _get_hadoop_conf(spark)

    def get_setting(name: str) -> str:
        candidates = (
            hadoop_conf.getPassword(prefix + name)
            for prefix in (f"fs.s3a.bucket.{bucket}.", "fs.s3a.")
        )
        return "".join(next(filter(None, candidates), "")).strip()

    options = {
        option: value
        for name, option in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    return options | {
        "scheme": (
            "http"
            if get_setting("connection.ssl.enabled").lower() == "false"
            else "https"
        )
    }


def get_hdfs_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's HDFS client settings, including the NameNodes for each name service."""
    return {
        f"dfs.{name}": value
        for name, value in _get_hadoop_conf(spark).getPropsWithPrefix("dfs.").items()
    }


def _get_hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()
