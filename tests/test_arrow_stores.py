"""Test that Arrow file systems are configured from the Spark session. All hosts and credentials are fake."""

from __future__ import annotations

from fundflow.sources.arrow_stores import get_hdfs_settings, open_store, get_s3_options


def create_session(spark, settings: dict[str, str]):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def test_bucket_settings_override_global_settings(spark):
    global_settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.secret.key": "not-a-secret",
        "fs.s3a.endpoint": "store.invalid",
    }
    bucket_settings = {
        "fs.s3a.bucket.pages.access.key": "own",
        "fs.s3a.bucket.pages.connection.ssl.enabled": "false",
    }
    session = create_session(spark, global_settings | bucket_settings)
    shared_options = {
        "secret_key": "not-a-secret",
        "endpoint_override": "store.invalid",
    }
    assert get_s3_options(session, "pages") == shared_options | {
        "access_key": "own",
        "scheme": "http",
    }
    assert get_s3_options(session, "other") == shared_options | {
        "access_key": "general",
        "scheme": "https",
    }


def test_propagates_hdfs_nameservice_settings(spark):
    settings = {
        "dfs.nameservices": "lake",
        "dfs.namenode.rpc-address.lake.first": "first.invalid:8020",
    }
    assert (
        settings.items() <= get_hdfs_settings(create_session(spark, settings)).items()
    )


def test_local_path_supports_reserved_uri_characters(spark, tmp_path):
    filesystem, path = open_store(spark, str(tmp_path / "50% of #1"))
    filesystem.create_dir(path)
    assert (tmp_path / "50% of #1").is_dir()
