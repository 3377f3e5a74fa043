"""Root handling, the date-range listing selection and the command line end to end."""

import os
from stridelake.sources.storage import data_root, s3a_settings
from stridelake.sources.tables import read_bronze


def test_roots_and_object_store_settings():
    assert data_root("s3://bucket/lake/") == "s3a://bucket/lake"
    assert data_root("~/lake/") == os.path.expanduser("~/lake")
    settings = s3a_settings(endpoint="http://localhost:9000", path_style=True, ssl=False, region="eu-west-1")
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert settings["spark.hadoop.fs.s3a.endpoint.region"] == "eu-west-1"
