"""Data roots on a local file system or an S3-compatible object store.

Every source and sink takes a root path; this module normalises such roots and
produces the Hadoop ``s3a`` settings for an object store.  Access itself is
Hadoop's file system layer.
"""

from __future__ import annotations

import os
from collections.abc import Mapping


def data_root(path: str) -> str:
    """``~`` expanded, trailing slashes removed, ``s3://`` mapped to Hadoop's ``s3a://``."""
    root = path.strip()
    if root.startswith("s3://"):
        root = "s3a://" + root[len("s3://") :]
    elif "://" not in root:
        root = os.path.expanduser(root)
    return root.rstrip("/") or "/"


def settings_from_environment(environment: Mapping[str, str]) -> dict[str, str]:
    """``s3a_settings`` from the variables that S3 tools share: ``AWS_ENDPOINT_URL`` (a plain
    ``http://`` endpoint turns TLS off and path-style access on) and ``AWS_REGION``."""
    endpoint = environment.get("AWS_ENDPOINT_URL")
    plain = bool(endpoint) and endpoint.startswith("http://")
    return s3a_settings(endpoint, path_style=bool(endpoint), ssl=not plain, region=environment.get("AWS_REGION"))


def s3a_settings(
    endpoint: str | None = None,
    path_style: bool = False,
    ssl: bool = True,
    region: str | None = None,
) -> dict[str, str]:
    """Spark settings for an S3-compatible store (credentials come from the usual
    Hadoop credential providers, not from here)."""
    settings = {
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
    }
    if endpoint:
        settings["spark.hadoop.fs.s3a.endpoint"] = endpoint
    if region:
        settings["spark.hadoop.fs.s3a.endpoint.region"] = region
    return settings
