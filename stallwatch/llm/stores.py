"""Resolve Spark file URIs to PyArrow filesystems for use inside executor tasks."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a shared mount, HDFS, S3, GCS or Azure URI."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))
