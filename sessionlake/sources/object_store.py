"""Settings that point every reader and writer at an S3-compatible store."""

from __future__ import annotations


def object_store_options(endpoint: str, access_key: str | None = None, secret_key: str | None = None,
                         path_style: bool = True, ssl: bool = False) -> dict:
    """``spark.hadoop.fs.s3a.*`` settings for a session builder.

    Paths then take the ``s3a://bucket/...`` form; credentials may also come
    from the cluster's own provider chain when left out.
    """
    opts = {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
    if access_key is not None:
        opts["spark.hadoop.fs.s3a.access.key"] = access_key
    if secret_key is not None:
        opts["spark.hadoop.fs.s3a.secret.key"] = secret_key
    return opts
