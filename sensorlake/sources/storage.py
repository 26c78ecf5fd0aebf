"""Settings for S3-compatible object storage (for example a self-hosted store) behind the
lake's ``s3a://`` roots. Secrets are only ever placed in the session's Hadoop settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spellings of a true TLS flag (trimmed, any case).
TRUE_WORDS = ("true", "1", "yes", "on")


def tls_enabled(flag: str | bool | None) -> bool:
    """Whether a TLS setting means 'on'."""
    if isinstance(flag, bool):
        return flag
    return str(flag or "").strip().lower() in TRUE_WORDS


def s3a_options(
    endpoint: str,
    access_key: str,
    secret_key: str,
    region: str = "us-east-1",
    path_style: bool = True,
    use_ssl: str | bool | None = "false",
) -> dict[str, str]:
    """Hadoop S3A settings for an endpoint; apply with :func:`configure_s3a`."""
    return {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.endpoint.region": region,
        "fs.s3a.path.style.access": str(bool(path_style)).lower(),
        "fs.s3a.connection.ssl.enabled": str(tls_enabled(use_ssl)).lower(),
        "fs.s3a.access.key": access_key,
        "fs.s3a.secret.key": secret_key,
    }


def configure_s3a(spark: SparkSession, options: dict[str, str]) -> None:
    """Set the S3A options on the session's Hadoop configuration."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in options.items():
        conf.set(k, v)


def lake_root(bucket: str, prefix: str = "") -> str:
    """``s3a://bucket/prefix`` root for the raw and processed layers."""
    return f"s3a://{bucket}/{prefix.strip('/')}".rstrip("/")
