"""Storage settings: TLS flag spellings and the S3A option names."""

from __future__ import annotations

import pytest

from sensorlake.sources.storage import lake_root, s3a_options, tls_enabled


@pytest.mark.parametrize("flag", ["TRUE", " 1 ", "yes", "On", True])
def test_tls_true(flag):
    assert tls_enabled(flag)


@pytest.mark.parametrize("flag", ["false", "0", "no", "", None, "off", "enabled"])
def test_tls_false(flag):
    assert not tls_enabled(flag)


def test_s3a_options():
    # Made-up endpoint and credentials for the test.
    o = s3a_options("minio.local:9000", "test-access", "test-secret", use_ssl="YES")
    assert o["fs.s3a.connection.ssl.enabled"] == "true"
    assert o["fs.s3a.path.style.access"] == "true"
    assert o["fs.s3a.endpoint"] == "minio.local:9000"
    assert lake_root("prod", "/processed/") == "s3a://prod/processed"
