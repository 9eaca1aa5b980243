import pytest

from editlake.config import Settings
from editlake.session import build_session_options


def test_only_lake_path_is_required():
    settings = Settings.from_environment({"LAKE_PATH": "s3a://bucket/"})
    assert settings.paths.bronze == "s3a://bucket/bronze"
    assert (
        settings.trigger_seconds,
        settings.refresh_seconds,
        settings.starting_offsets,
    ) == (10, 15, "latest")
    assert (settings.brokers, settings.object_store) == (None, None)
    assert build_session_options(settings)["spark.ui.enabled"] == "false"


def test_paths_can_be_overridden_individually():
    paths = Settings.from_environment(
        {"LAKE_PATH": "/lake", "GOLD_TOP_PATH": "/top", "CHECKPOINT_PATH": "/ck"}
    ).paths
    assert (paths.gold_articles, paths.checkpoints, paths.gold_servers) == (
        "/top",
        "/ck",
        "/lake/gold/servers",
    )


@pytest.mark.parametrize(
    "environment", [{}, {"LAKE_PATH": "/lake", "FEED_FORMAT": "csv"}]
)
def test_rejects_invalid_settings(environment):
    with pytest.raises(ValueError):
        Settings.from_environment(environment)


def test_object_store_settings_configure_session_and_repr_omits_secret():
    # These are dummy credentials.
    s3_env = {
        "S3_ENDPOINT": "http://store.example:9000",
        "S3_ACCESS_KEY": "someone",
        "S3_SECRET_KEY": "not-a-secret",
    }
    settings = Settings.from_environment({"LAKE_PATH": "s3a://bucket", **s3_env})
    options = {
        name.removeprefix("spark.hadoop.fs.s3a."): value
        for name, value in build_session_options(settings).items()
    }
    expected = {
        "endpoint": "http://store.example:9000",
        "access.key": "someone",
        "secret.key": "not-a-secret",
        "path.style.access": "true",
        "connection.ssl.enabled": "false",
    }
    assert expected.items() <= options.items()
    assert "not-a-secret" not in repr(settings)
