"""Settings for reading and writing tables at ``s3a://`` URIs.

Credentials come from the environment, never from arguments or logs.  A
non-empty session token selects the temporary-credentials provider; otherwise
long-term keys are used with the simple provider.  The settings are plain
Spark configuration, so every reader and writer in this package works on
object storage once the session carries them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

TEMPORARY_PROVIDER = "org.apache.hadoop.fs.s3a.TemporaryAWSCredentialsProvider"
SIMPLE_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
S3A_FILESYSTEM = "org.apache.hadoop.fs.s3a.S3AFileSystem"


class MissingCredentials(ValueError):
    """Raised when the access key id or the secret key is missing."""


def s3a_options(env: Mapping[str, str], endpoint: str = "s3.amazonaws.com") -> dict:
    """Spark settings for S3A access from credentials in ``env``.

    ``env`` is a mapping such as ``os.environ`` holding ``AWS_ACCESS_KEY_ID``,
    ``AWS_SECRET_ACCESS_KEY`` and optionally ``AWS_SESSION_TOKEN``.  The result
    can be passed to ``SparkSession.builder.config(map=...)``.
    """
    key_id = env.get("AWS_ACCESS_KEY_ID") or ""
    secret = env.get("AWS_SECRET_ACCESS_KEY") or ""
    if not key_id or not secret:
        raise MissingCredentials(
            "AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY must both be set"
        )
    token = env.get("AWS_SESSION_TOKEN") or ""
    options = {
        "spark.hadoop.fs.s3a.impl": S3A_FILESYSTEM,
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": key_id,
        "spark.hadoop.fs.s3a.secret.key": secret,
        "spark.executorEnv.AWS_ACCESS_KEY_ID": key_id,
        "spark.executorEnv.AWS_SECRET_ACCESS_KEY": secret,
    }
    if token:
        options.update({
            "spark.hadoop.fs.s3a.session.token": token,
            "spark.hadoop.fs.s3a.aws.credentials.provider": TEMPORARY_PROVIDER,
            "spark.executorEnv.AWS_SESSION_TOKEN": token,
        })
    else:
        options["spark.hadoop.fs.s3a.aws.credentials.provider"] = SIMPLE_PROVIDER
    return options


def access_options(uri: str, env: Mapping[str, str]) -> dict:
    """Reader and writer options for a table at ``uri``: the S3A settings for an
    ``s3a://`` URI, nothing for other stores."""
    if not uri.lower().startswith("s3a://"):
        return {}
    prefix = "spark.hadoop."
    return {k.removeprefix(prefix): v for k, v in s3a_options(env).items() if k.startswith(prefix)}


def write_table_at(df: DataFrame, uri: str, env: Mapping[str, str]) -> None:
    """Write ``df`` as Parquet at ``uri``, replacing whatever was there."""
    df.write.mode("overwrite").options(**access_options(uri, env)).parquet(uri)


def read_table_at(spark: SparkSession, uri: str, env: Mapping[str, str]) -> DataFrame:
    """Read the Parquet table at ``uri``."""
    return spark.read.options(**access_options(uri, env)).parquet(uri)


def redacted(options: Mapping[str, str]) -> dict:
    """A copy of ``options`` safe to log: secrets and tokens are masked."""
    secret_keys = ("access.key", "secret.key", "session.token", "AWS_")
    return {
        k: ("***" if any(s in k for s in secret_keys) else v)
        for k, v in options.items()
    }


def configure_s3a(builder, env: Mapping[str, str], endpoint: str = "s3.amazonaws.com"):
    """Apply :func:`s3a_options` to a ``SparkSession.builder`` and return it."""
    for key, value in s3a_options(env, endpoint).items():
        builder = builder.config(key, value)
    return builder
