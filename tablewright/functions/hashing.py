"""Fingerprints, surrogate keys and digests."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.names import column

KEY_SEPARATOR = "|"

_DIGEST_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION digest(algorithm STRING, content STRING) RETURNS STRING
RETURN CASE lower(algorithm)
    WHEN 'md5' THEN md5(content)
    WHEN 'sha1' THEN sha1(content)
    WHEN 'sha224' THEN sha2(content, 224)
    WHEN 'sha256' THEN sha2(content, 256)
    WHEN 'sha384' THEN sha2(content, 384)
    WHEN 'sha512' THEN sha2(content, 512)
    ELSE hashlib_digest(lower(algorithm), CAST(content AS BINARY))
END
"""


def fingerprint(value: str | Column) -> Column:
    """Return the MD5 hex digest of a value cast to string, or null for null input."""
    return F.md5(column(value).cast("string"))


def surrogate_key(*values: str | Column) -> Column:
    """Return the MD5 hex digest of the pipe-delimited values, treating nulls as empty strings."""
    parts = [F.coalesce(column(value).cast("string"), F.lit("")) for value in values]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def register_digest(spark: SparkSession) -> None:
    """Register the SQL function ``digest(algorithm, text)`` for all ``hashlib`` algorithms.

    With a literal algorithm name the optimizer prunes the other branches, so MD5, SHA-1 and SHA-2
    run entirely in the JVM. The others use an Arrow UDF. An unknown algorithm fails the query.
    """

    @F.arrow_udf("string")
    def hashlib_digest(algorithms: pa.Array, contents: pa.Array) -> pa.Array:
        base_hashers = {
            algorithm: hashlib.new(algorithm)
            for algorithm in algorithms.unique().to_pylist()
        }

        def hex_digest(algorithm: str, content: bytes | None) -> str | None:
            if content is None:
                return None
            hasher = base_hashers[algorithm].copy()
            hasher.update(content)
            return hasher.hexdigest()

        return pa.array(
            map(hex_digest, algorithms.to_pylist(), contents.to_pylist()), pa.string()
        )

    if not spark.catalog.functionExists("digest"):
        spark.udf.register("hashlib_digest", hashlib_digest)
        spark.sql(_DIGEST_FUNCTION)
