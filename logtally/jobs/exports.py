"""Export the log for downstream use, either pseudonymized or sampled by visitor."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from logtally.functions import addresses
from logtally.sources.tables import write_table

# HMAC block size for SHA-256, and the inner and outer pads (RFC 2104).
_BLOCK_SIZE = 64
_HMAC_PADS = {"inner": 0x36, "outer": 0x5C}


def pseudonym(spark: SparkSession, identifier: Column, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``identifier`` keyed with ``secret``, computed inside the JVM.

    The key is sent to the executors as a one-row table rather than as a literal, which keeps it out
    of query plans and therefore out of Spark's logs.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_SIZE else key).ljust(
        _BLOCK_SIZE, b"\0"
    )
    keys_df = spark.createDataFrame(
        pa.table(
            {
                pad_name: [bytes(byte ^ pad for byte in key)]
                for pad_name, pad in _HMAC_PADS.items()
            }
        )
    )

    def hash_with_key(pad_name: str, message: Column) -> Column:
        return sha2(concat(keys_df.select(pad_name).scalar(), message), 256)

    return hash_with_key(
        "outer", unhex(hash_with_key("inner", identifier.cast("binary")))
    )


def export_pseudonymized(records: DataFrame, folder: str, secret: str) -> DataFrame:
    """Write the records with visitors pseudonymized and query strings removed, and return the written table.

    Pseudonyms are deterministic, so visitor reports on the export have the same counts as on the original.
    """
    masked_df = records.select(
        "line_id",
        pseudonym(records.sparkSession, col("visitor"), secret).alias("pseudonym"),
        "date",
        "method",
        addresses.path_of(col("url")).alias("path"),
        "response_code",
    )
    return write_table(masked_df, folder)


def export_sample(
    records: DataFrame, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write all records for a ``fraction`` of the visitors, and return the written table.

    Sampling hashes only the visitor and the seed, so it is stable across runs and time periods,
    and per-visitor metrics are preserved.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "visitor"), 11) / float(
        1 << 53
    )
    return write_table(records.filter(uniform_hash < fraction), folder)
