"""Readers and small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import shared_dir, ship_package, table_path

# A-Z to a-z; every other byte stays, so text in any alphabet is left alone.
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

# Letters and digits of ASCII in lower case, and all other characters; the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text without punctuation; none for null."""
    return (text or b"").translate(_WORD_BYTES).split()


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_workers(spark: SparkSession) -> SparkSession:
    """Make the package importable on the executors and the checkpoint folder known."""
    shared_dir(spark)
    ship_package(spark)
    return spark


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
