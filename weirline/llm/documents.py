"""Column expressions for sanitizing text and building document keys, even for malformed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def digest(text: Column) -> Column:
    """Return a 16-byte hash of ``text``. An 8-byte hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def text_key() -> Column:
    """Return ``text_key``, a content hash shared by exact duplicates."""
    return digest(F.coalesce("text", F.lit(""))).alias("text_key")


def row_key() -> Column:
    """Return ``row_key``, a join key of id and text hash that is safe for null or duplicate ids."""
    return F.struct("doc_id", text_key()).alias("row_key")


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``row_key`` with all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key(), F.struct("*").alias("row"))
