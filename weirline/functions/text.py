"""Text functions with no built-in Spark equivalent."""

import codecs
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

_CHARSET_PARAMETER = r"""(?i);\s*charset\s*=\s*["']?\s*([^\s;"']+)"""
# Allowlist of Python codecs that are character sets. Excludes codecs such as idna and undefined.
_CHARSETS = re.compile(
    r"ascii|hz|johab|utf-(7|8|16|32)(-[bl]e)?|cp\d+"
    r"|(iso|koi8|mac-|shift_jis|euc_|gb|big5|tis-|hp-).*"
)


def decode_body(body: Column, content_type: Column) -> Column:
    """Decode a body using its declared charset, falling back to UTF-8 if missing or unknown.

    Returns null if the bytes are invalid in that charset. Spark's ``decode`` supports only a few
    charsets and fails the whole job on invalid bytes.
    """
    charset = F.regexp_extract(content_type, _CHARSET_PARAMETER, 1)
    return F.arrow_udf(_decode_bodies, StringType())(body, charset)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and extra spaces so that spelling variants match."""
    folded = F.arrow_udf(_fold_case_and_accents, StringType())(name)
    return F.regexp_replace(F.trim(folded), " +", " ")


def _decode_bodies(bodies: pa.Array, charsets: pa.Array) -> pa.Array:
    return pa.array(map(_decode, bodies.to_pylist(), charsets.to_pylist()), pa.string())


def _decode(body: bytes | None, charset: str | None) -> bytes | None:
    """Transcode the body to UTF-8, or return None if it is missing or invalid."""
    if body is None:
        return None
    try:
        return body.decode(_resolve_codec(charset or "")).encode()
    except UnicodeError:
        return None


def _resolve_codec(charset: str) -> str:
    try:
        name = codecs.lookup(charset).name
    except (LookupError, ValueError):
        return "utf-8"
    return name if _CHARSETS.fullmatch(name) else "utf-8"


def _fold_case_and_accents(names: pa.Array) -> pa.Array:
    def normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name)
        return "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        ).lower()

    return pa.array(
        [name and normalize(name) for name in names.to_pylist()], pa.string()
    )
