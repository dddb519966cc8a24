"""Content digests in the format used by web archives."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, lpad, sha1, substring, translate

from crawlframe.functions.once import let

# The base-32 alphabet that ``conv`` outputs, and the corresponding RFC 4648 alphabet.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the base32-encoded SHA-1 of a binary column, prefixed with ``sha1:``."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hexadecimal digits are 40 bits, which is exactly eight base32 digits.
        groups = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in (1, 11, 21, 31)
        ]
        return translate(
            concat(*[lpad(group, 8, "0") for group in groups]),
            _CONV_DIGITS,
            _BASE32_DIGITS,
        )

    return concat(lit("sha1:"), let(sha1(payload), hex_to_base32))
