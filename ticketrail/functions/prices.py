"""Encode and decode prices in the CDC wire format: cents as a base64 big-endian two's-complement integer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketrail.schemas import MONEY

# Redundant leading sign-extension bytes, in hex.
_SIGN_PADDING = r"\A(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))"
_NEGATIVE = r"\A(?=[89A-F])"
# Any decimal(10,2) fits in five bytes, preceded by zeros or by the sign extension of a negative long.
_IN_RANGE_DIGITS = r"\A(?:0*(?=.{1,10}\z)|F*(?=F{6}.{10}\z))(.+)"


def encode_price(price: Column) -> Column:
    """Encode a price as base64 using the fewest bytes possible."""
    hex_digits = F.lpad(F.hex((price * 100).cast("long")), 16, "0")
    return F.base64(F.unhex(F.regexp_replace(hex_digits, _SIGN_PADDING, "")))


def decode_price(encoded: Column) -> Column:
    """The price in base64 text; null if the text is no base64 or the amount no decimal(10,2)."""
    # Reference each intermediate expression only once, because Spark would re-evaluate it for every use.
    hex_digits = F.hex(F.try_to_binary(encoded, F.lit("base64")))
    sign_extended = F.regexp_replace(hex_digits, _NEGATIVE, "F" * 16)
    cents = F.conv(F.regexp_extract(sign_extended, _IN_RANGE_DIGITS, 1), 16, -10).cast(
        "long"
    )
    return (cents * F.expr("0.01BD")).try_cast(MONEY)
