"""BMP header parsing and pixel layouts, computed in the JVM so files can be validated without decoding them."""

from __future__ import annotations

import struct

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    length,
    lit,
    substring,
    try_multiply,
    when,
)

from featurelab.functions import ColumnOrName, as_column
from featurelab.functions.flags import all_of
from featurelab.functions.numbers import integer_divide

HEADER_BYTES = 54
# Byte offsets of the BMP header's little-endian fields and of its encoding (24 bits per pixel, uncompressed).
_HEADER_FIELDS = {"start": 10, "info_size": 14, "width": 18, "height": 22}
_ENCODING_AT = 28
_PLAIN_ENCODING = struct.pack("<HI", 24, 0)


def make_pixel_layout(
    height: Column, width: Column, channels: Column, top_row: Column, row_step: Column
) -> Column:
    """Build a struct of the image dimensions, the top row's byte offset and the top-to-bottom row stride in bytes."""
    fields = {
        "height": height,
        "width": width,
        "channels": channels,
        "top_row": top_row,
        "row_step": row_step,
    }
    return F.struct(
        *(value.try_cast("int").alias(name) for name, value in fields.items())
    )


def parse_bitmap_header(content: ColumnOrName) -> Column:
    """Parse a BMP header into its fields (as unsigned), the file `length` and a `plain` (uncompressed 24-bit) flag."""

    def matches_bytes(offset: int, expected: bytes) -> Column:
        return substring(content, offset + 1, len(expected)) == lit(expected)

    def read_uint32(offset: int) -> Column:
        big_endian = concat(
            *(substring(content, offset + byte_pos, 1) for byte_pos in (4, 3, 2, 1))
        )
        return conv(F.hex(big_endian), 16, 10).try_cast("bigint")

    return F.struct(
        *(read_uint32(offset).alias(name) for name, offset in _HEADER_FIELDS.items()),
        length(content).alias("length"),
        (matches_bytes(0, b"BM") & matches_bytes(_ENCODING_AT, _PLAIN_ENCODING)).alias(
            "plain"
        ),
    )


def bitmap_layout(header: ColumnOrName) -> Column:
    """Return the pixel layout for a parsed header, or null unless the file is a complete, uncompressed 24-bit BMP."""
    header = as_column(header)
    # The height is signed. Rows are stored bottom-up unless it is negative.
    start = header.start
    height = 2**31 - F.abs(header.height - 2**31)
    is_top_down = header.height >= 2**31
    row_bytes = integer_divide(header.width * 3 + 3, 4) * 4
    pixel_bytes = try_multiply(row_bytes, height)
    top_row = when(is_top_down, start).otherwise(start + pixel_bytes - row_bytes)
    row_step = when(is_top_down, row_bytes).otherwise(-row_bytes)
    checks = (
        header.plain,
        header.info_size >= 40,
        start >= HEADER_BYTES,
        pixel_bytes.between(1, header.length - start),
    )
    return when(
        all_of(checks),
        make_pixel_layout(height, header.width, lit(3), top_row, row_step),
    )
