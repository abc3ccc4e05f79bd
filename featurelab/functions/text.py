"""String expressions: categories, replacement, tokenization, ASCII case conversion and paths."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    left,
    length,
    lit,
    md5,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from featurelab.functions import ColumnOrName, as_column
from featurelab.functions.numbers import parse_digits


def prefix_category(text: ColumnOrName, allowed: str) -> Column:
    """Return the first character if it is in `allowed`, otherwise an empty string (also for null input)."""
    first_char = substring(text, 1, 1)
    return when(first_char.isin(*allowed), first_char).otherwise("")


def replace_chars(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace single characters; characters mapped to an empty string are deleted."""
    ordered_chars = sorted(mapping, key=lambda char: not mapping[char])
    return translate(
        text, "".join(ordered_chars), "".join(mapping[char] for char in ordered_chars)
    )


def replace_values(text: ColumnOrName, mapping: Mapping[str | None, str]) -> Column:
    """Replace whole values, such as sentinels; a None key matches null."""
    result = text = as_column(text)
    for old, new in mapping.items():
        result = when(text.eqNullSafe(old), new).otherwise(result)
    return result


def parse_int_tokens(text: ColumnOrName) -> Column:
    """Parse space-separated tokens as integers, preserving order; tokens that are not all digits become null."""
    return transform(array_remove(split(text, " "), ""), parse_digits)


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Convert ASCII letters to lowercase, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return left(as_column(path), length(path) - length(file_name(path)) - 1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    name = file_name(path)
    return when(
        name.contains("."), ascii_lower(substring_index(name, ".", -1))
    ).otherwise("")


def safe_folder_name(value: ColumnOrName) -> Column:
    """Return a filesystem-safe name; unsafe or overlong values are slugified, truncated and given a hash suffix."""
    text = as_column(value).cast("string")
    slug = substring(regexp_replace(ascii_lower(text), "[^a-z0-9]+", "_"), 1, 40)
    slug_with_hash = concat(slug, lit("-"), substring(md5(text), 1, 12))
    return when(text.rlike(r"\A[a-z0-9_]{1,40}\z"), text).otherwise(slug_with_hash)
