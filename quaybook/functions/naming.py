"""Naming conventions for columns, jobs, files and folders."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    translate,
    try_url_decode,
    url_encode,
)

from quaybook.functions.values import map_lookup
from quaybook.schemas import CONTENT_TYPES

# Storage layers: raw holds files as fetched, and clean holds the rows exported from them.
RAW, CLEAN = LAYERS = ("raw", "clean")

# Split names on anything other than ASCII letters and digits, and at camelCase boundaries.
WORD_BOUNDARY_PATTERN = r"[^A-Za-z0-9]+|(?<=[a-z0-9])(?=[A-Z])"
# Matches the suffix of a batch id, capturing its date and file type.
BATCH_ID_SUFFIX_PATTERN = r"_(\d{4}-\d\d-\d\d)_[0-9a-f]{64}\.([^/]*)\z"


def to_snake_case(name: str) -> str:
    """Convert a Python string to snake_case, e.g. `dateTBD` to `date_tbd`."""
    return "_".join(
        word.lower() for word in re.split(WORD_BOUNDARY_PATTERN, name) if word
    )


def snake_case(text: Column | str) -> Column:
    """Column equivalent of `to_snake_case`, for names stored as data, such as CSV headers."""
    underscored = btrim(regexp_replace(text, WORD_BOUNDARY_PATTERN, "_"), lit("_"))
    # Only ASCII remains, so avoid `lower` and the Unicode tables it loads.
    return translate(underscored, ascii_uppercase, ascii_lowercase)


def content_hash(content: Column | str) -> Column:
    """Return the SHA-256 content hash that identifies a file, in lowercase hex."""
    return sha2(content, 256)


def byte_count(content: Column | str) -> Column:
    return length(content).cast("long")


def job_id(file_hash: Column | str) -> Column:
    """Derive a deterministic version 8 UUID from the content hash. A random UUID would change on task retry."""
    return regexp_replace(
        file_hash, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )


def batch_id(
    source: Column | str,
    endpoint: Column | str,
    batch_date: Column,
    file_hash: Column | str,
    file_type: Column | str,
) -> Column:
    """Build the batch id, which is also the file name: `{source}_{endpoint}_{YYYY-MM-DD}_{hash}.{file_type}`."""
    return concat_ws(
        ".",
        concat_ws("_", source, endpoint, batch_date.cast("string"), file_hash),
        file_type,
    )


def layer_folder(source: Column | str, endpoint: Column | str, layer: str) -> Column:
    """Build the folder path for a storage layer: `{source}/{endpoint}/{raw|clean}`."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return concat_ws("/", source, endpoint, lit(layer))


def object_path(
    source: Column | str, endpoint: Column | str, layer: str, file_name: Column | str
) -> Column:
    """Build a file's path in the store."""
    return concat_ws("/", layer_folder(source, endpoint, layer), file_name)


def content_type(file_type: Column | str) -> Column:
    """Return the content type for a file type, or null if unsupported."""
    return map_lookup(file_type, CONTENT_TYPES)


def folder_name(text: Column | str) -> Column:
    """Encode text as a single safe, non-hidden folder name. Names that are already safe are unchanged.

    Slashes and other special characters are percent-encoded. Empty names, and names that Spark treats as hidden
    (leading dot or underscore), are prefixed with `~`, which the percent-encoding never produces.
    """
    encoded = regexp_replace(
        regexp_replace(url_encode(text), r"\+", "%20"), r"\*", "%2A"
    )
    return regexp_replace(encoded, r"^(?=[._]|$)", "~")


def folder_text(name: Column | str) -> Column:
    """Decode a name produced by `folder_name`. Return it unchanged if it cannot be decoded."""
    encoded = regexp_replace(regexp_replace(name, "^~", ""), r"\+", "%2B")
    return coalesce(try_url_decode(encoded), name)
