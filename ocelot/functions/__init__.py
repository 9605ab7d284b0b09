"""Scalar column functions: object ids, labels, packing and time parsing."""

from ocelot.functions.columns import (
    activity_label,
    deadline_time,
    empty_ids,
    id_list,
    normalize_key,
    object_ref,
    pack_objects,
    parse_time,
    ref_list,
    try_parse_dmy,
    try_parse_time,
    ts_text,
    unpack_objects,
    value_text,
)

__all__ = [
    "activity_label",
    "deadline_time",
    "empty_ids",
    "id_list",
    "normalize_key",
    "object_ref",
    "pack_objects",
    "parse_time",
    "ref_list",
    "try_parse_dmy",
    "try_parse_time",
    "ts_text",
    "unpack_objects",
    "value_text",
]
