"""Protobuf schema for feed snapshots, and the executor-side function that decodes them in batches.

Wire format parsing is delegated to the ``protobuf`` package, which only the ingestion jobs require.
"""

from __future__ import annotations

import base64
import json
import math
import sys
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Message definitions: field number -> (name, type). A trailing * marks a repeated field.
MESSAGES = {
    "FeedMessage": {1: ("header", "Header"), 2: ("entity", "Entity*")},
    "Header": {
        1: ("version", "string"),
        2: ("incrementality", "Incrementality"),
        3: ("timestamp", "uint64"),
    },
    "Entity": {
        1: ("id", "string"),
        2: ("is_deleted", "bool"),
        3: ("trip_update", "TripUpdate"),
        4: ("vehicle", "VehiclePosition"),
        5: ("alert", "Alert"),
    },
    "TripUpdate": {
        1: ("trip", "Trip"),
        2: ("stop_time_update", "StopUpdate*"),
        3: ("vehicle", "Unit"),
        4: ("timestamp", "uint64"),
    },
    "Trip": {1: ("trip_id", "string"), 5: ("route_id", "string")},
    "Unit": {1: ("id", "string")},
    "StopUpdate": {
        1: ("stop_sequence", "uint32"),
        2: ("arrival", "StopEvent"),
        4: ("stop_id", "string"),
    },
    "StopEvent": {1: ("delay", "int32"), 2: ("time", "int64")},
    "VehiclePosition": {
        1: ("trip", "Trip"),
        2: ("position", "Position"),
        3: ("current_stop_sequence", "uint32"),
        4: ("current_status", "StopStatus"),
        5: ("timestamp", "uint64"),
        8: ("vehicle", "Unit"),
    },
    "Position": {
        1: ("latitude", "float"),
        2: ("longitude", "float"),
        3: ("bearing", "float"),
        5: ("speed", "float"),
    },
    "Alert": {
        1: ("active_period", "Period*"),
        5: ("informed_entity", "Selector*"),
        10: ("header_text", "Text"),
        11: ("description_text", "Text"),
    },
    "Period": {1: ("start", "uint64"), 2: ("end", "uint64")},
    "Selector": {2: ("route_id", "string"), 5: ("stop_id", "string")},
    "Text": {1: ("translation", "Translation*")},
    "Translation": {1: ("text", "string"), 2: ("language", "string")},
}
# The values of each enum, numbered from 0.
ENUMS = {
    "Incrementality": ("FULL_DATASET", "DIFFERENTIAL"),
    "StopStatus": ("INCOMING_AT", "STOPPED_AT", "IN_TRANSIT_TO"),
}

DECODED_COLUMNS = "header_ts decimal(20), entity_count bigint, entities array<struct<id string, payload string>>, decode_error string"
_MAX_SLICE_BYTES = 4 << 20
_DECODED_TYPE = pa.struct(
    {
        "header_ts": pa.decimal128(20),
        "entity_count": pa.int64(),
        "entities": pa.list_(pa.struct({"id": pa.string(), "payload": pa.string()})),
        "decode_error": pa.string(),
    }
)


def _import_protobuf():
    try:
        import google.protobuf.descriptor_pb2
        import google.protobuf.message
        import google.protobuf.message_factory
    except ImportError as exc:
        raise ImportError(
            "Decoding snapshots needs the protobuf package on every node."
        ) from exc
    return google.protobuf


@dataclass(frozen=True)
class MessageSchema:
    """A serialized ``FileDescriptorSet``, as written by ``protoc --descriptor_set_out``, and its root message name.

    The root message must have ``header.timestamp`` and a repeated ``entity`` with an ``id``.
    """

    descriptor_set: bytes
    root: str

    @classmethod
    def built_in(cls, **extra_fields: Mapping[int, tuple[str, str]]) -> MessageSchema:
        """Build the default schema (proto2, no required fields), adding ``extra_fields`` keyed by message name."""
        descriptors = _import_protobuf().descriptor_pb2.FileDescriptorSet()
        file_proto = descriptors.file.add(name="feed.proto", syntax="proto2")
        for name, values in ENUMS.items():
            file_proto.enum_type.add(
                name=name,
                value=[{"name": value, "number": n} for n, value in enumerate(values)],
            )
        for name, fields in MESSAGES.items():
            message = file_proto.message_type.add(name=name)
            for number, (field_name, declared_type) in {
                **fields,
                **extra_fields.get(name, {}),
            }.items():
                base_type = declared_type.removesuffix("*")
                type_kwargs = (
                    {"type_name": f".{base_type}"}
                    if base_type in MESSAGES | ENUMS
                    else {"type": f"TYPE_{base_type.upper()}"}
                )
                label = (
                    "LABEL_OPTIONAL" if base_type == declared_type else "LABEL_REPEATED"
                )
                message.field.add(
                    name=field_name, number=number, label=label, **type_kwargs
                )
        return cls(descriptors.SerializeToString(), "FeedMessage")

    def message_class(self) -> type:
        """Return the generated protobuf class for the root message."""
        protobuf = _import_protobuf()
        file_protos = protobuf.descriptor_pb2.FileDescriptorSet.FromString(
            self.descriptor_set
        ).file
        return protobuf.message_factory.GetMessages(file_protos)[self.root]


def decode_batches(
    batches: Iterator[pa.RecordBatch], schema: MessageSchema, with_entities: bool
) -> Iterator[pa.RecordBatch]:
    """Decode each batch and append ``DECODED_COLUMNS``. ``content`` is retained only for rows that fail to decode."""
    parse = schema.message_class().FromString
    decode_error_cls = _import_protobuf().message.DecodeError
    to_json = _build_json_serializer()

    def decode(content: bytes | None) -> tuple:
        if content is None:
            return None, None, None, "no content"
        try:
            feed = parse(content)
        except decode_error_cls as exc:
            return None, None, None, str(exc)
        entities = (
            [(_decode_text(entity.id), to_json(entity)) for entity in feed.entity]
            if with_entities
            else None
        )
        return feed.header.timestamp, len(feed.entity), entities, None

    for batch in _split_batches_by_size(batches):
        contents = batch["content"].to_pylist()
        decoded = [decode(content) for content in contents]
        undecoded = [
            content if row[-1] else None for content, row in zip(contents, decoded)
        ]
        columns = dict(
            zip(batch.schema.names, batch.columns),
            content=pa.array(undecoded, batch["content"].type),
        )
        columns.update(
            zip(_DECODED_TYPE.names, pa.array(decoded, _DECODED_TYPE).flatten())
        )
        yield pa.record_batch(columns)


def _split_batches_by_size(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by content size to limit memory usage, since decoded data is several times larger."""
    for batch in batches:
        start = slice_bytes = 0
        for end, length in enumerate(
            pc.binary_length(batch["content"]).to_pylist(), start=1
        ):
            slice_bytes += length or 0
            if slice_bytes >= _MAX_SLICE_BYTES or end == batch.num_rows:
                yield batch.slice(start, end - start)
                start, slice_bytes = end, 0


def _decode_text(value: str | bytes) -> str:
    """Return ``value`` as a string, replacing invalid UTF-8, which proto2 allows in string fields."""
    return value if isinstance(value, str) else value.decode(errors="replace")


def _encode_base64(value: bytes) -> str:
    return base64.b64encode(value).decode()


def _build_json_serializer() -> Callable[[Any], str]:
    """Build a serializer that follows protobuf's JSON mapping and preserves the declared field names.

    Each field's key and converter are cached, and the JSON is concatenated without intermediate dictionaries.
    """
    quote = json.encoder.encode_basestring
    field_cache: dict[Any, tuple[str, Callable[[Any], str]]] = {}

    def serialize(message: Any) -> str:
        members = []
        for field, value in message.ListFields():
            key, convert = field_cache.get(field) or field_cache.setdefault(
                field, (f"{quote(field.name)}:", build_converter(field))
            )
            try:
                members.append(key + convert(value))
            except TypeError:
                # protobuf returns bytes for a string field that is not valid UTF-8.
                members.append(
                    key
                    + convert(
                        map(_decode_text, value)
                        if field.is_repeated
                        else _decode_text(value)
                    )
                )
        return f"{{{','.join(members)}}}"

    def build_float_converter(float_type: type) -> Callable[[float], str]:
        return lambda value: (
            repr(float(str(float_type(value))))
            if math.isfinite(value)
            else f'"{json.dumps(value)}"'
        )

    def build_converter(field: Any) -> Callable[[Any], str]:
        convert = {
            field.CPPTYPE_MESSAGE: serialize,
            field.CPPTYPE_STRING: (
                quote
                if field.type == field.TYPE_STRING
                else lambda value: quote(_encode_base64(value))
            ),
            field.CPPTYPE_INT64: '"{}"'.format,
            field.CPPTYPE_UINT64: '"{}"'.format,
            field.CPPTYPE_BOOL: {False: "false", True: "true"}.get,
            field.CPPTYPE_FLOAT: build_float_converter(np.float32),
            field.CPPTYPE_DOUBLE: build_float_converter(float),
            field.CPPTYPE_ENUM: lambda value: quote(
                field.enum_type.values_by_number[value].name
            ),
        }.get(field.cpp_type, str)
        return (
            (lambda values: f"[{','.join(map(convert, values))}]")
            if field.is_repeated
            else convert
        )

    return serialize
