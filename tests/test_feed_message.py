"""Tests for serializing entities to JSON. All messages, including the corrupt ones, are synthetic."""

from __future__ import annotations

import pyarrow as pa

from feedvitals.sources.feed_message import MessageSchema, decode_batches
from tests.measuring import count_python_calls
from tests.tables import encode


def decode_payloads(content: bytes, schema: MessageSchema) -> list[str]:
    (batch,) = decode_batches(
        iter([pa.record_batch({"content": [content]})]), schema, with_entities=True
    )
    return batch["entities"].flatten().field("payload").to_pylist()


def test_string_and_integer_fields_add_no_python_calls():
    schema = MessageSchema.built_in()
    content = encode({"entity": [{"id": "e", "vehicle": {"timestamp": 7}}] * 1000})
    assert (
        decode_payloads(content, schema)
        == ['{"id":"e","vehicle":{"timestamp":"7"}}'] * 1000
    )
    # Expect three calls per entity: one for each of its two messages and one for its record ID.
    assert count_python_calls(lambda: decode_payloads(content, schema)) < 3500


def test_serializes_all_field_types_to_json():
    field_types = [
        "string*",
        "bytes",
        "bool*",
        "float*",
        "double",
        "sint64",
        "sint32",
        "StopStatus",
    ]
    schema = MessageSchema.built_in(
        Entity={
            number: (f"f{number}", field_type)
            for number, field_type in enumerate(field_types, 6)
        }
    )
    values = [
        ['é"\\\n\x01', "??"],
        b"\xff",
        [True, False],
        [0.1, 1e20, float("nan"), -float("inf")],
        0.1,
        -1,
        -1,
        1,
    ]
    entity = {f"f{number}": value for number, value in enumerate(values, 6)}
    content = (
        schema.message_class()(entity=[entity])
        .SerializeToString()
        .replace(b"??", b"a\xff")
    )
    assert decode_payloads(content, schema) == [
        r'{"f6":["é\"\\\n\u0001",'
        + '"a\ufffd"],"f7":"/w==","f8":[true,false],"f9":[0.1,1e+20,"NaN","-Infinity"],'
        '"f10":0.1,"f11":"-1","f12":-1,"f13":"STOPPED_AT"}'
    ]
