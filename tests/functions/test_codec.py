from pyspark.sql import functions as F

from cartlake.functions.codec import (
    decode_utf8,
    encode_json,
    infer_json_field_types,
    parse_json,
)
from cartlake.operators.frames import as_schema
from tests.support.compare import assert_same_rows
from tests.support.shop import INFINITY, NAN, make_dataframe

# Synthetic messages, most of them deliberately malformed.
DECODED = {
    b'{"id": "a", "n": 3, "x": 1.5}': ("a", 3, 1.5),
    b'{"x": 2, "extra": {"id": "b"}, "id": "\\u00e9"}': ("é", None, 2.0),
    b'{"id": "a", "n": "3", "x": "1.5"}': ("a", None, None),
    b'{"id": 7, "n": 3.5, "x": -Infinity}': ("7", None, -INFINITY),
    b'{"n": 3000000000, "x": "NaN", "id": true}': ("true", None, NAN),
    b'{"id": "a", "n": [1], "x": NaN}': ("a", None, NAN),
    b'{"id": "a", "_corrupt_record": "b"}': ("a", None, None),
    b'{"id": 1.50, "x": "+INF"}': ("1.50", None, INFINITY),
    b'{"id": 1e2, "x": "-INF"}': ("1e2", None, -INFINITY),
    b'{"id": NaN}': ("NaN", None, None),
    b'{"id": -0}': ("-0", None, None),
    b'{"id": "1.50", "other": {"id": 2.50}}': ("1.50", None, None),
    b'{"id": {"a": [1, "]"] }, "n": 1}': ('{"a":[1,"]"]}', 1, None),
    b'{"a": {"id": 1.0}, "b": "\\"id\\": 2.0",\n "id" : 12345678901234567890.5 }': (
        "12345678901234567890.5",
        None,
        None,
    ),
    b'{"a": [%b0], "id": 1.50}' % (b'{"b": "\\n"}, ' * 20_000): ("1.50", None, None),
}
UNDECODABLE = [
    None,
    b"",
    b"null",
    b"{}",
    b'{"ID": "a"}',
    b'[{"id": "a"}]',
    b'{"id": "a", "n": 3',
    b'{"n": 3, "id": {"cut":',
    b"\xff\xfe\x80",
]


def test_invalid_field_is_null_and_malformed_message_is_all_null(spark):
    messages_df = make_dataframe(
        spark, "value binary", [(value,) for value in [*DECODED, *UNDECODABLE]]
    )
    parsed = parse_json(decode_utf8("value"), as_schema("id string, n int, x double"))
    expected = [(value, *fields) for value, fields in DECODED.items()]
    expected += [(value, None, None, None) for value in UNDECODABLE]
    assert_same_rows(messages_df.select("value", F.inline(F.array(parsed))), expected)


def test_encoding_preserves_field_order_and_nulls(spark):
    df = make_dataframe(spark, "b string, a double", [("é", None)])
    assert_same_rows(
        df.select(encode_json("b", "a")), [('{"b":"é","a":null}'.encode(),)]
    )


def test_infers_field_types_from_json_literals(spark):
    types_by_literal = {
        '"7"': "string",
        "-7": "integer",
        "9" * 25: "integer",
        "9" * 60: "integer",
        "7.0": "float",
        "1e2": "float",
        "NaN": "float",
        "false": "boolean",
        '{"inner": 1}': "object",
        "[]": "array",
        "null": "null",
    }
    texts = [f'{{"field": {value}}}' for value in types_by_literal]
    messages_df = make_dataframe(
        spark, "text string", [(text,) for text in [*texts, "[1]", '{"field": ']]
    )
    actual_df = messages_df.select(
        "text", F.explode(infer_json_field_types(F.col("text")))
    )
    expected = [
        (text, "field", json_type)
        for text, json_type in zip(texts, types_by_literal.values(), strict=True)
    ]
    assert_same_rows(actual_df, expected)
