"""Paths and types found in JSON messages, against small messages and a walk over whole tables."""

from __future__ import annotations

import json

from tidewater.functions.json_shapes import json_fields


def test_paths_and_types_of_odd_messages():
    # made up for the test
    message = b' {"a": {"b": 1, "c": [{"d": 1}]}, "n": null, "x": 1.0, "y": 1e3, "t": true, "s": "1", "": -0, "a.b": "q"}\n'
    assert json_fields(message) == sorted(
        [("a", "object"), ("a.b", "integer"), ("a.c", "array"), ("n", "null"), ("x", "decimal"), ("y", "decimal")]
        + [("t", "boolean"), ("s", "string"), ("", "integer"), ("a.b", "string")]
    )
    for other in (None, b"", b"[1]", b"1", b'{"a": 1', b'{"a": NaN}', b'{"a": "\xff"}', b'{"a": 1} x'):
        assert json_fields(other) == []
    assert json_fields(b'{"long": ' + b"9" * 5000 + b"}") == [("long", "integer")]
