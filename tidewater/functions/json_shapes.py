"""Fields and types that JSON messages really hold."""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# travels to the Python workers by value, so executors don't need this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPES = {str: "string", int: "integer", float: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON")


def json_fields(message: bytes | None) -> list[tuple[str, str]]:
    """Each distinct path and type in a message that is a UTF-8 JSON object; nothing for any other message.

    Only how a number is written matters, so its value is never worked out.
    """
    try:
        value = json.loads(
            bytes(message or b"").decode("utf-8"), parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_number
        )
    except ValueError:
        return []
    found, waiting = set(), [("", value)] if isinstance(value, dict) else []
    while waiting:
        prefix, fields = waiting.pop()
        for name, inner in fields.items():
            found.add((prefix + name, _TYPES[type(inner)]))
            if isinstance(inner, dict):
                waiting.append((f"{prefix}{name}.", inner))
    return sorted(found)


def message_fields(value: str) -> Column:
    """The paths and types of :func:`json_fields` for a column of messages, as an array of structs."""

    @F.pandas_udf("array<struct<path: string, type: string>>")
    def fields(messages: pd.Series) -> pd.Series:
        return messages.map(lambda m: [{"path": p, "type": t} for p, t in json_fields(m)], na_action=None)

    return fields(F.col(value))
