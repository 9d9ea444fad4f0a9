"""Fallback parser for JSON that exceeds the JVM parser's limits on nesting depth or number, key and string length.

This module runs on executors and imports nothing else from the package.
"""

from __future__ import annotations

import json
import re

from pyspark.sql.types import DataType, MapType, VariantType
from pyspark.sql.variant_utils import VariantBuilder

# No declared schema is nested this deeply. Deeper content is only checked for valid syntax.
MAX_DEPTH = 100
# Spark's size limit for a single variant value. A declared field that exceeds it raises an error.
MAX_VALUE_BYTES = 2**27
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def parse(text: str) -> object:
    """Parse strict JSON, reading all numbers as floats. Return None for invalid input."""
    fragment_stack, depth, offset = [[]], 0, 0
    try:
        # Python's parser is recursive, so parse deep nesting from the inside out, MAX_DEPTH levels at a time.
        for token in _STRING_OR_BRACKET.finditer(text):
            if token[0] in "[{":
                depth += 1
                if depth == MAX_DEPTH * len(fragment_stack):
                    fragment_stack[-1].append(text[offset : token.start()])
                    fragment_stack.append([])
                    offset = token.start()
            elif token[0] in "]}":
                if len(fragment_stack) > 1 and depth == MAX_DEPTH * (
                    len(fragment_stack) - 1
                ):
                    _parse_shallow(
                        "".join(fragment_stack.pop()) + text[offset : token.end()]
                    )
                    fragment_stack[-1].append("[]")
                    offset = token.end()
                depth -= 1
        return (
            _parse_shallow("".join(fragment_stack[0]) + text[offset:])
            if len(fragment_stack) == 1
            else None
        )
    except ValueError:
        return None


def conform_to_schema(value: object, schema: DataType) -> object:
    """Convert a parsed value to the Arrow representation of a schema of structs, maps and variants.

    Fields that are not in the schema are dropped.
    """
    if isinstance(schema, VariantType):
        text = encodable(json.dumps(value, ensure_ascii=False))
        return dict(
            zip(("value", "metadata"), VariantBuilder(MAX_VALUE_BYTES).build(text))
        )
    if not isinstance(value, dict):
        return None
    if isinstance(schema, MapType):
        return [
            (encodable(key), conform_to_schema(item, schema.valueType))
            for key, item in value.items()
        ]
    return {
        field.name: conform_to_schema(value[field.name], field.dataType)
        for field in schema
        if field.name in value
    }


def encodable(text: str) -> str:
    """Replace unpaired surrogates with ``?``, matching JVM behavior."""
    return text.encode(errors="replace").decode()


def _parse_shallow(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_int=float, parse_constant=reject_constant)
