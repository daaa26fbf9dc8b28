"""Convert between YAML and JSON so that YAML can be processed with Spark's JSON functions.

Spark has no YAML codec, so the conversions run as Arrow UDFs. Scalar types are never inferred:
``1.10``, ``0443`` and ``no`` are preserved as strings. Values are parsed and emitted as event
streams using an explicit stack, so nesting depth is unlimited.
"""

import functools
import json
import re
import sys
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import yaml
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructType

from fleetscope.functions.columns import ColumnOrName

# Pickle this module by value so executors need PyYAML installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SPECIAL_CHARS_PATTERN = r"[.\[\\]"

_LOADER = getattr(yaml, "CBaseLoader", yaml.BaseLoader)
_DUMPER = getattr(yaml, "CBaseDumper", yaml.BaseDumper)
_NO_WRAP_WIDTH = 2**30
# Maximum characters that alias expansion may add per file. Nested aliases could otherwise exhaust memory.
_MAX_ALIAS_CHARS = 64 * 2**20
# JSON parsers limit nesting depth, so deeper values pass through Spark as YAML strings under _EMBEDDED_YAML_KEY.
_MAX_JSON_DEPTH = 100
_EMBEDDED_YAML_KEY = "\0yaml"


class _YamlLoadError(Exception):
    """Raised when syntactically valid YAML cannot be loaded. The argument is the reason code."""


def _load_yaml(text: str):
    """Parse a single YAML document into nested dicts, lists and strings. Return None if there is no document."""
    stack, items, anchors = [], [], {}
    size = alias_chars = 0
    for event in yaml.parse(text, Loader=_LOADER):
        if isinstance(event, yaml.ScalarEvent):
            items.append(event.value)
            size += len(event.value) + 4
            anchors[event.anchor] = event.value, len(event.value) + 4
        elif isinstance(event, yaml.CollectionStartEvent):
            stack.append((items, event.anchor, size))
            # An alias to an unclosed node is a circular reference, so use a placeholder size over the limit.
            items, anchors[event.anchor], size = (
                [],
                (None, _MAX_ALIAS_CHARS + 1),
                size + 4,
            )
        elif isinstance(event, yaml.CollectionEndEvent):
            value = items
            if isinstance(event, yaml.MappingEndEvent):
                if not all(isinstance(key, str) for key in items[::2]):
                    raise _YamlLoadError("unsupported_yaml")
                value = dict(zip(items[::2], items[1::2]))
            items, anchor, size_before = stack.pop()
            items.append(value)
            anchors[anchor] = value, size - size_before
        elif isinstance(event, yaml.AliasEvent):
            if event.anchor not in anchors:
                raise _YamlLoadError("broken_yaml")
            value, expanded_size = anchors[event.anchor]
            items.append(value)
            size = size + expanded_size
            alias_chars = alias_chars + expanded_size
            if alias_chars > _MAX_ALIAS_CHARS:
                raise _YamlLoadError("unexpandable_aliases")
    if len(items) > 1:
        raise _YamlLoadError("broken_yaml")
    return items[0] if items else None


def load_mapping(text: str | None) -> tuple[dict | None, str | None]:
    """Parse a single YAML mapping, returning ``(mapping, None)`` on success or ``(None, reason)`` on failure.

    'unsupported_yaml' indicates a non-scalar key, and 'unexpandable_aliases' indicates aliases that are
    circular or exceed the expansion limit. The reason never includes the input, which may contain credentials.
    """
    if text is None:
        return None, "no_body"
    try:
        root = _load_yaml(text)
    except (yaml.YAMLError, UnicodeError):
        return None, "broken_yaml"
    except _YamlLoadError as error:
        return None, error.args[0]
    return (root, None) if isinstance(root, dict) else (None, "not_a_mapping")


def _iter_yaml_events(value) -> Iterator[yaml.Event]:
    """Yield events for a block-style document with minimal quoting. Deeply nested nodes use flow style."""
    yield from (yaml.StreamStartEvent(), yaml.DocumentStartEvent())
    stack = [(iter([value]), yaml.DocumentEndEvent())]
    while stack:
        for item in stack[-1][0]:
            if isinstance(item, dict):
                yield yaml.MappingStartEvent(
                    None, None, True, flow_style=len(stack) > _MAX_JSON_DEPTH
                )
                stack.append(
                    (chain.from_iterable(item.items()), yaml.MappingEndEvent())
                )
                break
            if isinstance(item, list):
                yield yaml.SequenceStartEvent(
                    None, None, True, flow_style=len(stack) > _MAX_JSON_DEPTH
                )
                stack.append((iter(item), yaml.SequenceEndEvent()))
                break
            text = item if isinstance(item, str) else json.dumps(item)
            yield yaml.ScalarEvent(
                None, None, (True, True), text, style=None if text else '"'
            )
        else:
            yield stack.pop()[1]
    yield yaml.StreamEndEvent()


def dump_yaml(value) -> str:
    """Serialize nested dicts, lists and scalars to a YAML string."""
    return yaml.emit(
        _iter_yaml_events(value),
        Dumper=_DUMPER,
        allow_unicode=True,
        width=_NO_WRAP_WIDTH,
    )


def _is_embedded_yaml(value) -> bool:
    return isinstance(value, dict) and len(value) == 1 and _EMBEDDED_YAML_KEY in value


def _limit_depth(value, max_depth: int):
    if isinstance(value, str):
        return value
    if not max_depth or _is_embedded_yaml(value):
        return {_EMBEDDED_YAML_KEY: dump_yaml(value)}
    if isinstance(value, list):
        return [_limit_depth(item, max_depth - 1) for item in value]
    return {key: _limit_depth(item, max_depth - 1) for key, item in value.items()}


def _to_json(value) -> str:
    return json.dumps(_limit_depth(value, _MAX_JSON_DEPTH))


def _from_json(text: str):
    return json.loads(
        text,
        object_hook=lambda obj: (
            _load_yaml(obj[_EMBEDDED_YAML_KEY]) if _is_embedded_yaml(obj) else obj
        ),
    )


def yaml_to_json(text: ColumnOrName) -> Column:
    """Convert a YAML mapping to JSON, returning a ``(json, reason)`` struct with ``reason`` set on failure."""

    @arrow_udf(StructType().add("json", StringType()).add("reason", StringType()))
    def read_yaml(texts: pa.Array) -> pa.Array:
        parsed = map(load_mapping, texts.to_pylist())
        rows = [
            (None if reason else _to_json(mapping), reason)
            for mapping, reason in parsed
        ]
        return pa.array(rows, pa.struct({"json": pa.string(), "reason": pa.string()}))

    return read_yaml(text)


def json_to_yaml(text: ColumnOrName) -> Column:
    """Convert a JSON string to YAML."""

    @arrow_udf(StringType())
    def write_yaml(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and dump_yaml(_from_json(text)) for text in texts.to_pylist()],
            pa.string(),
        )

    return write_yaml(text)


def _iter_leaves(value, into_lists: bool) -> Iterator[tuple[tuple, object]]:
    """Yield ``(path, leaf)`` for each scalar and empty collection. Lists are leaves unless ``into_lists`` is set."""
    path, stack = [], [iter([(None, value)])]
    while stack:
        for step, item in stack[-1]:
            path[len(stack) - 1 :] = [step]
            if item and (
                isinstance(item, dict) or into_lists and isinstance(item, list)
            ):
                stack.append(
                    iter(item.items()) if isinstance(item, dict) else enumerate(item)
                )
                break
            yield tuple(path[1:]), item
        else:
            stack.pop()


def _format_path_segment(step: str | int) -> str:
    return (
        f"[{step}]"
        if isinstance(step, int)
        else "." + re.sub(PATH_SPECIAL_CHARS_PATTERN, r"\\\g<0>", step)
    )


def _iter_assignments(mapping: dict | None) -> Iterator[tuple]:
    for keys, value in _iter_leaves(mapping, into_lists=False) if mapping else ():
        leaves = _iter_leaves(value, into_lists=True)
        scalars = [
            ("".join(map(_format_path_segment, path)), leaf)
            for path, leaf in leaves
            if isinstance(leaf, str)
        ]
        yield keys, _to_json(value), scalars


def yaml_to_assignments(text: ColumnOrName) -> Column:
    """Flatten a nested YAML mapping, returning an ``(assignments, reason)`` struct with ``reason`` set on failure.

    Each assignment contains ``keys`` (the path to a scalar, list or empty mapping), ``value`` (that
    value as JSON) and ``scalars`` (the scalars it contains, with path suffixes such as ``[0].name``).
    In suffixes, key characters matching ``PATH_SPECIAL_CHARS_PATTERN`` are escaped with a backslash.
    """
    scalar_type = pa.struct({"suffix": pa.string(), "text": pa.string()})
    assignment_type = pa.struct(
        {
            "keys": pa.list_(pa.string()),
            "value": pa.string(),
            "scalars": pa.list_(scalar_type),
        }
    )
    return_type = pa.struct(
        {"assignments": pa.list_(assignment_type), "reason": pa.string()}
    )

    @arrow_udf(from_arrow_type(return_type))
    def flatten_yaml(texts: pa.Array) -> pa.Array:
        parsed = map(load_mapping, texts.to_pylist())
        return pa.array(
            [(list(_iter_assignments(mapping)), reason) for mapping, reason in parsed],
            return_type,
        )

    return flatten_yaml(text)


def _unflatten_assignments(assignments: list[dict]) -> dict:
    root = {}
    for assignment in assignments:
        *parents, key = assignment["keys"]
        mapping = functools.reduce(
            lambda node, name: node.setdefault(name, {}), parents, root
        )
        mapping.setdefault(key, _from_json(assignment["value"]))
    return root


def assignments_to_yaml(assignments: ColumnOrName) -> Column:
    """Build a nested YAML document from an array of non-conflicting ``(keys, value)`` assignments."""

    @arrow_udf(StringType())
    def unflatten_yaml(batch: pa.Array) -> pa.Array:
        return pa.array(
            [dump_yaml(_unflatten_assignments(row)) for row in batch.to_pylist()],
            pa.string(),
        )

    return unflatten_yaml(assignments)
