"""Row-by-row Python reference implementations of jobs that SQL cannot express, mostly because they parse YAML."""

from __future__ import annotations

import base64
import itertools
import re
from fractions import Fraction

import yaml


def load_mapping(body: str | None) -> dict | None:
    try:
        content = yaml.load(body or "", yaml.BaseLoader)
    except yaml.YAMLError:
        return None
    return content if isinstance(content, dict) else None


def _format_pairs(mapping: dict) -> str:
    return ",".join(f"{key}={value}" for key, value in sorted(mapping.items()))


def _extract_app_name(endpoint: str) -> str:
    return endpoint.split(":")[0]


def _parse_capacities(text: str | None) -> dict[str, int]:
    fields = dict(item.split("=", 1) for item in (text or "").split(" ") if "=" in item)
    capacities = (
        {"cores": int(fields["cores"])}
        if re.fullmatch("[0-9]{1,9}", fields.get("cores", ""))
        else {}
    )
    for name in ("mem", "root-disk"):
        if size_match := re.fullmatch(
            r"([0-9]{1,9}(?:\.[0-9]+)?)([MGT]?)", fields.get(name, "")
        ):
            capacities[name] = int(
                Fraction(size_match[1]) * {"G": 2**10, "T": 2**20}.get(size_match[2], 1)
            )
    return capacities


def _deep_merge(base, override):
    if not (isinstance(base, dict) and isinstance(override, dict)):
        return override
    return {
        **base,
        **{key: _deep_merge(base.get(key), value) for key, value in override.items()},
    }


def _tag_with_layer(value, layer: str):
    if isinstance(value, dict):
        return {key: _tag_with_layer(item, layer) for key, item in value.items()}
    return (
        [_tag_with_layer(item, layer) for item in value]
        if isinstance(value, list)
        else (value, layer)
    )


def iter_leaves(value, path: str = ""):
    """Flatten nested dicts and lists into ``(dotted path, leaf)`` pairs."""
    if isinstance(value, dict):
        escaped = {
            "".join("\\" * (char in ".[\\") + char for char in key): item
            for key, item in value.items()
        }
        return [
            leaf
            for key, item in escaped.items()
            for leaf in iter_leaves(item, f"{path}.{key}")
        ]
    if isinstance(value, list):
        return [
            leaf
            for index, item in enumerate(value)
            for leaf in iter_leaves(item, f"{path}[{index}]")
        ]
    return [(path[1:], value)]


class Topology:
    """The apps, relations and machines defined by one bundle file or by several merged files."""

    def __init__(self, content: dict):
        app_specs = content.get("applications", content.get("services", {}))
        self.markers = {
            name for name, spec in app_specs.items() if isinstance(spec, str)
        }
        self.apps = {
            name: {} if name in self.markers else dict(spec)
            for name, spec in app_specs.items()
        }
        for app in self.apps.values():
            if not re.fullmatch("[0-9]{1,9}", app.get("num_units", "0")):
                del app["num_units"]
            if app.get("expose", "true").lower() not in ("true", "false"):
                del app["expose"]
        relations = [
            relation
            for relation in content.get("relations", [])
            if isinstance(relation, list)
        ]
        self.relations = {
            tuple(sorted(relation))
            for relation in relations
            if list(map(type, relation)) == [str, str]
        }
        self.machines = {
            name: dict(spec) for name, spec in content.get("machines", {}).items()
        }

    def add(self, overlay: Topology) -> None:
        for name, new in overlay.apps.items():
            old = self.apps.get(name, {})
            self.apps[name] = {
                **old,
                **new,
                "options": {**old.get("options", {}), **new.get("options", {})},
            }
        self.relations |= overlay.relations
        for name, new in overlay.machines.items():
            self.machines.setdefault(name, {}).update(new)

    def remove(self, overlay: Topology) -> None:
        self.apps = {
            name: app for name, app in self.apps.items() if name not in overlay.apps
        }
        self.machines = {
            name: spec
            for name, spec in self.machines.items()
            if name not in overlay.machines
        }
        remaining = self.relations - overlay.relations
        self.relations = {
            relation
            for relation in remaining
            if overlay.apps.keys().isdisjoint(map(_extract_app_name, relation))
        }

    def related(self, app: str) -> set[str]:
        return {
            _extract_app_name(dst)
            for relation in self.relations
            for src, dst in (relation, relation[::-1])
            if _extract_app_name(src) == app
        }

    def distances(self, start: str) -> dict[str, int]:
        distances, queue = {start: 0}, [start]
        for app in queue:
            for peer in (self.related(app) & self.apps.keys()) - distances.keys():
                distances[peer] = distances[app] + 1
                queue.append(peer)
        return distances

    def features(self) -> set:
        return {
            *self.apps,
            *(
                tuple(sorted(map(_extract_app_name, relation)))
                for relation in self.relations
            ),
        }

    def entries(self):
        for name, app in self.apps.items():
            num_units = int(app["num_units"]) if "num_units" in app else None
            is_exposed = app["expose"].lower() == "true" if "expose" in app else None
            text_fields = (
                app.get("constraints"),
                _format_pairs(app.get("options", {})) or None,
                ",".join(app.get("to", [])) or None,
            )
            yield "app", name, "", app.get(
                "charm"
            ), num_units, is_exposed, *text_fields, None
        for endpoint_a, endpoint_b in self.relations:
            yield "relation", endpoint_a, endpoint_b, *[None] * 7
        for name, spec in self.machines.items():
            yield "machine", name, "", *[None] * 6, spec.get("series")
