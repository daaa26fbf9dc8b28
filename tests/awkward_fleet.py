"""Generate a small random fleet covering the edge cases that the input rules allow.

The data is skewed: one model produces a third of all events. Timestamps fall on and near window boundaries,
and every text field has empty, null, malformed and non-ASCII values. All data, including passwords, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random

import yaml

from tests.support import timestamp_at

SKEWED_MODEL = "busy"
MODELS = [SKEWED_MODEL, "Ünï", *(f"m{number}" for number in range(38))]
APPS = [
    "web",
    "db",
    "Db",
    "logview",
    "webfront",
    "balancer",
    "control",
    "searchdb",
    "logrelay",
    "gaugeagent",
    "é",
    "𝔸",
]
STATES = ["active"] * 6 + ["error", "error", "waiting", "Active", "", None]
HOSTS = ["h1", "h1", "h1", "h2", "H2", "", "hé"]
CLOUDS = ["sky", "sky", "Sky", "rack", "", None]
PASSWORDS = ["made-up-1", "made$1up\\", "ZONE", "two words", "***", "pä"]
RESOURCE_KINDS = [
    "network",
    "subnet",
    "router",
    "port",
    "floating_ip",
    "security_group",
    "security_rule",
    "image",
    "hypervisor",
]
NETWORK_NAMES = ["a", "b", "B", "c,d", "é"]
META_LABEL_PREFIX = "__meta_kubernetes_"


def _make_input_spec(key, input_type="text", fallback=None, **extra_fields):
    return {
        "input_key": key,
        "input_type": input_type,
        "fallback": fallback,
        **extra_fields,
    }


def _make_rule(step_no, effect, file_name, **extra_fields):
    return {
        "step_no": step_no,
        "effect": effect,
        "file_name": file_name,
        **extra_fields,
    }


RECIPES = [
    {
        "recipe": "grid",
        "keyword": "containers",
        "aliases": [
            None,
            {"term": "obs", "addons": ["metricstack", None, "ghost", "artifacts"]},
            {"term": "obs"},
        ],
        "required_apps": ["web", None, "db", "web"],
        "input_specs": [
            _make_input_spec("NAME", fallback='say "hi"', max_len=3),
            _make_input_spec("NAME_LONG", required=True),
            _make_input_spec("NET", "choice", "lite", choices=["lite", None, "full"]),
            _make_input_spec("NAME", "password", "shadowed"),
            _make_input_spec("A.B|(", fallback="dots"),
            _make_input_spec("", required=True),
            _make_input_spec(None),
            None,
        ],
        "allowed_options": ["web.port", None],
        "overlay_rules": [
            _make_rule(1, "add", "one.yaml", input_key="NET", input_value="full"),
            _make_rule(1, "remove", "two.yaml", input_key="NET", input_value="full"),
            _make_rule(2, "add", "sky/three ü+.yaml", cloud="sky"),
            _make_rule(2, "add", "never.yaml", input_key="NAME_LONG"),
            _make_rule(None, "add", "never.yaml"),
            _make_rule(3, "Add", "never.yaml"),
            None,
        ],
        "links": [
            {"app": "web", "url": "http://PUBLIC_IP/PUBLIC_IP"},
            {"app": "db", "input_key": "NET", "input_value": "lite", "url": "plain"},
            {"app": None, "url": "x"},
            None,
        ],
        "templates": [
            {
                "file_name": "proxy.conf",
                "body": "NAME_LONGNAME NAME_ A.B|( AxB| é NET" * 4,
            },
            {"file_name": "nothing"},
            {"file_name": "blank", "body": ""},
            {"file_name": "", "body": "x"},
        ],
    },
    {
        "recipe": "bare.v2",
        "keyword": "containers",
        "clouds": [None],
        "aliases": [{"term": "grid"}, {"term": "obs"}],
    },
    {
        "recipe": "metal",
        "keyword": "obs",
        "clouds": ["rack", None],
        "required_apps": ["é"],
        "virt": "kvm",
        "image_series": ["ash", "ash", None, "elm"],
        "wanted": [
            {"kind": "network", "res_name": "a"},
            {"kind": "floating_ip", "res_name": "a"},
            {"kind": "network", "res_name": "a"},
            {"kind": "keypair", "res_name": "k"},
            {"kind": None, "res_name": "a"},
            None,
        ],
    },
    {
        "recipe": "boxed",
        "virt": "lxd",
        "image_series": ["ash", "elm"],
        "wanted": [{"kind": "router", "res_name": "b"}],
    },
    {
        "recipe": "metricstack",
        "parent": "grid",
        "overlay_rules": [
            _make_rule(1, "add", "one.yaml"),
            _make_rule(0, "remove", "one.yaml"),
        ],
        "templates": [
            {
                "file_name": "scrape.yaml",
                "body": "API_ENDPOINT API_PASSWORD API_ENDPOINTS",
            }
        ],
    },
    {
        "recipe": "artifacts",
        "parent": "grid",
        "clouds": ["sky"],
        "input_specs": [
            _make_input_spec("RELEASE_NAME", fallback="depot", max_len=14),
            _make_input_spec("FORCE_REINSTALL", fallback="true"),
            _make_input_spec("SECRET", "password", "made-up-stock"),
        ],
        "allowed_options": ["db.size"],
        "overlay_rules": [_make_rule(9, "add", "two.yaml")],
        "templates": [
            {"file_name": "storage.yaml", "body": "ZONE/ZONE SECRET"},
            {"file_name": "proxy.conf", "body": "x"},
        ],
    },
]


# A request that includes every add-on and passes validation, which random generation rarely produces.
_FULL_REQUEST = {
    "recipe": "grid",
    "addons": ["artifacts", "metricstack"],
    "cloud": "sky",
    "answers": {"NAME": "a", "NAME_LONG": "b", "NET": "full"},
    "app_options": {},
}


class _FleetGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def some(self, values, max_count: int) -> list:
        return self.sample(values, self.randint(0, max_count))

    def partly(self, mapping: dict, keep_probability: float = 0.8) -> dict:
        return {
            name: value
            for name, value in mapping.items()
            if self.random() < keep_probability
        }

    def model(self, num_models: int = len(MODELS)) -> str:
        return (
            SKEWED_MODEL
            if self.random() < 1 / 3
            else self.choice([*MODELS[:num_models], "stranger"])
        )

    def moment(self):
        base_seconds = self.pick(0, 3600, 86_400, 3 * 86_400, 9 * 86_400)
        return timestamp_at(
            base_seconds
            + 60 * self.randint(-12, 12)
            + self.pick(0, 0, 0, 0, 30, 1e-6, -1e-6, 0.5)
        )

    def feed(self, events) -> list[dict]:
        """Add sequence numbers and default timestamps to the events, duplicate some, and shuffle the result."""
        events = list(events)
        seq_numbers = self.sample(range(-(10**6), 10**8), len(events))
        rows = [
            {"seq": seq, "ts": self.moment(), **event}
            for seq, event in zip(seq_numbers, events)
        ]
        rows += self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def deployment(self, model: str) -> dict:
        answers = {
            "NAME": self.pick("é𝔸é", "NET", "", "$1\\", None),
            "NAME_LONG": self.pick("NAME", "NAME", "a&b/c", ""),
            "NET": self.pick("full", "full", "lite", "Full", None),
            "RELEASE_NAME": self.pick("𝔸" * 14, "x" * 15, ""),
            "FORCE_REINSTALL": self.pick("false", "True"),
            "SECRET": self.pick(*PASSWORDS, ""),
        }
        return {
            "model": model,
            "created_at": self.moment(),
            "term": self.pick(
                "grid", "obs", "containers", "artifacts", "Grid", "", None
            ),
            "recipe": self.pick(
                *["grid"] * 7,
                "bare.v2",
                "metal",
                "metal",
                "boxed",
                "artifacts",
                "gone",
                None,
            ),
            "addons": self.pick(
                None,
                [],
                ["metricstack"],
                ["artifacts", None, "metricstack", "artifacts"],
                ["ghost"],
            ),
            "cloud": self.choice(CLOUDS),
            "region": self.pick("r1", "", None),
            "bundle_id": self.pick(0, 0, 0, *range(12), None),
            "answers": self.pick(*[self.partly(answers, 0.9)] * 9, None),
            "app_options": self.pick(
                None, {}, {"web.port": None}, {"web.port": "1"}, {"db.size": "2"}
            ),
            "failed": self.pick(True, False, None),
        }

    def hardware(self) -> str | None:
        items = [
            *(
                "arch=amd64",
                "arch=",
                "arch=a=b",
                "arch",
                "=x",
                "",
                "cores=4",
                "cores=04",
                "cores=x",
                "cores=1234567890",
            ),
            *(
                "mem=7.5G",
                "mem=512",
                "mem=0.0009765625G",
                "mem=1.G",
                "mem=2g",
                "Mem=9T",
                "xmem=1",
                "mem=3\n",
            ),
            *(
                "root-disk=2T",
                "root-disk=10.99M",
                "root-disk=999999999.999999999999999999999T",
            ),
            *(
                f"availability-zone={zone}"
                for zone in ("z1", "z1", "z2", "Z2", "$1", "")
            ),
        ]
        return self.pick(
            *[" ".join(self.choices(items, k=self.randint(0, 9)))] * 9, None
        )

    def charm(self) -> str:
        return "store:ash/" + self.pick(
            "x-1", "x-1", "x-10", "x-9", "x-009", "x", "x-1234567890", "y-2-3"
        )

    def status_doc(self) -> str | None:
        def make_state(values):
            return self.pick(
                *[{"current": self.choice(values), "since": 1}] * 15, {}, None
            )

        def make_unit():
            fields = {
                "workload-status": make_state(STATES),
                "juju-status": make_state(["idle", "lost"]),
                "machine": self.pick("0", "0", "1", "10", "1/lxd/2", "9", "", None),
                "public-address": self.pick("10.0.0.1", "10.0.0.1", "$1\\", "", None),
            }
            return self.pick(*[self.partly(fields, 0.95)] * 20, None)

        def make_app(name):
            unit_names = [f"{name}/0"] * 3 + [
                f"{name}/2",
                f"{name}/10",
                f"{name}/007",
                name,
                f"{name}/1234567890",
            ]
            units = {unit_name: make_unit() for unit_name in self.some(unit_names, 5)}
            return self.pick(
                *[self.partly({"charm": self.charm(), "units": units}, 0.9)] * 20,
                {"units": None},
                None,
            )

        machines = {
            name: {
                "juju-status": make_state(["started", "started", "started", "pending"]),
                "hardware": self.hardware(),
            }
            for name in self.some(["0", "1", "2", "10", "é"], 5)
        }
        apps = {
            name: make_app(name)
            for name in ["web", "db"][: self.pick(0, 2, 2, 2, 2)] + self.some(APPS, 6)
        }
        text = json.dumps(
            {**self.partly({"machines": machines}, 0.95), "applications": apps},
            indent=self.pick(None, 1),
        )
        malformed_docs = [
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            '{"applications": []}',
            "{'applications': {}}",
            "",
            None,
        ]
        return (
            self.choice(malformed_docs)
            if self.random() < 0.15
            else self.pick(text, f" {text}\r\n")
        )

    def action(self) -> dict:
        addresses = [
            "10.0.0.9\nsecond\n",
            " 10.0.0.8 \r\n",
            "API_PASSWORD",
            "\nlate",
            "end\r",
            "",
        ]
        command, units, outputs = self.pick(
            (
                "is-leader",
                ["web/0", "web/10", "web/2", "web"],
                ["True\n", "\t True\r\n", "true", "True\x0b", "False"],
            ),
            (
                "smoke-test",
                ["web/0", "web/2", "db/0"],
                [
                    "a\r\nstatus: completed!",
                    " status: completed",
                    "a\rstatus: completed",
                ],
            ),
            ("ingress-address", ["web/0", "balancer/0", "logview/0"], addresses),
            ("private-address", ["web/0", "balancer/0"], addresses),
            (
                "resolver-config",
                ["web/0", "db/0"],
                [
                    "#nameserver a\n\nnameserver \t b c\r\nnameserver d",
                    "nameserver \r\n",
                    "nameserver\n",
                ],
            ),
            (
                "auth-record",
                ["control/0"],
                ["made$1up\\,u,1\n", "API_ENDPOINT\r\nx,y", ",u"],
            ),
            ("cluster-name", ["searchdb/0"], ['"a"b"\n', '""']),
            ("cluster-info", [None], ["\x1b[0;36mcore\x1b[m\r\nup\x1b[\x1b[0mm\n"]),
            ("pkg-init", [None], ["set up"]),
            ("pod-wait", [None], ["waiting"]),
        )
        return {
            "model": self.model(16),
            "session_id": self.pick("s1", "s1", "S1", "", None),
            "unit": self.pick(*units, *units, *units, None),
            "command": command,
            "exit_code": self.pick(0, 1, 1, -1, None),
            "stdout": self.pick(*outputs, *outputs, None),
        }

    def resource(self, kind: str) -> dict:
        details = {
            "port": ["network:router_gateway", "network:router_interface"],
            "floating_ip": [
                *(f"10.0.0.{host}" for host in (1, 2, 3, 4, 6)),
                "10.0.16.0",
                "10.0.0.02",
                "10.0.0",
                "10.0.0.256",
            ],
            "security_rule": [
                "ingress icmp",
                "ingress tcp 22-22",
                "ingress tcp 22-220",
            ],
            "hypervisor": [
                '{"arch": "x86_64"}',
                '{"n": 1, "arch": "aarch64"}',
                '{"arch": "mips"}',
                '{"arch": "aarch64"',
            ],
        }
        names = {
            "subnet": ["a_subnet", "b_subnet"],
            "router": ["provider-router", "b"],
            "image": ["ash-lxd", "elm-kvm-amd64"],
        }
        return {
            "id": self.pick(*"112345", ""),
            "name": self.pick(*names.get(kind, NETWORK_NAMES), 'say "x"', ""),
            "parent_kind": self.pick(kind, kind, "network", "volume", ""),
            "parent_id": self.pick(*"112345", ""),
            "detail": self.pick(*details.get(kind, ["x"]), ""),
            "extra": "ignored",
        }

    def listing(self) -> dict:
        kind = self.choice(RESOURCE_KINDS)
        layout = self.pick(*["json", "csv", "table"] * 6, "xml")
        resources = [self.resource(kind) for _ in range(self.randint(0, 8))]
        columns = self.sample(list(self.resource(kind)), self.pick(6, 6, 6, 5))
        header = [self.pick(name, name.upper(), name.title()) for name in columns]
        rows = [[resource[name] for name in columns] for resource in resources]
        line_ending = self.pick("\n", "\r\n")
        if layout == "json":
            body = json.dumps(
                [
                    {
                        name: cell or self.pick("", None)
                        for name, cell in zip(header, row)
                    }
                    for row in rows
                ]
                + [None]
            )
            body = self.pick(*[body] * 12, body[:-1], body + "]", "{}")
        elif layout == "csv":
            buffer = io.StringIO()
            quoting = self.pick(csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
            csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
                [[], header, [], *rows]
            )
            body = buffer.getvalue()
        else:
            body = line_ending.join(
                [
                    "notice | id |",
                    "+--+",
                    *(f"| {'  | '.join(row)} |" for row in [header, *rows]),
                    "+--+",
                ]
            )
        return {
            "model": self.model(12),
            "kind": kind,
            "layout": layout,
            "body": self.pick(*[body] * 12, "denied\n", "", None),
        }

    def subnet_request(self) -> dict:
        cidrs = [
            "10.0.0.0/24",
            "10.0.0.77/24",
            "10.0.0.0/16",
            "10.0.0.0/29",
            "10.0.0.8/30",
            "255.255.255.255/1",
        ]
        ranges = [
            "10.0.0.1:10.0.0.2",
            "10.0.0.2:10.0.0.7",
            "10.0.0.3:10.0.0.3",
            "10.0.0.4:10.0.200.0",
        ]
        return {
            "model": self.model(12),
            "net_name": self.pick(*NETWORK_NAMES, *NETWORK_NAMES, "", None),
            "is_external": self.random() < 0.5,
            "network_type": self.pick("vxlan", "vlan", "flat", "VLAN", "", None),
            "cidr": self.pick(
                *cidrs * 6,
                "10.0.0.0/31",
                "10.0.0.0/0",
                "10.0.00.0/24",
                "10.0.0.0/24\n",
                "10.0.0.0",
                None,
            ),
            "gateway": self.pick(*["", None] * 4, "10.0.0.0", "10.0.1.0", "gateway"),
            "floating_range": self.pick(
                *ranges * 2,
                "",
                None,
                None,
                "10.0.0.3:10.0.0.2",
                "10.0.0.1:10.0.0.2:10.0.0.3",
            ),
            "dns": self.pick("a, b", "", None),
            "router": self.pick("provider-router", "b", "gone", "", None),
            "dhcp": self.pick(True, False, None),
            "is_shared": self.pick(True, False, None),
        }

    def state_access(self) -> dict:
        step_keys = [
            f"{step}.after-deploy.result"
            for step in ("01_a", "02_", "10_é", "1_x", "03_a.b")
        ]
        key_suffix = self.pick(
            *step_keys,
            "client.path",
            "04_go-native.native-enabled",
            "01_a",
            "01_a.",
            "",
            "x\ny",
        )
        return {
            "model": self.model(16),
            "op": self.pick("set", "set", "get", "get", "SET"),
            "state_key": self.pick(
                *[
                    f"deploy.{self.pick('grid', 'grid', 'grid', 'bare.v2', '')}.{key_suffix}"
                ]
                * 9,
                "",
                None,
            ),
            "state_value": self.pick("true", "false", "None", "", None),
            "fallback": self.pick("spare", None),
        }

    def log_line(self) -> dict:
        words = [
            "web",
            "db",
            "ERROR",
            "failure",
            "Failedfail",
            "timeout",
            "IGNORED",
            "step 12",
            "\n",
            "𝔸",
            "٣",
            "\x1b[1;2m",
        ]
        leaked_secrets = [
            f"{prefix}{secret}" for secret in PASSWORDS for prefix in ("key=", "'", "x")
        ]
        message = " ".join(
            self.choices(words * 4 + leaked_secrets, k=self.randint(0, 4))
        )
        if len(message) % 5 == 1:
            message = f"GET /{message[:1]}?x/y {498 + len(message) % 4} {len(message)}ms{message[-1:]}"
        tag = f"deploy/grid: [{self.pick('DEBUG', 'INFO')}] ({self.pick('c', 'c', '[DEBUG]')}:{self.model(6)})"
        malformed_tags = [
            tag,
            f" {tag} ",
            tag.replace("grid", "a b") + " ",
            "[INFO] ",
            "[test]",
            "",
        ]
        line = (
            self.pick(
                *[f"{tag} "] * 9,
                f"de\x1b[0m{tag[2:]} ",
                "[info] ",
                "\x1b[33m[test]\x1b[0m ",
                *malformed_tags,
            )
            + message
        )
        return {
            "host": self.pick(*HOSTS, None),
            "origin": self.pick("system", "container", "other"),
            "line": self.pick(*[line] * 30, None),
        }

    def yaml_file(self, content) -> str | None:
        text = yaml.safe_dump(
            content,
            default_flow_style=self.pick(True, False, None),
            sort_keys=False,
            allow_unicode=True,
        )
        return self.pick(
            *[text, "# note\n" + text.replace("\n", "\r\n")] * 25,
            "a: {b\n",
            "- a\n",
            "a: 1\n---\nb: 2\n",
            "",
            None,
        )

    def bundle(self) -> str | None:
        def make_app():
            attributes = {
                "charm": self.charm(),
                "num_units": self.pick(0, 1, 2, "03", "many", 1234567890),
                "expose": self.pick(True, "FALSE", "yes"),
                "constraints": self.hardware() or "",
                "options": {
                    key: self.pick("1.10", "0443", "a: b #c", "", "é")
                    for key in self.some(["a", "a-b", "B"], 3)
                },
                "to": self.choices(
                    [0, 1, "lxd:1", "a:b:2", "new"], k=self.randint(1, 2)
                ),
            }
            return self.pick(*[self.partly(attributes, 0.6)] * 6, True, "all")

        def make_endpoint():
            return self.choice(APPS) + self.pick("", "", ":x", ":x:y")

        relations = [
            [make_endpoint() for _ in range(self.pick(*[2] * 9, 1, 3))]
            for _ in range(self.randint(0, 14))
        ]
        sections = {
            self.pick("applications", "services"): {
                name: make_app() for name in self.some(APPS, 10)
            },
            "relations": [
                *relations,
                *(relation[::-1] for relation in relations[:2]),
                "stray",
                ["web", ["db", "Db"]],
            ],
            "machines": {
                name: self.partly({"series": self.pick("ash", "elm")})
                for name in self.some([0, 1, 2, 3], 3)
            },
        }
        return self.yaml_file(self.partly(sections, 0.9))

    def config_file(self) -> dict:
        def make_values(depth: int):
            nested = (
                {
                    key: make_values(depth + 1)
                    for key in self.some(["a", "b", "A"], 3 - depth)
                }
                if depth < 3
                else {}
            )
            return (
                self.pick(nested, nested, "7.10", "", "no", [], ["x", {"k": ["y"]}])
                if depth
                else nested
            )

        def make_entries(kind: str) -> list:
            settings = {
                "user": "u",
                "cluster": "c",
                "token": self.pick("made-up", "0443", ""),
            }
            entries = (
                {"name": self.pick(*MODELS[:3], "x"), kind: self.partly(settings, 0.6)}
                for _ in range(self.randint(0, 4))
            )
            return [self.partly(entry, 0.85) for entry in entries]

        name = self.pick(
            "config",
            "config.new",
            "config.backup.",
            "config.backup.",
            "values-old.yaml",
            "values-new.yaml",
            "values.set",
        )
        if name == "values.set":
            body = self.pick(
                *[
                    ",".join(
                        self.choices(
                            ["a=1", "a.b=x=y", "a.b.a=", "b.A= z", "flag", "", "=e"],
                            k=3,
                        )
                    )
                ]
                * 9,
                None,
            )
        elif name.startswith("values"):
            body = self.yaml_file(make_values(0))
        else:
            sections = {
                f"{kind}s": make_entries(kind)
                for kind in ("user", "cluster", "context")
            }
            body = self.yaml_file(
                self.partly({"current-context": "old", **sections}, 0.95)
            )
        if name == "config.backup.":
            name += self.pick(
                f"2024-03-0{self.randint(1, 3)}T0{self.randint(0, 3)}:{self.randint(10, 13)}",
                "é",
                "",
            )
        return {
            "host": self.choice(HOSTS),
            "model": self.pick(None, None, *MODELS[:4]),
            "file_name": name,
            "body": body,
        }

    def target(self, target_id: int) -> dict:
        labels = {
            "__address__": "10.0.0.1:1",
            "zone": self.pick("own", None),
            f"{META_LABEL_PREFIX}namespace": self.pick(
                "default", "default", "default", "default\n", None
            ),
            f"{META_LABEL_PREFIX}service_name": "kubernetes",
            f"{META_LABEL_PREFIX}endpoint_port_name": "https",
            f"{META_LABEL_PREFIX}node_name": self.pick("n1", "$1\\\n", "", None),
            **{
                f"{META_LABEL_PREFIX}node_label_{name}": self.pick("z1", "", None)
                for name in self.some(["zone", "", "__address__", "a\nb"], 4)
            },
        }
        job = self.pick("api-endpoints", "nodes", "nodes", "containers", "agents")
        return {
            "target_id": target_id,
            "model": self.model(8),
            "job": job,
            "labels": self.pick(*[self.partly(labels, 0.9)] * 9, None),
        }

    def samples(self):
        for target_id in [0] * 8 + [*range(1, 26), 99]:
            model = self.model(3)
            seconds = self.pick(3600, 7200, 86_400) - self.randint(0, 900)
            for step in range(self.randint(1, 50)):
                seconds += self.pick(
                    *[30] * 20, 0, 29.5, 45, 44.999999, 120, 120.000001, 300, 4000
                )
                readings = {
                    "up": self.pick(1, 1, 0, 2),
                    "cpu_percent": self.pick(*[self.uniform(90, 99)] * 25, 90, 5),
                    "mem_percent": self.pick(40, 40, 41, target_id, 99),
                    "disk_percent": 80 + step * (target_id % 3) + self.random(),
                    "requests_total": step % 17 * 10,
                }
                for metric, reading in self.partly(readings, 0.95).items():
                    invalid_value = self.pick(
                        float("nan"), float("inf"), float("-inf"), None
                    )
                    value = invalid_value if self.random() < 0.03 else float(reading)
                    yield {
                        "ts": timestamp_at(seconds),
                        "model": model,
                        "target_id": target_id,
                        "metric": metric,
                        "reading": value,
                    }


def generate_edge_case_fleet(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen = _FleetGenerator(seed)
    files = ["bundle.yaml", "one.yaml", "two.yaml", "sky/three ü+.yaml"]
    uploads = [
        (bundle_id, name)
        for bundle_id in range(11)
        for name in files
        for _ in range(gen.pick(*[1, 2] * 9, 0))
    ]
    log_burst = [
        {
            **gen.log_line(),
            "host": "h1",
            "ts": timestamp_at(86_400 + gen.randint(-200, 200)),
        }
        for _ in range(120)
    ]
    return {
        "recipes": RECIPES,
        "deployments": [
            {**gen.deployment(SKEWED_MODEL), **_FULL_REQUEST},
            *map(gen.deployment, MODELS[1:]),
        ],
        "bundle_docs": [
            {
                "doc_id": doc_id,
                "bundle_id": bundle_id,
                "file_name": name,
                "body": gen.bundle(),
            }
            for doc_id, (bundle_id, name) in enumerate(
                gen.sample(uploads, len(uploads))
            )
        ],
        "scrape_targets": [gen.target(target_id) for target_id in range(30)],
        "status_docs": gen.feed(
            {"model": gen.model(34), "doc": gen.status_doc()} for _ in range(400)
        ),
        "action_results": gen.feed(gen.action() for _ in range(1200)),
        "listings": gen.feed(gen.listing() for _ in range(400)),
        "subnet_requests": gen.feed(gen.subnet_request() for _ in range(200)),
        "kv_log": gen.feed(gen.state_access() for _ in range(1200)),
        "log_lines": gen.feed([*(gen.log_line() for _ in range(1200)), *log_burst]),
        "config_files": gen.feed(gen.config_file() for _ in range(400)),
        "metric_samples": gen.feed(gen.samples()),
    }
