"""Explicit schemas for the input tables. Schema inference is not used for any format."""

_EVENT_FIELDS = "seq bigint, ts timestamp"

SCHEMAS = {
    "recipes": """
        recipe string, parent string, keyword string,
        aliases array<struct<term: string, addons: array<string>>>,
        clouds array<string>, required_apps array<string>,
        input_specs array<struct<input_key: string, input_type: string, fallback: string,
                                 choices: array<string>, max_len: int, required: boolean>>,
        allowed_options array<string>,
        overlay_rules array<struct<step_no: int, input_key: string, input_value: string,
                                   cloud: string, effect: string, file_name: string>>,
        links array<struct<app: string, input_key: string, input_value: string, url: string>>,
        templates array<struct<file_name: string, body: string>>,
        wanted array<struct<kind: string, res_name: string>>,
        virt string, image_series array<string>""",
    "deployments": """
        model string, controller string, host string, created_at timestamp, term string, recipe string,
        addons array<string>, cloud string, region string, bundle_id bigint,
        answers map<string, string>, app_options map<string, string>, failed boolean""",
    "bundle_docs": "doc_id bigint, bundle_id bigint, file_name string, body string",
    "scrape_targets": "target_id bigint, model string, job string, labels map<string, string>",
    "status_docs": f"{_EVENT_FIELDS}, model string, doc string",
    "action_results": f"""
        {_EVENT_FIELDS}, model string, session_id string, unit string, command string, exit_code int, stdout string""",
    "listings": f"{_EVENT_FIELDS}, model string, kind string, layout string, body string",
    "subnet_requests": f"""
        {_EVENT_FIELDS}, model string, net_name string, is_external boolean, network_type string, cidr string,
        gateway string, floating_range string, dns string, router string, dhcp boolean, is_shared boolean""",
    "kv_log": f"{_EVENT_FIELDS}, model string, op string, state_key string, state_value string, fallback string",
    "log_lines": f"{_EVENT_FIELDS}, host string, origin string, line string",
    "config_files": f"{_EVENT_FIELDS}, host string, model string, file_name string, body string",
    "metric_samples": f"{_EVENT_FIELDS}, model string, target_id bigint, metric string, reading double",
}
