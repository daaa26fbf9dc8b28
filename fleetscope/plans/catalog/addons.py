"""Post-deployment settings and reports, generated once a deployment's apps are running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    expr,
    inline,
    isnull,
    length,
    lit,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from fleetscope.functions.text import (
    base64_text,
    fill_placeholders,
    null_if_empty,
    without_colours,
    remove_double_quotes,
)
from fleetscope.operators.events import latest_value
from fleetscope.plans.state.store import get_latest_writes
from fleetscope.plans.status.placement import summarise_zones
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.actions import get_api_endpoints, get_first_output_lines
from fleetscope.sources.catalog import (
    allows_cloud,
    answer_matches,
    build_model_profiles,
    get_template_body,
    filter_by_addon,
)
from fleetscope.sources.status import get_current_status, get_first_units
from fleetscope.sources.tables import Source, read_tables
from fleetscope.storage import checkpoint_df

CONTROL_APP = "control"
API_PORT = 6443
LOG_SHIPPING_PORT = 5044
MAX_RELEASE_NAME_LENGTH = 14

_REQUEST_COLUMNS = ("model", "recipe", "addons", "answers")
_CLIENT_PATH_KEY = ".client.path"
_INTEGRATION_KEY = ".04_go-native.native-enabled"


def service_endpoint_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """List the endpoints of each deployment's dashboards, log sinks and consoles. Writes ``endpoints``.

    Each link uses the address of its app's first listed unit; the endpoint is null if there is no address.
    """
    deployments, recipes, status_docs = read_tables(
        spark, source, "deployments", "recipes", "status_docs"
    )
    matching_links = transform(
        F.filter("links", answer_matches), lambda link: struct(link["app"], link["url"])
    )
    endpoints = (
        build_model_profiles(deployments.select(*_REQUEST_COLUMNS), recipes, "links")
        .select("model", inline(array_distinct(matching_links)))
        .dropna()
        .join(
            get_first_units(get_current_status(status_docs)), ["model", "app"], "left"
        )
        .selectExpr(
            "model",
            "app",
            "url",
            "public_address AS address",
            "replace(url, 'PUBLIC_IP', public_address) AS endpoint",
        )
    )
    return OutputWriter(spark, out_dir, "service_endpoint_report").table(
        "endpoints", endpoints
    )


def log_collector_wiring(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the settings that connect the shipper, proxy and search store to each deployed log viewer.

    ``wired`` is true if all settings are non-null. Writes ``wiring``, and ``settings`` with one row per
    model, app and non-null setting.
    """
    deployments, recipes, status_docs, results = read_tables(
        spark, source, "deployments", "recipes", "status_docs", "action_results"
    )
    viewers = (
        get_current_status(status_docs)
        .filter("map_contains_key(applications, 'logview')")
        .selectExpr(
            "model",
            "get(map_values(applications['webfront'].units), 0).`public-address` AS proxy_address",
        )
    )
    wiring = (
        build_model_profiles(
            deployments.select(*_REQUEST_COLUMNS), recipes, "templates"
        )
        .join(viewers, "model")
        .join(
            get_first_output_lines(
                results, "logview/0", "ingress-address", "viewer_address"
            ),
            "model",
            "left",
        )
        .join(
            get_first_output_lines(
                results, "searchdb/0", "cluster-name", "quoted_name"
            ),
            "model",
            "left",
        )
        .select(
            "model",
            concat("viewer_address", lit(f":{LOG_SHIPPING_PORT}")).alias("ship_to"),
            null_if_empty(remove_double_quotes("quoted_name")).alias("cluster_name"),
            base64_text(get_template_body("proxy.conf")).alias("proxy_template"),
            "proxy_address",
        )
    )
    writer = OutputWriter(spark, out_dir, "log_collector_wiring")
    wiring = writer.table(
        "wiring", wiring.withColumn("wired", concat(*wiring.columns).isNotNull())
    )
    settings = wiring.selectExpr(
        "model",
        """stack(4, 'logshipper', 'ship_to', ship_to,
                    'logview', 'cluster_name', cluster_name,
                    'logview', 'proxy_address', proxy_address,
                    'webfront', 'proxy_template', proxy_template) AS (app, setting_name, setting)""",
    )
    writer.table("settings", settings.dropna())
    return wiring


def scrape_config_render(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Render each monitored cluster's scrape configuration with its API endpoint and password.

    Missing inputs are reported in ``outcome``. No step can raise on a data value, so passwords never
    leak into logs or error messages. Writes ``scrape_configs``.
    """
    deployments, recipes, results = read_tables(
        spark, source, "deployments", "recipes", "action_results"
    )
    inputs = (
        build_model_profiles(
            filter_by_addon(deployments, "metricstack").select(*_REQUEST_COLUMNS),
            recipes,
            "templates",
        )
        .select("model", get_template_body("scrape.yaml").alias("template"))
        .join(get_api_endpoints(results), "model", "left")
        .join(
            get_first_output_lines(results, "control/0", "auth-record", "auth_record"),
            "model",
            "left",
        )
        .withColumn("password", null_if_empty(substring_index("auth_record", ",", 1)))
    )
    outcome = expr(
        """CASE WHEN endpoint IS NULL THEN 'no_endpoint' WHEN password IS NULL THEN 'no_password'
                WHEN template IS NULL THEN 'no_template' ELSE 'rendered' END"""
    )
    rendered = fill_placeholders(
        "template", expr("map('API_ENDPOINT', endpoint, 'API_PASSWORD', password)")
    )
    configs = inputs.select(
        "model",
        outcome.alias("outcome"),
        "endpoint",
        when(outcome == "rendered", rendered).alias("config"),
    )
    return OutputWriter(spark, out_dir, "scrape_config_render").table(
        "scrape_configs", configs
    )


def artifact_store_setup(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate each artifact store request and render its storage class for the model's first zone.

    The release name and cloud are validated before rendering. Writes
    ``storage_classes`` and ``refused``.
    """
    deployments, recipes, status_docs = read_tables(
        spark, source, "deployments", "recipes", "status_docs"
    )
    requests = (
        build_model_profiles(
            filter_by_addon(deployments, "artifacts").select(
                *_REQUEST_COLUMNS, "cloud"
            ),
            recipes,
            "templates",
        )
        .withColumn(
            "clouds", recipes.filter("recipe = 'artifacts'").select("clouds").scalar()
        )
        .withColumn("release_name", col("answers")["RELEASE_NAME"])
        .join(
            summarise_zones(get_current_status(status_docs)).selectExpr(
                "model", "first_zone AS zone"
            ),
            "model",
            "left",
        )
    )
    outcome = (
        when(length("release_name") > MAX_RELEASE_NAME_LENGTH, "name_too_long")
        .when(~allows_cloud("clouds"), "cloud_refused")
        .when(isnull("zone"), "no_zone")
        .otherwise("planned")
    )
    rendered = when(
        col("outcome") == "planned",
        replace(get_template_body("storage.yaml"), lit("ZONE"), "zone"),
    )
    setup = checkpoint_df(
        requests.withColumn("outcome", outcome).select(
            "model", "outcome", "release_name", "zone", rendered.alias("storage_class")
        )
    )
    OutputWriter(spark, out_dir, "artifact_store_setup").tables(
        storage_classes=setup.filter("outcome = 'planned'").drop("outcome"),
        refused=setup.filter("outcome != 'planned'").select(
            "model", "outcome", "release_name"
        ),
    )
    return setup


def cluster_summary_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Report each container cluster's client path, native cloud integration status and description.

    The description is null if the latest ``cluster-info`` command failed. Writes ``report`` as JSON lines.
    """
    deployments, recipes, kv_log, results = read_tables(
        spark, source, "deployments", "recipes", "kv_log", "action_results"
    )
    clusters = deployments.join(
        recipes.filter("keyword = 'containers'"), "recipe", "left_semi"
    )
    for name, suffix in (
        ("client_path", _CLIENT_PATH_KEY),
        ("native", _INTEGRATION_KEY),
    ):
        latest_writes = get_latest_writes(
            kv_log.filter(col("state_key").endswith(suffix))
        )
        clusters = clusters.withColumn(
            "state_key", concat(lit("deploy."), "recipe", lit(suffix))
        ).join(
            latest_writes.select("model", "state_key", col("state_value").alias(name)),
            ["model", "state_key"],
            "left",
        )
    descriptions = (
        results.filter("command = 'cluster-info'")
        .groupBy("model")
        .agg(latest_value(expr("IF(exit_code = 0, stdout, NULL)")).alias("description"))
    )
    report = checkpoint_df(
        clusters.join(descriptions, "model", "left").select(
            "model",
            "client_path",
            expr(
                "decode(native, 'true', 'enabled', 'false', 'failed', 'unavailable') AS integration"
            ),
            without_colours("description").alias("cluster_info"),
        )
    )
    OutputWriter(spark, out_dir, "cluster_summary_report").json_lines("report", report)
    return report


def cluster_verify(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Run acceptance checks on each container cluster's recorded data and report the first failed check.

    'client': a client path is stored. 'address': the control app's first listed unit has a public address.
    'info': the latest ``cluster-info`` command succeeded. Writes ``verdicts``, and ``checks`` with all three results.
    """
    deployments, recipes, kv_log, status_docs, results = read_tables(
        spark,
        source,
        "deployments",
        "recipes",
        "kv_log",
        "status_docs",
        "action_results",
    )
    client_paths = get_latest_writes(
        kv_log.filter(col("state_key").endswith(_CLIENT_PATH_KEY))
    )
    addresses = get_first_units(get_current_status(status_docs)).filter(
        col("app") == CONTROL_APP
    )
    exit_codes = (
        results.filter("command = 'cluster-info'")
        .groupBy("model")
        .agg(latest_value("exit_code").alias("code"))
    )
    checks = {
        "client": "nvl(state_value, '') != ''",
        "address": "nvl(public_address, '') != ''",
        "info": "code <=> 0",
    }
    verdicts = (
        deployments.join(
            recipes.filter("keyword = 'containers'"), "recipe", "left_semi"
        )
        .select(
            "model",
            concat(lit("deploy."), "recipe", lit(_CLIENT_PATH_KEY)).alias("state_key"),
        )
        .join(client_paths, ["model", "state_key"], "left")
        .join(addresses, "model", "left")
        .join(exit_codes, "model", "left")
        .withColumns(
            {f"{name}_ok": expr(condition) for name, condition in checks.items()}
        )
        .withColumn(
            "failed_check",
            coalesce(*(when(~col(f"{name}_ok"), name) for name in checks)),
        )
        .selectExpr(
            "model",
            "nvl2(failed_check, 'fail', 'pass') AS verdict",
            *(f"{name}_ok" for name in checks),
            f"IF(address_ok, public_address || ':{API_PORT}', NULL) AS endpoint",
            "failed_check",
        )
    )
    writer = OutputWriter(spark, out_dir, "cluster_verify")
    stored_verdicts = writer.table("verdicts", verdicts)
    writer.table(
        "checks",
        stored_verdicts.unpivot(
            "model",
            [col(f"{name}_ok").alias(name) for name in checks],
            "check",
            "passed",
        ),
    )
    return stored_verdicts
