"""Baseline resources that every cloud deployment needs before handover: images, keys, networks and firewall rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    min_by,
    when,
)

from fleetscope.functions.json_text import parse_json_strict
from fleetscope.functions.lists import compact_or_empty, literal_struct_array
from fleetscope.operators.joins import with_exists_flag
from fleetscope.operators.reconcile import match_existing, find_missing_resources
from fleetscope.sinks.outputs import OutputWriter
from fleetscope.sources.listings import (
    get_current_and_unreadable_listings,
    get_current_inventory,
    get_current_listings,
    explode_resources,
)
from fleetscope.sources.tables import Source, read_table, read_tables
from fleetscope.storage import checkpoint_df

FLOATING_POOL_TARGET = 10

# Ingress rules required in every security group. ``detail`` is the rule's text as it appears in listings.
_RULE_SCHEMA = (
    "direction string, protocol string, port_min int, port_max int, detail string"
)
BASELINE_RULES = [
    ("ingress", "icmp", None, None, "ingress icmp"),
    ("ingress", "tcp", 22, 22, "ingress tcp 22-22"),
]

# The system image required for each virtualisation type and architecture.
_IMAGE_SCHEMA = """
    image_virt string, arch string, image_arch string, image_type string, disk_format string, firmware string"""
IMAGE_VARIANTS = [
    ("kvm", "x86_64", "amd64", "disk1.img", "raw", "bios"),
    ("kvm", "aarch64", "arm64", "uefi1.img", "qcow2", "uefi"),
    ("lxd", "x86_64", "amd64", "root.tar.xz", "raw", None),
]

_NAMED_REQUIRED_RESOURCES = "filter(nvl(wanted, array()), want -> want.kind IS NOT NULL AND want.res_name IS NOT NULL)"


def cloud_baseline_setup(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    pool_target: int = FLOATING_POOL_TARGET,
) -> DataFrame:
    """Compute how many of each resource a deployment must still create to satisfy its recipe.

    KVM clouds also need a pool of ``pool_target`` floating IPs, reported under the resource
    name '*'. Writes ``plan`` and ``unreadable_listings``.
    """
    deployments, recipes, listings = read_tables(
        spark, source, "deployments", "recipes", "listings"
    )
    named_resources = recipes.selectExpr(
        "recipe", f"inline(array_distinct({_NAMED_REQUIRED_RESOURCES}))"
    ).filter("kind != 'floating_ip'")
    pools = recipes.filter("virt = 'kvm'").selectExpr(
        "recipe", "'floating_ip' AS kind", "'*' AS res_name"
    )
    current_listings, unreadable_listings = get_current_and_unreadable_listings(
        listings
    )
    is_pool = col("kind") == "floating_ip"
    resources = explode_resources(current_listings).withColumn(
        "res_name", when(is_pool, "*").otherwise(col("res_name"))
    )
    plan = match_existing(
        deployments.join(named_resources.unionByName(pools), "recipe"), resources
    ).select(
        "model",
        "kind",
        "res_name",
        "existing",
        when(~is_pool, col("existing_id")).alias("existing_id"),
        greatest(
            when(is_pool, pool_target).otherwise(1) - col("existing"), lit(0)
        ).alias("to_create"),
    )
    return OutputWriter(spark, out_dir, "cloud_baseline_setup").tables(
        plan=plan, unreadable_listings=unreadable_listings
    )["plan"]


def security_rule_plan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Mark each security group's ICMP and SSH rules as 'create' or 'reuse'. Writes ``rules_to_create``."""
    inventory = checkpoint_df(
        get_current_inventory(
            read_table(spark, source, "listings"), "security_group", "security_rule"
        )
    )
    required_rules = (
        inventory.filter("kind = 'security_group'")
        .groupBy("model", col("resource_id").alias("group_id"))
        .agg(min_by("res_name", "pos").alias("group_name"))
        .select("*", inline(literal_struct_array(BASELINE_RULES, _RULE_SCHEMA)))
    )
    existing_rules = inventory.filter("kind = 'security_rule'").withColumnRenamed(
        "parent_id", "group_id"
    )
    plan = checkpoint_df(
        with_exists_flag(
            required_rules, existing_rules, ["model", "group_id", "detail"], "present"
        )
        .withColumn("decision", expr("IF(present, 'reuse', 'create')"))
        .select(
            "model",
            "group_id",
            "protocol",
            "group_name",
            "direction",
            "port_min",
            "port_max",
            "decision",
        )
    )
    rules_to_create = plan.filter("decision = 'create'").drop("decision")
    OutputWriter(spark, out_dir, "security_rule_plan").table(
        "rules_to_create", rules_to_create
    )
    return plan


def image_import_plan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Find each cloud deployment's missing system images, one per release and hypervisor architecture.

    Container clouds need one image per release, regardless of their hypervisors. Writes ``plan`` and
    ``unusable_hypervisors`` (those with an unreadable or unsupported architecture).
    """
    deployments, recipes, listings = read_tables(
        spark, source, "deployments", "recipes", "listings"
    )
    inventory = checkpoint_df(get_current_inventory(listings, "hypervisor", "image"))
    hypervisors = (
        inventory.filter("kind = 'hypervisor'")
        .select("model", "resource_id", "res_name", "detail")
        .withColumn("arch", parse_json_strict("detail", "struct<arch: string>")["arch"])
    )
    candidate_images = (
        recipes.select(
            "recipe",
            "virt",
            explode(array_distinct(compact_or_empty("image_series"))).alias("series"),
        )
        .select("*", inline(literal_struct_array(IMAGE_VARIANTS, _IMAGE_SCHEMA)))
        .filter("virt = image_virt")
        .withColumn(
            "res_name",
            expr("concat_ws('-', series, virt, IF(virt = 'kvm', image_arch, NULL))"),
        )
    )
    required_images = with_exists_flag(
        deployments.join(candidate_images, "recipe"),
        hypervisors,
        ["model", "arch"],
        "runs_arch",
    ).filter("runs_arch OR virt = 'lxd'")
    plan = find_missing_resources(
        required_images, inventory.filter("kind = 'image'"), ["model", "res_name"]
    ).selectExpr(
        "model",
        "res_name AS image_name",
        "series",
        "arch",
        "image_arch",
        "image_type",
        "disk_format",
        "firmware",
    )
    supported_archs = [arch for _, arch, *_ in IMAGE_VARIANTS]
    problem = when(isnull("arch"), "unreadable").when(
        ~col("arch").isin(supported_archs), "unsupported"
    )
    unusable_hypervisors = hypervisors.withColumn("problem", problem).filter(
        "problem IS NOT NULL"
    )
    return OutputWriter(spark, out_dir, "image_import_plan").tables(
        plan=plan, unusable_hypervisors=unusable_hypervisors
    )["plan"]


def cloud_verify(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Run acceptance checks that every resource named in a cloud deployment's recipe exists.

    ``unlisted`` counts the checks that fail because their resource kind was never listed. Writes
    ``verdicts`` and ``checks``.
    """
    deployments, recipes, listings = read_tables(
        spark, source, "deployments", "recipes", "listings"
    )
    named_resources = recipes.selectExpr(
        "recipe", f"posexplode({_NAMED_REQUIRED_RESOURCES}) AS (check_no, want)"
    )
    required_resources = deployments.join(named_resources, "recipe").select(
        "model", "check_no", "want.*"
    )
    current_listings = checkpoint_df(
        get_current_listings(
            listings.join(named_resources.select("want.kind"), "kind", "left_semi")
        )
    )
    checks = with_exists_flag(
        match_existing(required_resources, explode_resources(current_listings)),
        current_listings,
        ["model", "kind"],
        "listed",
    )

    writer = OutputWriter(spark, out_dir, "cloud_verify")
    checks = writer.table("checks", checks.withColumn("passes", col("existing") > 0))
    verdicts = checks.groupBy("model").agg(
        expr("IF(bool_and(passes), 'pass', 'fail') AS verdict"),
        expr("int(count(*)) AS checks"),
        expr("int(count_if(passes)) AS passed"),
        expr("int(count_if(NOT listed)) AS unlisted"),
        expr("min_by(kind, check_no) FILTER (WHERE NOT passes) AS failed_kind"),
        expr("min_by(res_name, check_no) FILTER (WHERE NOT passes) AS failed_name"),
    )
    return writer.table("verdicts", verdicts)
