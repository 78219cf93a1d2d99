"""Entity resolution for people registered under multiple member keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from noticemill.operators.components import connected_components
from noticemill.operators.skew import HotKeys
from noticemill.plans.keys import MEMBER_KEY, PLAN_SEGMENT_KEY
from noticemill.plans.vendor import build_routed_records
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.workspace import Workspace
from noticemill.sources.tables import Sources

IDENTIFIER_KEY = ["is_card", "identifier"]


def get_member_identifiers(sources: Sources) -> DataFrame:
    """Return the distinct card IDs and beneficiary numbers for each member key, materialized as a table."""
    card_ids = sources["members"].selectExpr(
        MEMBER_KEY, "true AS is_card", "trim(member_id) AS identifier"
    )
    identifiers = card_ids.union(
        sources["enrollment_spans"].selectExpr(MEMBER_KEY, "false", "trim(hic)")
    )
    return Workspace(sources.spark).save("identifiers", identifiers.distinct())


def find_linked_members(identifiers: DataFrame) -> DataFrame:
    """Return ``person_key`` and ``group_size`` for member keys that share an identifier.

    Takes the output of :func:`get_member_identifiers`. Each member is linked only to the smallest member
    key with the same identifier, which needs one edge per member instead of one per pair.
    """
    scratch = Workspace(identifiers.sparkSession)
    valid_ids = identifiers.filter("identifier <> ''")
    shared_ids = (
        valid_ids.groupBy(*IDENTIFIER_KEY)
        .agg(F.min(MEMBER_KEY).alias("smallest"), F.max(MEMBER_KEY).alias("greatest"))
        .filter("smallest < greatest")
    )
    edges = (
        HotKeys(valid_ids, IDENTIFIER_KEY)
        .left_join(valid_ids, MEMBER_KEY, shared_ids)
        .selectExpr(f"{MEMBER_KEY} AS a", "smallest AS b")
    )
    components = scratch.save("components", connected_components(edges))
    people = components.groupBy("component").agg(
        expr("min(node) AS person_key"), expr("count(*) AS group_size")
    )
    labeled_nodes = HotKeys(components, ["component"]).left_join(
        components, "node", people
    )
    return labeled_nodes.selectExpr(f"node AS {MEMBER_KEY}", "person_key", "group_size")


def member_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group member keys that are transitively linked by shared card IDs or beneficiary numbers.

    Returns one row per member key. ``person_key`` is the smallest key in the group, and an unlinked key
    forms its own group.
    """
    identifiers = get_member_identifiers(Sources(spark, source))
    return (
        identifiers.select(MEMBER_KEY)
        .distinct()
        .join(find_linked_members(identifiers), MEMBER_KEY, "left")
        .selectExpr(
            MEMBER_KEY,
            f"coalesce(person_key, {MEMBER_KEY}) AS person_key",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def people_with_several_letters(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find people who would receive multiple letters under different member keys.

    Letters for different plan segments contradict each other, so use ``plan_segment_count`` to prioritize cases.
    """
    sources = Sources(spark, source)
    return (
        build_routed_records(sources, settings)
        .filter("route = 'mail'")
        .join(find_linked_members(get_member_identifiers(sources)), MEMBER_KEY)
        .groupBy("person_key")
        .agg(
            count("*").alias("letter_count"),
            count_distinct(*PLAN_SEGMENT_KEY).alias("plan_segment_count"),
            F.min(MEMBER_KEY).alias("first_member"),
            F.max(MEMBER_KEY).alias("last_member"),
        )
        .filter("letter_count > 1")
    )
