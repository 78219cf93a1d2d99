"""Streaming jobs for incoming enrollment rows and spans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, year

from noticemill.functions.dates import parse_date_prefix
from noticemill.plans.enrollment import filter_active_rows, get_latest_active_rows
from noticemill.plans.keys import MEMBER_KEY, MEMBER_PLAN_KEY, PLAN_KEY
from noticemill.plans.lists import get_affected_plans, clean_inclusion_rows
from noticemill.plans.segments import (
    TIMELINE_KEY,
    compact_facts,
    resolve_latest_segments,
    build_span_facts,
    build_transaction_facts,
)
from noticemill.session import cached
from noticemill.settings import DEFAULTS, Settings
from noticemill.sinks.stored_tables import CompactedTable
from noticemill.sinks.workspace import Workspace
from noticemill.streaming.runner import StreamRun, deduplicate_stream

RESOLVED_SEGMENTS_SCHEMA = """mem_cod_num bigint, plan_id string, pbp string, span_start date, span_end date,
    segment_id string, segment_source string, txn_digest bigint"""
# Reserve resolved_segments version numbers between micro-batches for upserts caused by changed transactions.
VERSIONS_PER_BATCH = 1_000_000
MAX_MEMBERS_IN_FILTER = 200


def stream_current_enrollment(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each active member's latest enrollment row into ``current_enrollment/<run date>``.

    The state store holds the top-ranked row per member, so a micro-batch rewrites only the members it contains.
    Active status depends on the run date, so each date starts from scratch with its own table.
    """
    name = f"current_enrollment/{settings.run_date:%Y%m%d}"
    run = StreamRun(name, spark, source, settings)
    latest_df = get_latest_active_rows(run.arrivals("members"), settings)
    table = run.workspace.keyed_table(name, latest_df.schema, [MEMBER_KEY])
    run.drain(latest_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df))
    return table.read()


def stream_new_enrollees(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append members whose enrollment in an affected plan starts in the run year to ``letter_queue``.

    Each member is queued once per plan, unless they were already sent a letter for that plan.
    """
    run = StreamRun("new_enrollees", spark, source, settings)
    enrollees_df = deduplicate_stream(
        filter_active_rows(run.arrivals("members"), settings)
        .filter(year(parse_date_prefix("current_eff_date")) == settings.run_date.year)
        .join(
            get_affected_plans(clean_inclusion_rows(run.sources["inclusion"])),
            ["plan_id", "pbp"],
            "left_semi",
        )
        .selectExpr(MEMBER_KEY, "plan_id AS contract_id", "pbp")
    )
    sent_df = run.sources["sent_letters"].select(MEMBER_KEY, *PLAN_KEY).distinct()
    queue_table = run.workspace.batch_table("letter_queue", enrollees_df.schema)
    run.drain(
        enrollees_df,
        lambda batch_df, batch_id: queue_table.write(
            batch_id, batch_df.join(sent_df, sent_df.columns, "left_anti")
        ),
    )
    return queue_table.read()


def stream_segment_resolution(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update ``resolved_segments`` from spans that may arrive out of order.

    A segment span may only become relevant when a later package span arrives, so the facts needed for resolution
    are persisted in ``span_facts``, compacted and sorted by member. Each micro-batch recomputes only the members
    and contracts it contains. Transactions are reloaded on every run. Each stored row carries a digest of the
    transactions used to resolve it, and rows with a stale digest are recomputed at the end of the run.
    """
    run = StreamRun("segment_resolution", spark, source, settings)
    txns_df = build_transaction_facts(run.sources["enrollment_txns"])
    facts_table = CompactedTable(
        spark,
        run.workspace.table_path("span_facts"),
        txns_df.schema,
        _compact_and_sort_facts,
    )
    segments_table = run.workspace.keyed_table(
        "resolved_segments", RESOLVED_SEGMENTS_SCHEMA, MEMBER_PLAN_KEY
    )

    def upsert_segments(version: int, timeline_keys_df: DataFrame) -> None:
        member_keys = [
            key
            for (key,) in timeline_keys_df.select(MEMBER_KEY).take(
                MAX_MEMBERS_IN_FILTER + 1
            )
        ]
        if not member_keys:
            return
        # Push a short member list down to the scan. The facts are sorted by member, so most data is skipped.
        member_filter = (
            col(MEMBER_KEY).isin(member_keys)
            if len(member_keys) <= MAX_MEMBERS_IN_FILTER
            else lit(True)
        )
        facts_df = facts_table.read().unionByName(txns_df).filter(member_filter)
        with cached(
            facts_df.join(timeline_keys_df.distinct(), TIMELINE_KEY, "left_semi")
        ) as affected_df:
            digests_df = _compute_transaction_digests(
                affected_df.filter("kind = 'TXN'")
            )
            segments_table.upsert(
                version,
                resolve_latest_segments(affected_df).join(
                    digests_df, TIMELINE_KEY, "left"
                ),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            facts_table.append(batch_id, batch_df)
            upsert_segments(
                batch_id * VERSIONS_PER_BATCH, batch_df.select(*TIMELINE_KEY)
            )

    is_resumed = segments_table.next_version() > 0
    run.drain(build_span_facts(run.arrivals("enrollment_spans")), process_batch)
    if is_resumed:
        current_digests_df = _compute_transaction_digests(txns_df).withColumnRenamed(
            "txn_digest", "current_digest"
        )
        stale_df = (
            segments_table.read()
            .join(current_digests_df, TIMELINE_KEY, "left")
            .filter("NOT txn_digest <=> current_digest")
        )
        upsert_segments(
            segments_table.next_version(),
            Workspace(spark).save("outdated", stale_df.select(*TIMELINE_KEY)),
        )
    return segments_table.read().drop("txn_digest")


def _compact_and_sort_facts(facts: DataFrame) -> DataFrame:
    return compact_facts(facts).sortWithinPartitions(MEMBER_KEY)


def _compute_transaction_digests(txns_df: DataFrame) -> DataFrame:
    return txns_df.groupBy(*TIMELINE_KEY).agg(
        expr("sum(hash(row_id, pbp, start_date, segment)) AS txn_digest")
    )
