"""Streaming jobs for sent letters and vendor responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from noticemill.operators.skew import HotKeys
from noticemill.plans.keys import MEMBER_KEY, PLAN_SEGMENT_KEY
from noticemill.session import cached
from noticemill.settings import DEFAULTS, Settings
from noticemill.sources.inbox import LINE_KEY, get_data_lines, parse_mail_dates
from noticemill.streaming.runner import StreamRun, deduplicate_stream

SENT_GROUP_KEY = ["file_date", *PLAN_SEGMENT_KEY]
SENT_SUMMARY_SCHEMA = "file_date date, contract_id string, pbp string, segment_id string, member_count bigint, record_id_count bigint"


def stream_mail_dates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest the vendor's mail dates, writing deduplicated valid lines to ``usable_mail_dates``.

    Invalid response lines go to ``mail_date_quarantine`` with their raw text and rejection reason.
    """
    run = StreamRun("mail_dates", spark, source, settings)
    parsed_df = parse_mail_dates(
        get_data_lines(run.arrivals("inbox_lines"), "maildates")
    )
    # Only quarantined lines need their raw text, so null it out on valid lines to reduce state size.
    lines_df = deduplicate_stream(
        parsed_df.withColumn(
            "line_text", expr("if(line_status = 'ok', NULL, line_text)")
        )
    )
    valid_table = run.workspace.batch_table(
        "usable_mail_dates", lines_df.select(*LINE_KEY, "record_id", "mail_date").schema
    )
    quarantine_table = run.workspace.batch_table(
        "mail_date_quarantine", lines_df.drop("record_id", "mail_date").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_table.write(batch_id, batch_df.filter("line_status = 'ok'"))
            quarantine_table.write(batch_id, batch_df.filter("line_status <> 'ok'"))

    run.drain(lines_df, process_batch)
    return valid_table.read()


def stream_missing_mail_dates(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update ``open_records``, the sent records that have no mail date yet.

    A response can arrive before its letter is logged, so the state store retains every confirmed record id.
    Each micro-batch checks its ids against that state and upserts only the records it opens or closes.
    """
    run = StreamRun("missing_mail_dates", spark, source, settings)
    key_columns = ["member_id", "record_id"]
    letters_df = run.arrivals("sent_letters").select(*key_columns, "file_date")
    responses_df = parse_mail_dates(
        get_data_lines(run.arrivals("inbox_lines"), "maildates")
    ).filter("line_status = 'ok'")
    events_df = letters_df.selectExpr("record_id", "false AS is_answer").union(
        responses_df.selectExpr("record_id", "true")
    )
    confirmed_df = (
        events_df.groupBy("record_id")
        .agg(expr("bool_or(is_answer) AS is_confirmed"))
        .filter("is_confirmed")
    )
    schema = letters_df.withColumn("is_confirmed", lit(True)).schema
    open_records_table = run.workspace.keyed_table(
        "open_records", schema, key_columns, live="is_confirmed IS NULL"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            record_ids_df = batch_df.select("record_id").distinct()
            existing_df = open_records_table.read(before=batch_id).join(
                record_ids_df, "record_id", "left_semi"
            )
            combined_df = existing_df.unionByName(
                batch_df.filter("is_confirmed IS NULL")
            )
            affected_df = combined_df.groupBy(*key_columns).agg(
                expr("min(file_date) AS file_date")
            )
            confirmations_df = batch_df.filter("is_confirmed").select(
                "record_id", "is_confirmed"
            )
            open_records_table.upsert(
                batch_id,
                HotKeys(affected_df, ["record_id"]).left_join(
                    affected_df, "member_id", confirmations_df
                ),
            )

    run.drain(
        letters_df.unionByName(confirmed_df, allowMissingColumns=True), process_batch
    )
    return open_records_table.read().select(
        *letters_df.columns,
        datediff(lit(settings.run_date), "file_date").alias("days_open"),
    )


def stream_sent_summary(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain distinct member and record id counts per file date and plan segment in ``sent_summary``.

    The state store has one entry per member or record id rather than a set per group, so a skewed plan is
    distributed across all tasks. Each micro-batch adds only previously unseen values to the stored counts.
    """
    run = StreamRun("sent_summary", spark, source, settings)
    stack_expr = (
        f"stack(2, {MEMBER_KEY}, NULL, NULL, record_id) AS ({MEMBER_KEY}, record_id)"
    )
    summary_table = run.workspace.keyed_table(
        "sent_summary", SENT_SUMMARY_SCHEMA, SENT_GROUP_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.selectExpr(
            *SENT_GROUP_KEY,
            f"bigint({MEMBER_KEY} IS NOT NULL)",
            "bigint(record_id IS NOT NULL)",
        )
        sum_exprs = (
            F.sum(column).alias(column)
            for column in ("member_count", "record_id_count")
        )
        summary_table.replace(
            batch_id,
            summary_table.read(before=batch_id)
            .union(increments_df)
            .groupBy(*SENT_GROUP_KEY)
            .agg(*sum_exprs),
        )

    run.drain(
        deduplicate_stream(
            run.arrivals("sent_letters").selectExpr(*SENT_GROUP_KEY, stack_expr)
        ),
        process_batch,
    )
    return summary_table.read()
