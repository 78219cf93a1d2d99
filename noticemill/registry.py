"""Registry of jobs by name, grouped by purpose. A job takes a session and a source and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from noticemill.audits import addresses, counties, identity, records, source_rows, spans
from noticemill.jobs import (
    corrections,
    deliveries,
    extracts,
    feeds,
    loads,
    merges,
    runs,
)
from noticemill.plans import (
    classification,
    county_model,
    enrollment,
    extract,
    lists,
    locations,
    members,
    outcomes,
    segments,
    span_matches,
    uploads,
    vendor,
)
from noticemill.reports import follow_up, mailing, membership, responses, scope
from noticemill.streaming import enrollment as enrollment_streams
from noticemill.streaming import responses as response_streams

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "Runs and their files": (
        runs.mailing_run,
        runs.daily_new_mailing,
        runs.daily_cycle_run,
        deliveries.mailing_files,
        deliveries.error_files,
        deliveries.summary_report,
        deliveries.missing_mail_date_report,
        corrections.corrected_error_release,
        feeds.export_ledger,
    ),
    "The extract": (
        extracts.mailing_extract,
        extracts.classify_extract,
        extracts.hybrid_extract,
        vendor.vendor_records,
        vendor.row_routing,
        outcomes.member_outcomes,
    ),
    "The extract under other rules": (
        extract.extract_with_switches,
        extract.extract_by_written_rules,
        extract.listed_state_extract,
        extract.demographic_county_extract,
        classification.classify_voided_ids,
        scope.extract_variant_comparison,
    ),
    "Steps of the extract": (
        enrollment.current_enrollment,
        segments.segment_resolution,
        locations.current_addresses,
        locations.member_county,
        members.member_base,
        lists.inclusion_list,
        lists.material_list,
    ),
    "Delivered files": (
        feeds.receive_files,
        loads.load_inclusion_csv,
        loads.load_materials_csv,
        loads.materials_load_counts,
        loads.load_mail_dates,
        corrections.load_corrected_errors,
        uploads.inclusion_upload_impact,
        uploads.material_upload_impact,
        merges.materials_upsert,
        merges.ledger_mail_date_merge,
    ),
    "Reports on the mailing": (
        mailing.extract_funnel,
        mailing.fallout_summary,
        mailing.print_orders,
        mailing.count_reconciliation,
        follow_up.notice_delivery_status,
        follow_up.missed_members,
        mailing.letters_no_longer_due,
        mailing.duplicate_letters,
        scope.service_area_membership,
        scope.excluded_members,
        scope.inclusion_row_matches,
        scope.extract_changes,
        responses.outbound_file_status,
        responses.unknown_mail_responses,
        responses.approx_mail_lag_quantiles,
    ),
    "Enrollment history": (
        membership.new_enrollment_kinds,
        membership.daily_run_backfill,
        membership.monthly_membership,
        membership.coverage_periods,
        membership.approx_county_members,
        segments.segment_history,
        span_matches.span_segc_match,
        span_matches.span_transaction_match,
    ),
    "Audits": (
        source_rows.source_quality_profile,
        source_rows.bad_date_quarantine,
        source_rows.dropped_member_audit,
        source_rows.disenrollment_review,
        source_rows.latest_pick_ties,
        spans.segment_conflicts,
        spans.span_overlaps,
        spans.transactions_without_span,
        spans.heavy_span_members,
        addresses.hidden_address_audit,
        addresses.remail_after_move,
        county_model.county_suggestion_model,
        counties.members_lost_to_county_codes,
        records.field_format_violations,
        records.record_id_collisions,
        records.state_mismatch_report,
        records.masked_status_audit,
        records.material_coverage_gaps,
        identity.member_identity_groups,
        identity.people_with_several_letters,
    ),
    "Streams": (
        enrollment_streams.stream_current_enrollment,
        enrollment_streams.stream_new_enrollees,
        enrollment_streams.stream_segment_resolution,
        response_streams.stream_mail_dates,
        response_streams.stream_missing_mail_dates,
        response_streams.stream_sent_summary,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}


def get_destination_setting(job: Job) -> str | None:
    """Return the name of the setting for the job's output location, or None if it persists nothing for later runs."""
    if job in (extracts.hybrid_extract, *JOB_GROUPS["Warehouse and catalog"]):
        return "database"
    writes_output = job.__module__.startswith(
        ("noticemill.jobs.", "noticemill.streaming.")
    )
    return (
        "output_dir"
        if writes_output or job is source_rows.bad_date_quarantine
        else None
    )
