"""Every plan with a DuckDB statement returns exactly the statement's rows."""

import pytest

from frictionlens.plans import batch, jobs
from frictionlens.plans.sql import STATEMENTS
from tests.compare import data_dir, diff, duck

PLANS = {
    "canonical_mail": batch.canonical_mail,
    "canonical_calls": batch.canonical_calls,
    "mail_consent_gate": batch.mail_consent_gate,
    "call_targeting_gate": batch.call_targeting_gate,
    "active_sources": batch.active_sources,
    "cursor_read": batch.cursor_read,
    "mail_ingest_job": jobs.mail_ingest_job,
    "call_ingest_job": jobs.call_ingest_job,
    "union_records_by_source": batch.union_records_by_source,
    "cursor_advance": batch.cursor_advance,
    "late_rows_missed": batch.late_rows_missed,
    "first_wins_dedup": batch.first_wins_dedup,
    "insert_if_absent": batch.insert_if_absent,
    "keyword_hits": batch.keyword_hits,
    "acute_flag": batch.acute_flag,
    "best_category": batch.best_category,
    "sentences": batch.sentences,
    "evidence_quote": batch.evidence_quote,
    "keyword_candidates": batch.keyword_candidates,
    "analyzer_input": batch.analyzer_input,
    "clamp_grades": batch.clamp_grades,
    "structured_extract": batch.structured_extract,
    "structured_extract_job": jobs.structured_extract_job,
    "scorer_reply_quarantine": batch.scorer_reply_quarantine,
    "analyzer_batch_input": batch.analyzer_batch_input,
    "category_rollup": batch.category_rollup,
    "tier_decision": batch.tier_decision,
    "alert_candidates": batch.alert_candidates,
    "alert_state_upsert": batch.alert_state_upsert,
    "active_alert_categories": batch.active_alert_categories,
    "cumulative_rollup_by_run": batch.cumulative_rollup_by_run,
    "alert_replay": batch.alert_replay,
    "theme_summary": batch.theme_summary,
    "trend_vs_prior": batch.trend_vs_prior,
    "theme_ranking": batch.theme_ranking,
    "digest_split": batch.digest_split,
    "ranked_themes": batch.ranked_themes,
    "weekly_trend": batch.weekly_trend,
    "structured_themes": batch.structured_themes,
    "grouper_theme_summary": batch.grouper_theme_summary,
    "signal_total": batch.signal_total,
    "theme_upsert_last_wins": batch.theme_upsert_last_wins,
    "fk_checks": batch.fk_checks,
    "theme_lineage": batch.theme_lineage,
    "theme_evidence_topk": batch.theme_evidence_topk,
    "theme_cascade_delete": batch.theme_cascade_delete,
    "alert_evidence_topk": batch.alert_evidence_topk,
    "urgent_alert_report": batch.urgent_alert_report,
    "triage_alert_job": jobs.triage_alert_job,
    "digest_header": batch.digest_header,
    "digest_report": batch.digest_report,
    "weekly_digest_job": jobs.weekly_digest_job,
    "theme_publish_job": jobs.theme_publish_job,
    "domain_checks": batch.domain_checks,
    "pk_checks": batch.pk_checks,
    "privacy_check": jobs.privacy_check,
    "keyword_extract_job": jobs.keyword_extract_job,
    "frequent_run_job": jobs.frequent_run_job,
    "call_keyword_candidates": batch.call_keyword_candidates,
    "theme_member_conflicts": batch.theme_member_conflicts,
}


def test_every_batch_statement_has_a_plan():
    assert {n for n in STATEMENTS if not n.startswith("stream_")} == set(PLANS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_matches_statement(spark, folder, name):
    path = data_dir(folder)
    only_spark, only_duck, ex_s, ex_d = diff(PLANS[name](spark, path), duck(path), STATEMENTS[name])
    assert (only_spark, only_duck) == (0, 0), f"spark-only {ex_s} duck-only {ex_d}"
