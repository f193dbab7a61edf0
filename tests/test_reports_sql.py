"""Reports, profiles and the basic and compact rejections equal their DuckDB
statements, on the sample tables and on the copy with nulls and repeats."""

import pytest

from tests.compare import assert_same_rows
from tidemark.plans import history, ingestion, mart, profiles, refresh, reports, validation
from tidemark.plans import validation_sql
from tidemark.plans import reports_sql as sql

CASES = [
    (profiles.cep_values_profile, sql.CEP_VALUES_PROFILE),
    (profiles.status_values_profile, sql.STATUS_VALUES_PROFILE),
    (profiles.uf_values_profile, sql.UF_VALUES_PROFILE),
    (profiles.birth_date_values_profile, sql.BIRTH_DATE_VALUES_PROFILE),
    (profiles.event_time_values_profile, sql.EVENT_TIME_VALUES_PROFILE),
    (profiles.key_values_profile, sql.KEY_VALUES_PROFILE),
    (profiles.email_values_profile, sql.EMAIL_VALUES_PROFILE),
    (profiles.cpf_values_profile, sql.CPF_VALUES_PROFILE),
    (validation.clientes_rejections_basic, sql.CLIENTES_REJECTIONS_BASIC),
    (validation.enderecos_rejections_basic, sql.ENDERECOS_REJECTIONS_BASIC),
    (validation.enderecos_rejections_compact, sql.ENDERECOS_REJECTIONS_COMPACT),
    (validation.orphan_addresses, sql.ORPHAN_ADDRESSES),
    (validation.addresses_with_known_owner, sql.ADDRESSES_WITH_KNOWN_OWNER),
    (validation.enderecos_owner_check_cumulative, sql.ENDERECOS_OWNER_CHECK_CUMULATIVE),
    (reports.rejections_by_reason_daily, sql.REJECTIONS_BY_REASON_DAILY),
    (reports.rejection_rate_by_file, sql.REJECTION_RATE_BY_FILE),
    (reports.duplicate_delivery_report, sql.DUPLICATE_DELIVERY_REPORT),
    (reports.rejection_rate_anomalies, sql.REJECTION_RATE_ANOMALIES),
    (reports.top_customers_by_events, sql.TOP_CUSTOMERS_BY_EVENTS),
    (reports.active_customers_current, sql.ACTIVE_CUSTOMERS_CURRENT),
    (reports.shared_cpf_customers, sql.SHARED_CPF_CUSTOMERS),
    (reports.shared_email_customers, sql.SHARED_EMAIL_CUSTOMERS),
    (reports.email_domain_counts, sql.EMAIL_DOMAIN_COUNTS),
    (reports.mart_age_completed_years, sql.MART_AGE_COMPLETED_YEARS),
    (reports.customers_without_address, sql.CUSTOMERS_WITHOUT_ADDRESS),
    (reports.active_customers_by_state, sql.ACTIVE_CUSTOMERS_BY_STATE),
    (reports.age_bands_by_state, sql.AGE_BANDS_BY_STATE),
    (reports.raw_versions_join_count, sql.RAW_VERSIONS_JOIN_COUNT),
    (reports.raw_versions_join_preview, sql.RAW_VERSIONS_JOIN_PREVIEW),
    (history.clientes_as_of_day, sql.CLIENTES_AS_OF_DAY),
    (history.status_transition_counts, sql.STATUS_TRANSITION_COUNTS),
    (history.late_event_counts, sql.LATE_EVENT_COUNTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, query, statement):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, statement)


JOB_CASES = [
    (history.stage_changes_between_days, sql.STAGE_CHANGES_BETWEEN_DAYS),
    (history.clientes_history_scd2, sql.CLIENTES_HISTORY_SCD2),
    (history.enderecos_history_scd2, sql.ENDERECOS_HISTORY_SCD2),
    (history.address_owner_changes, sql.ADDRESS_OWNER_CHANGES),
    (validation.clientes_typed_projection, sql.CLIENTES_TYPED_PROJECTION),
    (validation.clientes_rejected_rows, sql.CLIENTES_REJECTED_ROWS),
    (validation.enderecos_rejected_rows, sql.ENDERECOS_REJECTED_ROWS),
    (mart.mart_build_by_state, sql.STATE_MART),
    (refresh.raw_partition_publish, sql.RAW_PARTITION_PUBLISH),
    (refresh.raw_history_merged_schema, validation_sql.CLIENTES_VALID_STANDARD),
    (ingestion.raw_ingestion_daily, sql.RAW_INGESTION_DAILY),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,statement", JOB_CASES, ids=[c[0].__name__ for c in JOB_CASES])
def test_job_matches_sql(spark, data_root, folder, query, statement):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), data_dir, statement)


def test_export_matches_sql(spark, sf0001):
    assert_same_rows(mart.mart_catalog_export(spark, sf0001), sf0001, sql.MART_CATALOG_EXPORT)
