"""Every job as a function of a Spark session and the folder of exports.

Each function binds the raw exports under ``path`` (one Parquet dataset per
table, ``<path>/<table>.parquet``), runs one job and returns its result as a
lazy DataFrame with the job's fixed output columns.  Parameters such as the
report month have defaults so that a job runs with just ``(spark, path)``;
pass them explicitly for real runs.

Jobs that also write files (the XML report, the tab-separated exports, the
backfill, the dossiers, the clean tables and the streams) have a ``write_*``
or ``run_*`` companion in their module; the functions here return the rows
those files are made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.codes import tariff_code
from switchyard.operators import cases as C
from switchyard.operators import contracts as K
from switchyard.operators import reasons as R
from switchyard.operators import steps as ST
from switchyard.plans import analytics as A
from switchyard.plans import audits as AU
from switchyard.plans import casework as CW
from switchyard.plans import exports as EX
from switchyard.plans import models as MO
from switchyard.plans import report as RP
from switchyard.plans import summaries as S
from switchyard.sources import loading as LO
from switchyard.sources import message_steps as MS
from switchyard.sources import messages as ME
from switchyard.sources.code_tables import code_rows
from switchyard.sources.tables import load_tables
from switchyard.streaming import case_state as SCS
from switchyard.streaming import step_counts as SSC

# Defaults of the month-based jobs: one report month, a range of months and
# a calendar year inside the span the exports cover.
REPORT_MONTH = "2015-06"
FIRST_MONTH = "2015-01"
LAST_MONTH = "2015-12"
REPORT_YEAR = 2015
# Regulator agent code and file sequence number of the report document.
AGENT_CODE = "R2-000"
SEQUENCE = 1


def _tables(spark: SparkSession, path: str):
    return load_tables(spark, path)


# -- building blocks ---------------------------------------------------------


def enriched_cases(spark: SparkSession, path: str) -> DataFrame:
    return C.enriched_cases(_tables(spark, path)).select(
        "case_id",
        F.col("version_id").alias("first_version_id"),
        *[c for c in C.ENRICHED_COLUMNS if c not in ("case_id", "version_id")],
    )


def step_log(spark: SparkSession, path: str) -> DataFrame:
    return ST.step_log(_tables(spark, path))


def step_catalog(spark: SparkSession, path: str, processes=()) -> DataFrame:
    return ST.step_catalog(_tables(spark, path), processes)


def first_contract_terms(spark: SparkSession, path: str) -> DataFrame:
    return K.first_contract_terms(_tables(spark, path))


def last_contract_terms(spark: SparkSession, path: str) -> DataFrame:
    return K.last_contract_terms(_tables(spark, path))


def reject_reason_per_header(spark: SparkSession, path: str) -> DataFrame:
    return R.reject_reason_per_header(_tables(spark, path))


def single_step_cases(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    return C.single_step_cases(_tables(spark, path), as_of)


def manual_resolutions(spark: SparkSession, path: str, month: str = REPORT_MONTH, priority: str = "5") -> DataFrame:
    return C.manual_resolutions(_tables(spark, path), month, priority)


def open_cases_as_of(spark: SparkSession, path: str, at=None) -> DataFrame:
    """Open cases at ``at`` (default: the end of the default report month)."""
    from switchyard.functions.periods import month_bounds

    return C.open_cases_as_of(_tables(spark, path), at or month_bounds(REPORT_MONTH)[1])


def closing_events(spark: SparkSession, path: str) -> DataFrame:
    return ST.closing_events(_tables(spark, path))


def regulator_tariff_codes(spark: SparkSession, path: str) -> DataFrame:
    return _tables(spark, path).tariffs.select("tariff_id", "name", tariff_code("name").alias("code"))


# -- the eight monthly summaries ---------------------------------------------


def sent_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.sent_requests(_tables(spark, path), month)


def unanswered_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.unanswered_requests(_tables(spark, path), month)


def accepted_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.accepted_requests(_tables(spark, path), month)


def rejected_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.rejected_requests(_tables(spark, path), month)


def rejected_by_reason(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.rejected_by_reason(_tables(spark, path), month)


def activated_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.activated_requests(_tables(spark, path), month)


def unactivated_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.unactivated_requests(_tables(spark, path), month)


def cancelled_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.cancelled_requests(_tables(spark, path), month)


def dropout_requests(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.dropout_requests(_tables(spark, path), month)


def unpaid_dropouts(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.unpaid_dropouts(_tables(spark, path), month)


def step_reject_lines(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.step_reject_lines(_tables(spark, path), month)


def activation_issue_counts(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return S.activation_issue_counts(_tables(spark, path), month)


def switching_fact_table(
    spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    return S.switching_fact_table(_tables(spark, path), first, last)


def cases_per_process(spark: SparkSession, path: str) -> DataFrame:
    return AU.cases_per_process(_tables(spark, path))


# -- the report and its exports ------------------------------------------------


def monthly_switching_report(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return RP.report_cells(_tables(spark, path), month)


def report_detail_lines(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return RP.report_detail_lines(_tables(spark, path), month)


def report_document(
    spark: SparkSession, path: str, month: str = REPORT_MONTH, agent: str = AGENT_CODE
) -> DataFrame:
    return RP.report_document(_tables(spark, path), month, agent)


def incomplete_cells(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return RP.incomplete_cells(_tables(spark, path), month)


def monthly_summary_export(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return EX.monthly_summary_export(_tables(spark, path), month)


def monthly_report_backfill(
    spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    return EX.monthly_report_backfill(_tables(spark, path), first, last)


# -- per-case views ----------------------------------------------------------------


def mask_personal_data(spark: SparkSession, path: str) -> DataFrame:
    return CW.mask_personal_data(_tables(spark, path))


def case_lifecycle_timeline(spark: SparkSession, path: str) -> DataFrame:
    return CW.case_lifecycle_timeline(_tables(spark, path))


def unanswered_case_list(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return CW.unanswered_case_list(_tables(spark, path), month)


def late_answer_cases(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return CW.late_answer_cases(_tables(spark, path), month)


def case_dossiers(spark: SparkSession, path: str, case_ids=None, mask: bool = False) -> DataFrame:
    return CW.case_dossiers(_tables(spark, path), case_ids, mask)


# -- audits ----------------------------------------------------------------------


def step_anomalies(spark: SparkSession, path: str) -> DataFrame:
    return AU.step_anomalies(_tables(spark, path))


def duplicate_row_audit(spark: SparkSession, path: str) -> DataFrame:
    return AU.duplicate_row_audit(_tables(spark, path))


def orphan_reference_audit(spark: SparkSession, path: str) -> DataFrame:
    return AU.orphan_reference_audit(_tables(spark, path))


def version_chain_audit(spark: SparkSession, path: str) -> DataFrame:
    return AU.version_chain_audit(_tables(spark, path))


def closing_consistency_audit(spark: SparkSession, path: str) -> DataFrame:
    return AU.closing_consistency_audit(_tables(spark, path))


def contract_start_audit(spark: SparkSession, path: str) -> DataFrame:
    return AU.contract_start_audit(_tables(spark, path))


def distributor_code_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return AU.distributor_code_conflicts(_tables(spark, path))


def busy_case_audit(spark: SparkSession, path: str, threshold: int = 50) -> DataFrame:
    return AU.busy_case_audit(_tables(spark, path), threshold)


def late_step_corrections(spark: SparkSession, path: str, lag_days: int = 5) -> DataFrame:
    return AU.late_step_corrections(_tables(spark, path), lag_days)


# -- analytics -------------------------------------------------------------------


def flow_balance(spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    return A.flow_balance(_tables(spark, path), first, last)


def active_customer_balance(spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Active customers at the start and end of each month against activations and dropouts, per cell."""
    return A.active_customer_balance(_tables(spark, path), first, last)


def monthly_cell_series(
    spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    return A.monthly_cell_series(_tables(spark, path), first, last)


def backlog_month_ends(spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    return A.backlog_month_ends(_tables(spark, path), first, last)


def rejection_reason_trends(
    spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    return A.rejection_reason_trends(_tables(spark, path), first, last)


def distributor_deadline_scorecard(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return A.distributor_deadline_scorecard(_tables(spark, path), year)


def sent_rollup(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return A.sent_rollup(_tables(spark, path), month)


def approx_answer_delay_quantiles(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return A.approx_answer_delay_quantiles(_tables(spark, path), year)


def approx_distinct_supply_points(
    spark: SparkSession, path: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    return A.approx_distinct_supply_points(_tables(spark, path), first, last)


def supply_point_switch_history(spark: SparkSession, path: str) -> DataFrame:
    return A.supply_point_switch_history(_tables(spark, path))


def rejection_risk_model(spark: SparkSession, path: str) -> DataFrame:
    return MO.rejection_risk_model(_tables(spark, path))


def activation_delay_forecast(spark: SparkSession, path: str, month: str = REPORT_MONTH) -> DataFrame:
    return MO.activation_delay_forecast(_tables(spark, path), month)


# -- ingestion and streams -------------------------------------------------------------


def load_switching_tables(spark: SparkSession, path: str) -> DataFrame:
    """Per-table read, kept, repeated and orphan counts of the raw exports."""
    return LO.load_counts(load_tables(spark, path, strict=True))


def code_table_load(spark: SparkSession, path: str) -> DataFrame:
    """The province and rejection reason code lists, read from the lines as they arrived."""
    lines = _tables(spark, path).clean("code_list_lines")
    heading = (F.col("list_name") == "provinces") & (F.col("line_no") == 1)
    return code_rows(lines.where(~heading), F.col("list_name").alias("table_name")).distinct()


def xml_audit(spark: SparkSession, path: str) -> DataFrame:
    """Well-formedness and content of the archived messages."""
    return ME.xml_audit(MS.archived_messages(_tables(spark, path)), xml_col="body")


def message_import(spark: SparkSession, path: str) -> DataFrame:
    """The step that each archived message reports, its case, and what is wrong with it."""
    return MS.message_import(_tables(spark, path))


def streamed_step_counts(spark: SparkSession, path: str) -> DataFrame:
    """Step counts kept by a stream over the step details, run until it has caught up."""
    return SSC.run_step_counts(spark, path)


def streamed_case_state(spark: SparkSession, path: str) -> DataFrame:
    """Latest step per case kept by a stream over the step details, run until it has caught up."""
    return SCS.run_case_state(spark, path)
