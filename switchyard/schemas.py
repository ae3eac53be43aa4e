"""Fixed schemas of the raw switching exports.

Ids are bigint, codes are text (leading zeros matter), timestamps are
zoneless (``timestamp_ntz``) and power is ``decimal(12,3)`` in kW.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_KW = T.DecimalType(12, 3)


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROVINCES = _struct(("province_id", _L), ("code", _S), ("name", _S))
MUNICIPALITIES = _struct(("municipality_id", _L), ("province_id", _L), ("name", _S))
TARIFFS = _struct(("tariff_id", _L), ("name", _S), ("kind", _S))
DISTRIBUTORS = _struct(("distributor_id", _L), ("ref2", _S), ("name", _S))
PROCESSES = _struct(("process_id", _L), ("name", _S))
REJECT_REASONS = _struct(("reason_id", _L), ("code", _S), ("description", _S))

SWITCH_CASES = _struct(
    ("case_id", _L),
    ("created_at", _TS),
    ("request_date", _D),
    ("process_id", _L),
    ("supply_point_id", _L),
    ("contract_id", _L),
    ("crm_case_id", _L),
    ("closed_at", _TS),
    ("priority", _S),
    ("request_code", _S),
)
STEP_HEADERS = _struct(
    ("header_id", _L), ("case_id", _L), ("created_at", _TS), ("message_at", _TS)
)
PERSONAL_FIELDS = ("first_name", "surname_1", "surname_2", "document_code", "phone", "notes")
STEP_DETAILS = _struct(
    ("detail_id", _L),
    ("header_id", _L),
    ("process", _S),
    ("step", _S),
    ("created_at", _TS),
    ("written_at", _TS),
    ("accepted_on", _D),
    ("activated_on", _D),
    ("rejected", T.BooleanType()),
    ("reject_reason_ids", T.ArrayType(_L, True)),
    ("motive", _S),
    *[(name, _S) for name in PERSONAL_FIELDS],
)
CONTRACTS = _struct(
    ("contract_id", _L),
    ("supply_point_id", _L),
    ("distributor_id", _L),
    ("tariff_id", _L),
    ("power_kw", _KW),
    ("start_date", _D),
    ("contract_ref", _S),
    ("holder_name", _S),
)
CONTRACT_VERSIONS = _struct(
    ("version_id", _L),
    ("contract_id", _L),
    ("previous_id", _L),
    ("next_id", _L),
    ("tariff_id", _L),
    ("power_kw", _KW),
    ("start_date", _D),
)
SUPPLY_POINTS = _struct(
    ("supply_point_id", _L), ("cups", _S), ("municipality_id", _L), ("street", _S)
)

# Table name -> (schema, id column, whether rows may repeat).  Growing tables
# may carry exact repeats of a row; equal ids there always mean equal rows.
TABLES = {
    "provinces": (PROVINCES, "province_id", False),
    "municipalities": (MUNICIPALITIES, "municipality_id", False),
    "tariffs": (TARIFFS, "tariff_id", False),
    "distributors": (DISTRIBUTORS, "distributor_id", False),
    "processes": (PROCESSES, "process_id", False),
    "reject_reasons": (REJECT_REASONS, "reason_id", False),
    "switch_cases": (SWITCH_CASES, "case_id", True),
    "step_headers": (STEP_HEADERS, "header_id", True),
    "step_details": (STEP_DETAILS, "detail_id", True),
    "contracts": (CONTRACTS, "contract_id", False),
    "contract_versions": (CONTRACT_VERSIONS, "version_id", False),
    "supply_points": (SUPPLY_POINTS, "supply_point_id", False),
}

# Steps of field visits, which reach the retailer apart from the messages of a case.
INTERVENTION_STEPS = _struct(
    ("intervention_id", _L),
    ("case_id", _L),
    ("process", _S),
    ("step", _S),
    ("created_at", _TS),
    ("message_at", _TS),
    ("reject_reason_ids", T.ArrayType(_L, True)),
)
MESSAGE_TEXTS = _struct(("message_id", _L), ("received_at", _TS), ("body", _S))
CODE_LIST_LINES = _struct(("line_id", _L), ("list_name", _S), ("line_no", _L), ("line", _S))
# Tables that only some jobs need; a folder of exports may lack them.
OPTIONAL_TABLES = {
    "intervention_steps": (INTERVENTION_STEPS, "intervention_id", True),
    "message_texts": (MESSAGE_TEXTS, "message_id", True),
    "code_list_lines": (CODE_LIST_LINES, "line_id", False),
}

# Fixed-size reference tables: a few thousand rows at most whatever the
# scale, so joins against them may be broadcast.
REFERENCE_TABLES = ("provinces", "municipalities", "tariffs", "distributors", "processes", "reject_reasons")
