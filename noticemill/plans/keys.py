"""Join and grouping keys shared by the plans, reports and jobs."""

MEMBER_KEY = "mem_cod_num"

# A plan is identified by contract and benefit package. The enrollment tables store the contract as plan_id.
PLAN_KEY = ["contract_id", "pbp"]
MEMBER_PLAN_KEY = [MEMBER_KEY, "plan_id", "pbp"]
PLAN_SEGMENT_KEY = [*PLAN_KEY, "segment_id"]
SERVICE_AREA_KEY = [*PLAN_SEGMENT_KEY, "scc_code"]

# Each member should receive one letter per plan segment.
LETTER_KEY = [MEMBER_KEY, *PLAN_SEGMENT_KEY]
