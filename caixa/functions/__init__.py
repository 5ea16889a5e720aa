"""Scalar Column expressions (all JVM-side, code-generated)."""

from caixa.functions.codes import (
    ACCOUNT_TYPE_LABELS,
    APPROVED_STATUS,
    CUSTOMER_TYPE_LABELS,
    STATE_NAMES,
)
from caixa.functions.money import amount_to_balance, clip_amount, is_clipped, sum_or_zero
from caixa.functions.text import (
    blank_to_null,
    extract_state,
    full_name,
    normalized_email,
    recode,
    state_name,
)
from caixa.functions.timeparse import (
    age_years,
    as_of_literal,
    month_label,
    parse_date_time,
    parse_day_first_date,
    parse_instant,
    parse_iso_date,
    parse_wall_clock,
    tenure_months,
    utc_date,
    utc_month,
    wall_month,
)

__all__ = [
    "ACCOUNT_TYPE_LABELS", "APPROVED_STATUS", "CUSTOMER_TYPE_LABELS", "STATE_NAMES",
    "age_years", "amount_to_balance", "as_of_literal", "blank_to_null", "clip_amount",
    "extract_state", "full_name", "is_clipped", "month_label", "normalized_email",
    "parse_date_time", "parse_day_first_date", "parse_instant", "parse_iso_date",
    "parse_wall_clock", "recode", "state_name", "sum_or_zero", "tenure_months",
    "utc_date", "utc_month", "wall_month",
]
