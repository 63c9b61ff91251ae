"""Column masking rules and role-based masking policies."""

import warnings
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.functions import masking
from tillhouse.sources.schemas import Table

MASKING_RULES: dict[str, Callable[[Column], Column]] = {
    "name": masking.mask_name,
    "name_full": partial(masking.mask_name, level="full"),
    "name_show_last": partial(masking.mask_name, level="show_last"),
    "postal_code": masking.mask_postal_code,
    "phone": masking.mask_phone,
    "email": masking.mask_email,
    "credit_card": masking.mask_card,
    "ssn": masking.mask_ssn,
    "financial": masking.mask_amount,
    "financial_text": masking.mask_amount_text,
    "whole": lambda _: lit("****"),
}

# Sensitive columns mapped to their masking rules.
IDENTITY_COLUMNS = {"customer_name": "name", "postal_code": "postal_code"}
CONTACT_COLUMNS = {name: name for name in ("phone", "email", "credit_card", "ssn")}
FINANCIAL_COLUMNS = dict.fromkeys(
    ("sales", "profit", "shipping_cost", "discount"), "financial"
)
# Rejected records are stored raw, so they may contain PII.
RAW_RECORD_COLUMNS = dict.fromkeys(("row_json", "form_json", "line_text"), "whole")
SENSITIVE_COLUMNS = (
    IDENTITY_COLUMNS | CONTACT_COLUMNS | FINANCIAL_COLUMNS | RAW_RECORD_COLUMNS
)

# Columns to mask for each user role. Business metrics are never masked by role.
DEFAULT_ROLE = "Sales Associate"
MASKED_ROLE = "Store Manager"
ROLE_MASKS = {
    DEFAULT_ROLE: {},
    MASKED_ROLE: IDENTITY_COLUMNS | RAW_RECORD_COLUMNS,
    "Executive": {},
}


def get_default_masks(table: Table) -> dict[str, str]:
    """Return the default masking rule for each sensitive column in the table."""
    return {
        name: rule for name, rule in SENSITIVE_COLUMNS.items() if name in table.columns
    }


def mask_columns(df: DataFrame, column_rules: Mapping[str, str]) -> DataFrame:
    """Apply the named masking rules. Unknown columns and rules are skipped with a warning."""
    masks = {}
    for column, rule in column_rules.items():
        if column not in df.columns:
            warnings.warn(
                f"cannot mask {column!r}: there is no such column", stacklevel=2
            )
        elif rule not in MASKING_RULES:
            warnings.warn(
                f"{column!r} stays unmasked: there is no rule {rule!r}", stacklevel=2
            )
        else:
            masks[column] = MASKING_RULES[rule](col(column))
    return df.withColumns(masks)


def get_role_masks(role: str, columns: list[str]) -> dict[str, str]:
    """Return the role's masking rules that apply to the given columns."""
    if role not in ROLE_MASKS:
        raise ValueError(f"unknown role {role!r}; choose one of {list(ROLE_MASKS)}")
    return {name: rule for name, rule in ROLE_MASKS[role].items() if name in columns}


def resolve_role(role: Column) -> Column:
    """Return the role if it exactly matches a known role, otherwise ``DEFAULT_ROLE``."""
    return when(role.isin(*ROLE_MASKS), role).otherwise(DEFAULT_ROLE)


def is_masked_role(role: Column) -> Column:
    """Check if a role requires masking. Null uses the default role; unknown roles are masked."""
    unmasked_roles = [name for name, masks in ROLE_MASKS.items() if not masks]
    return ~coalesce(role, lit(DEFAULT_ROLE)).isin(unmasked_roles)


def mask_for_role(df: DataFrame, role: str) -> DataFrame:
    """Apply the role's masking rules. Nulls are preserved, as they expose no sensitive data."""
    return df.withColumns(
        {
            name: when(col(name).isNotNull(), MASKING_RULES[rule](col(name)))
            for name, rule in get_role_masks(role, df.columns).items()
        }
    )
