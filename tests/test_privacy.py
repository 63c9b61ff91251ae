"""Tests for masking functions, policies and masked copies. All personal data is synthetic."""

from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_matches_sql, collect_sorted_rows
from tillhouse.functions import masking
from tillhouse.privacy import copies, policy, sql
from tillhouse.reports.leaders import top_customers_masked
from tillhouse.sources.schemas import CUSTOMER, LINE, ORDER

MASKING_CASES = [
    (
        masking.mask_name,
        {
            "Ona Pell": "O** P***",
            "Bo": "B*",
            " a\u00a0𠮷田 ": "a 𠮷*",
            " ": "***",
            None: "***",
        },
    ),
    (partial(masking.mask_name, level="full"), {"Ona Pell": "****", "": "***"}),
    (
        partial(masking.mask_name, level="show_last"),
        {"Ona de Pell": "O*** Pell", "Ona": "O***", "\t": "***"},
    ),
    (
        masking.mask_postal_code,
        {
            "54321": "543**",
            " XY98Z ": "XY9**",
            "543": "***",
            "5": "*",
            "": "*****",
            None: "*****",
        },
    ),
    (
        masking.mask_phone,
        {
            "(000) 555-0142": "******0142",
            "0142": "****",
            "ask": "",
            None: "***-***-****",
        },
    ),
    (
        masking.mask_email,
        {
            " ona@a@x.test": "o**@a@x.test",
            "o@x": "*@x",
            "@x": "*@x",
            "no": "***",
            "": "***@***",
        },
    ),
    (
        masking.mask_card,
        {
            "0000 111122223333": "****-****-****-3333",
            "3333": "3333",
            "33": "**",
            "03333": "*3333",
        },
    ),
    (
        masking.mask_ssn,
        {
            "000-12-3456": "*****3456",
            "00000001234": "***-**-**12",
            "123": "***",
            "": "***-**-****",
        },
    ),
    (
        masking.mask_amount,
        {
            Decimal("-8765.43"): "**65.43",
            Decimal("0.10"): "0.10",
            7: "7",
            123: "*23",
            None: "",
        },
    ),
    (masking.mask_amount_text, {" $8,765.4 ": "**65.4", "1.2.3": "****", None: ""}),
]


@pytest.mark.parametrize(("mask", "examples"), MASKING_CASES)
def test_mask_returns_expected_values(spark, mask, examples):
    input_columns = [
        lit(value).cast("string") if value is None else lit(value) for value in examples
    ]
    assert list(spark.range(1).select(*map(mask, input_columns)).first()) == list(
        examples.values()
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (copies.masked_customer_export, "CUSTOMER_EXPORTS"),
        (copies.mask_customer_table, "MASKED_CUSTOMERS"),
        (copies.mask_contact_fields, "MASKED_CONTACTS"),
        (copies.mask_line_amounts, "MASKED_LINES"),
    ],
)
def test_job_matches_reference_sql(spark, any_source, job, statement):
    assert_matches_sql(job(spark, any_source), getattr(sql, statement), any_source)


def test_customer_export_is_masked_only_for_store_manager(spark, awkward, tmp_path):
    copies.masked_customer_export(spark, awkward, str(tmp_path))
    csv_by_role = {
        role_dir.name: "".join(file.read_text() for file in role_dir.glob("*.csv"))
        for role_dir in tmp_path.iterdir()
    }
    assert all(
        text.startswith("customer_id,customer_name,") for text in csv_by_role.values()
    )
    unmasked_roles = {
        role
        for role, text in csv_by_role.items()
        if "Pell" in text or "AB1 2CD" in text
    }
    assert set(csv_by_role) - unmasked_roles == {"store_manager"}


def test_unknown_columns_and_rules_are_skipped_with_a_warning(spark):
    df = spark.sql("SELECT 'Ona Pell' AS customer_name, 'Velora' AS city")
    masking_rules = {"customer_name": "name", "city": "blur", "fax": "phone"}
    with pytest.warns(UserWarning) as caught_warnings:
        masked_df = policy.mask_columns(df, masking_rules)
    assert len(caught_warnings) == 2
    assert collect_sorted_rows(masked_df) == [("O** P***", "Velora")]


def test_default_masks_cover_sensitive_columns():
    assert policy.get_default_masks(CUSTOMER) == policy.IDENTITY_COLUMNS
    assert policy.get_default_masks(LINE) == policy.FINANCIAL_COLUMNS
    assert policy.get_default_masks(ORDER) == {}


def test_unknown_role_raises(spark):
    with pytest.raises(ValueError, match="unknown role"):
        policy.mask_for_role(spark.range(1), "store manager")


def test_masked_ranking_does_not_leak_names_to_scratch_files(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillhouse.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert top_customers_masked(spark, awkward).count() == 5
    scratch_data = [
        pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert scratch_data and "Pell" not in str(scratch_data)
