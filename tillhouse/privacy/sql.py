"""Reference SQL for the masked copies, computed from the source tables."""

from tillhouse.plans.sql import (
    SALES_CTE,
    masked_name,
    cast_money,
    strip_whitespace,
    split_words,
)


def _mask_postal_code(column: str) -> str:
    return f"""CASE WHEN length({column}) > 3 THEN left({column}, 3) || repeat('*', length({column}) - 3)
            WHEN {column} = '' THEN '*****' ELSE repeat('*', length({column})) END"""


def _mask_except_last_four(column: str, min_digits: int) -> str:
    digits = f"regexp_replace(nullif({column}, ''), '[^0-9]', '', 'g')"
    return f"""if(length({digits}) < {min_digits}, repeat('*', length({digits})),
              repeat('*', length({digits}) - 4) || right({digits}, 4))"""


def _mask_amount(column: str) -> str:
    text = f"abs({column})::VARCHAR"
    return f"repeat('*', length({text}) - 5) || right({text}, 5) AS {column}"


CUSTOMER_EXPORTS = f"""{SALES_CTE}, totals AS (
    SELECT customer_id, customer_name, postal_code, {strip_whitespace("postal_code")} AS code, region,
           count(*) AS sale_count, {cast_money("sum(sales)")} AS total_sales,
           {cast_money("sum(profit)")} AS total_profit
    FROM sale GROUP BY ALL
)
SELECT unnest(['Sales Associate', 'Executive']) AS user_role, * EXCLUDE (code) FROM totals
UNION ALL
SELECT 'Store Manager', customer_id, {masked_name("customer_name")}, {_mask_postal_code("code")},
       region, sale_count, total_sales, total_profit
FROM totals"""

MASKED_CUSTOMERS = f"""
SELECT customer_id, {masked_name("customer_name")} AS name_partial,
       if(len(words) = 0, '***', '****') AS name_full,
       concat(left(words[1], 1), '***', if(len(words) > 1, ' ' || words[-1], '')) AS name_show_last,
       coalesce({_mask_postal_code("code")}, '*****') AS postal_code, city, region
FROM (SELECT *, {split_words("customer_name")} AS words, {strip_whitespace("postal_code")} AS code
      FROM src_customer)"""

MASKED_CONTACTS = f"""
SELECT entry_id, coalesce(phone, '***-***-****') AS phone,
       CASE WHEN address IS NULL THEN '***@***' WHEN sign = 0 THEN '***'
            WHEN sign < 3 THEN '*' || address[sign:]
            ELSE address[1] || repeat('*', sign - 2) || address[sign:] END AS email,
       if(length(card) = 16, '****-****-****-' || right(card, 4),
          coalesce(card, '****-****-****-****')) AS credit_card,
       if(length(ssn) = 11, '***-**-' || ssn[6:9], coalesce(ssn, '***-**-****')) AS ssn
FROM (
    SELECT DISTINCT entry_id, {strip_whitespace("nullif(email, '')")} AS address,
           instr(address, '@') AS sign, {_mask_except_last_four("phone", 5)} AS phone,
           {_mask_except_last_four("credit_card", 4)} AS card, {_mask_except_last_four("ssn", 4)} AS ssn
    FROM entry_forms WHERE form_kind = 'order'
)"""

MASKED_LINES = f"""
SELECT order_id, product_id, quantity, {_mask_amount("sales")}, {_mask_amount("profit")},
       {_mask_amount("shipping_cost")}, {_mask_amount("discount")}
FROM src_order_product"""
