"""Reference implementation of the ingestion rules that processes submissions sequentially."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tests.support import read_source_rows
from tillhouse.sources.schemas import CUSTOMER, FORMS, LINE, ORDER, PRODUCT, UPLOADS


class SubmissionRejectedError(Exception):
    """Raised when a submission fails validation. The message is the rejection status."""


def require(condition, status):
    if not condition:
        raise SubmissionRejectedError(status)


def round_to_cents(amount):
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_csv_line(text):
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def read_upload_records(source, kind):
    """Yield ((file_id, line_no), record) for each data line.

    The record maps column names to non-empty values, or is None if the line is malformed.
    """
    rows = sorted(
        read_source_rows(source, UPLOADS),
        key=lambda row: (row["file_id"], row["line_no"]),
    )
    headers = {
        row["file_id"]: parse_csv_line(row["line_text"])
        for row in rows
        if row["line_no"] == 0
    }
    for row in rows:
        if row["file_kind"] == kind and row["line_no"] > 0 and row["line_text"]:
            columns, values = headers.get(row["file_id"]), parse_csv_line(
                row["line_text"]
            )
            matches_header = columns and values and len(columns) == len(values)
            record = (
                {column: value for column, value in zip(columns, values) if value}
                if matches_header
                else None
            )
            yield (row["file_id"], row["line_no"]), record


def parse_date(text):
    require(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text), "bad_value")
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise SubmissionRejectedError("bad_value") from None


def parse_decimal(text, limit):
    require(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text), "bad_value")
    require(abs(round_to_cents(Decimal(text))) < limit, "bad_value")
    return Decimal(text)


def ids(source, table):
    return {
        tuple(row[column] for column in table.key)
        for row in read_source_rows(source, table)
    }


def order_uploads(source):
    customer_keys, product_keys, line_keys = (
        ids(source, table) for table in (CUSTOMER, PRODUCT, LINE)
    )
    orders = {
        row["order_id"]: (row["customer_id"], row["order_priority"])
        for row in read_source_rows(source, ORDER)
    }

    def load(record):
        require(record is not None, "malformed")
        require({"order_id", "product_id", "order_date"} <= set(record), "bad_value")
        parse_date(record["order_date"])
        ship_date = parse_date(record.get("ship_date", record["order_date"]))
        require("." not in record.get("quantity", ""), "bad_value")
        quantity = int(parse_decimal(record.get("quantity", "1"), 2**31))
        sales = parse_decimal(record.get("sales_amount", "0"), 10**10)
        shipping = parse_decimal(record.get("shipping_cost", "0"), 10**10)
        profit = round_to_cents(
            sales - sales * parse_decimal(record.get("discount", "0"), 1000) - shipping
        )
        require(abs(profit) < 10**10, "bad_value")
        line_key = order_id, product_id = record["order_id"], record["product_id"]
        is_new = order_id not in orders
        require(
            not is_new or (record.get("customer_id"),) in customer_keys,
            "unknown_customer",
        )
        require((product_id,) in product_keys, "unknown_product")
        require(line_key not in line_keys, "duplicate")
        line_keys.add(line_key)
        if is_new:
            orders[order_id] = record["customer_id"], record.get(
                "order_priority", "Not Specified"
            )
        ship_mode = record.get("ship_mode", "Standard Class")
        return (
            *line_key,
            is_new,
            *orders[order_id],
            quantity,
            ship_date,
            ship_mode,
            profit,
        )

    with localcontext(prec=200):
        return outcomes(read_upload_records(source, "orders"), load, width=9)


def return_uploads(source):
    order_keys = ids(source, ORDER)

    def load(record):
        require(record is not None, "malformed")
        require((record.get("return_id"),) in order_keys, "unknown_order")
        return (
            record["return_id"],
            record.get("return_status", "No"),
            record.get("return_region", ""),
        )

    return outcomes(read_upload_records(source, "returns"), load, width=3)


def read_forms(source, kind):
    rows = read_source_rows(source, FORMS)
    return sorted(
        {(row["entry_id"],): row for row in rows if row["form_kind"] == kind}.items()
    )


def get_min_id_by_name(source, table, name_column):
    rows = sorted(
        read_source_rows(source, table), key=lambda row: row[table.key[0]], reverse=True
    )
    return {row[name_column]: row[table.key[0]] for row in rows}


def order_forms(source):
    customer_id_by_name = get_min_id_by_name(source, CUSTOMER, "customer_name")
    for (entry_id,), form in read_forms(source, "order"):
        name, region = form["customer_name"], form["region"]
        if not name or not form["order_date"]:
            yield entry_id, "missing_field", None, None
            continue
        region_code = (
            region[:2].upper()
            if region in ("Central", "East", "South", "West")
            else "XX"
        )
        initials = ("".join(word[0] for word in name.split()).upper() + "XX")[:2]
        status = "known_customer" if name in customer_id_by_name else "new_customer"
        yield entry_id, status, customer_id_by_name.get(
            name
        ), f"{region_code}-{form['order_date'].year}-{initials}"


def line_forms(source):
    order_keys = ids(source, ORDER)
    line_keys = ids(source, LINE)
    product_id_by_name = get_min_id_by_name(source, PRODUCT, "product_name")

    def load(form):
        order_id, name = (
            (form[field] or "").strip() for field in ("order_id", "product_name")
        )
        require(order_id and name and form["sales"], "missing_field")
        require((order_id,) in order_keys, "unknown_order")
        net_sales = form["sales"] * (100 - (form["discount"] or 0)) / 100
        profit = round_to_cents(net_sales - (form["shipping_cost"] or 0))
        require(abs(profit) < 10**10, "bad_value")
        line_key = order_id, product_id_by_name.get(name, ("new", name))
        require(line_key not in line_keys, "duplicate")
        line_keys.add(line_key)
        return order_id, product_id_by_name.get(name), profit

    return outcomes(read_forms(source, "line"), load, width=3)


def return_forms(source):
    order_keys = ids(source, ORDER)

    def load(form):
        order_id = (form["order_id"] or "").strip()
        require(order_id, "missing_field")
        require((order_id,) in order_keys, "unknown_order")
        return order_id, form["returned"], form["region"]

    return outcomes(read_forms(source, "return"), load, width=3)


def outcomes(submissions, load, width):
    results = []
    for key, submission in submissions:
        try:
            results.append((*key, "loaded", *load(submission)))
        except SubmissionRejectedError as rejection:
            results.append((*key, str(rejection), *[None] * width))
    return results
