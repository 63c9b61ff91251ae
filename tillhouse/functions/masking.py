"""Masking functions for PII and financial values. Lengths count code points, not bytes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    element_at,
    get,
    left,
    length,
    lit,
    lpad,
    regexp_replace,
    repeat,
    right,
    rpad,
    size,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from tillhouse.functions.text import extract_digits, is_null_or_empty, strip, words


def _mask_all(text: Column) -> Column:
    return repeat(lit("*"), length(text))


def _mask_except_first(text: Column, shown: int) -> Column:
    return rpad(left(text, lit(shown)), length(text), "*")


def _mask_except_last(text: Column, shown: int) -> Column:
    return lpad(right(text, lit(shown)), length(text), "*")


def _mask_except_last_digits(number: Column, shown: int, min_digits: int) -> Column:
    """Extract digits and mask all but the last ``shown``, or all if fewer than ``min_digits``."""
    digits = extract_digits(number)
    return when(
        length(digits) >= min_digits, _mask_except_last(digits, shown)
    ).otherwise(_mask_all(digits))


def mask_name(name: Column, level: str = "partial") -> Column:
    """Mask a person's name; a null or blank name becomes '***'.

    'Ada King' becomes 'A** K***' at level ``partial``, 'A*** King' at level ``show_last`` and
    '****' at level ``full``.
    """
    parts = words(name)
    first_initial = concat(substring(get(parts, 0), 1, 1), lit("***"))
    family_name = when(size(parts) > 1, element_at(parts, -1))
    masks_by_level = {
        "partial": array_join(
            transform(parts, lambda part: _mask_except_first(part, 1)), " "
        ),
        "show_last": concat_ws(" ", first_initial, family_name),
        "full": lit("****"),
    }
    if level not in masks_by_level:
        raise ValueError(
            f"unknown masking level {level!r}; choose one of {sorted(masks_by_level)}"
        )
    return when(size(parts) > 0, masks_by_level[level]).otherwise("***")


def mask_postal_code(code: Column, shown: int = 3) -> Column:
    """Mask a postal code after its area prefix, or entirely if it is no longer than the prefix."""
    code = strip(code)
    return (
        when(length(code) > shown, _mask_except_first(code, shown))
        .when(length(code) > 0, _mask_all(code))
        .otherwise("*****")
    )


def mask_phone(phone: Column, shown: int = 4) -> Column:
    """Mask a phone number except its last ``shown`` digits, or entirely if it has no others."""
    masked = _mask_except_last_digits(phone, shown, min_digits=shown + 1)
    return when(is_null_or_empty(phone), "***-***-****").otherwise(masked)


def mask_card(card: Column, shown: int = 4) -> Column:
    """Mask a card number except its last ``shown`` digits; format 16 digits as four groups."""
    masked = _mask_except_last_digits(card, shown, min_digits=shown)
    formatted = regexp_replace(masked, "^(.{4})(.{4})(.{4})(.{4})$", "$1-$2-$3-$4")
    return when(is_null_or_empty(card), "****-****-****-****").otherwise(formatted)


def mask_ssn(ssn: Column, shown: int = 4) -> Column:
    """Mask an SSN except its last ``shown`` digits; truncate 11 digits to the 3-2-4 format."""
    masked = _mask_except_last_digits(ssn, shown, min_digits=shown)
    formatted = regexp_replace(masked, "^(.{3})(.{2})(.{4}).{2}$", "$1-$2-$3")
    return when(is_null_or_empty(ssn), "***-**-****").otherwise(formatted)


def mask_email(email: Column) -> Column:
    """Mask an email except its first character and domain; text without '@' becomes '***'."""
    address = strip(email)
    local_part = substring_index(address, "@", 1)
    masked_local_part = when(
        length(local_part) > 1, _mask_except_first(local_part, 1)
    ).otherwise("*")
    domain = substr(address, length(local_part) + 1)
    return (
        when(is_null_or_empty(email), "***@***")
        .when(email.contains("@"), concat(masked_local_part, domain))
        .otherwise("***")
    )


def mask_amount(amount: Column, shown: int = 2) -> Column:
    """Drop the sign and mask the leading digits: -8765.43 becomes '**65.43' and null becomes ''."""
    text = amount.cast("string")
    integer_part = substring_index(text, ".", 1)
    return concat_ws(
        "",
        _mask_except_last(extract_digits(integer_part), shown),
        substr(text, length(integer_part) + 1),
    )


def mask_amount_text(amount: Column, shown: int = 2) -> Column:
    """Apply :func:`mask_amount` to free text; fully mask values with multiple decimal points."""
    return when(amount.like("%.%.%"), "****").otherwise(
        mask_amount(strip(amount), shown)
    )
