"""Normalization of the phone number, tax id and seat id formats used by the feeds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnLike, as_column
from deskmill.functions.text import empty_to_null, matches, without

COUNTRY_CODE = "56"
NUMBER_LENGTH = 9
SEAT_ID_LENGTH = 8


def strip_float_suffixes(text: ColumnLike) -> Column:
    """Remove every ``.0``, which spreadsheets append to numbers stored as text."""
    return without(text, ".0")


def repair_numeric_id(text: ColumnLike) -> Column:
    """Trim an id and strip the trailing ``.0`` added when it is exported as a float."""
    return F.regexp_replace(F.trim(text), r"\.0\z", "")


def zero_pad(text: ColumnLike, width: int) -> Column:
    """Restore leading zeros; unlike ``lpad``, this never truncates longer values."""
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(
        as_column(text)
    )


def normalize_phone(phone: ColumnLike) -> Column:
    """Strip the country code or a mobile number's trunk prefix; leave other values unchanged."""
    has_prefix = matches(phone, rf"\+?{COUNTRY_CODE}\d{{9}}|\d9\d{{8}}")
    return F.when(
        has_prefix, F.substring(phone, -NUMBER_LENGTH, NUMBER_LENGTH)
    ).otherwise(as_column(phone))


def subscriber_number(phone: ColumnLike) -> Column:
    """Return the last nine characters if they are digits, ignoring any prefix; otherwise return null."""
    suffix = F.substring(phone, -NUMBER_LENGTH, NUMBER_LENGTH)
    return F.when(matches(suffix, rf"\d{{{NUMBER_LENGTH}}}"), suffix)


def normalize_tax_id(tax_id: ColumnLike) -> Column:
    """Remove dots, hyphens and spaces from a tax id."""
    return without(without(without(tax_id, "."), "-"), " ")


def customer_id(tax_id: ColumnLike = "tax_id") -> Column:
    """Normalize a tax id to the canonical join key; return null if the result is empty."""
    return empty_to_null(F.upper(normalize_tax_id(tax_id)))


def keyed_customer_id(tax_id: ColumnLike = "tax_id") -> Column:
    """Return ``customer_id`` for manually entered ids; values with no digits are placeholders and become null."""
    return F.when(as_column(tax_id).rlike(r"\d"), F.upper(normalize_tax_id(tax_id)))


def keypad_customer_id(tax_id: ColumnLike = "tax_id") -> Column:
    """Return ``customer_id`` as entered on a phone keypad, which has no K and uses 1 for that check digit."""
    return F.replace(customer_id(tax_id), F.lit("K"), F.lit("1"))


def customer_number(tax_id: ColumnLike = "tax_id") -> Column:
    """Strip the punctuation and check digit from a tax id."""
    normalized_id = normalize_tax_id(tax_id)
    return F.left(normalized_id, F.length(normalized_id) - 1)


def extract_seat_id(login_id: ColumnLike = "login_id") -> Column:
    """Extract the seat id from a telephony login, dropping any suffix."""
    return F.substring(login_id, 1, SEAT_ID_LENGTH)
