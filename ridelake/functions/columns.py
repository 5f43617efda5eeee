"""Column expressions shared by the jobs.

Everything here returns a native :class:`~pyspark.sql.Column`, so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"

# Payment type codes and their descriptions, as recorded by the trip files.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

ACCEPTED_PAYMENT_TYPES = [1, 2, 3, 4, 5, 6]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_type_description(code: str | Column) -> Column:
    """Description of a payment code; NULL for codes outside 1 to 6."""
    code = _col(code)
    expr = None
    for value, label in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label))
    return expr


def trip_id(vendor: str | Column, pickup: str | Column) -> Column:
    """Surrogate trip key: hex MD5 of ``<vendor as integer>-<pickup yyyy-MM-dd HH:mm:ss>``.

    The key deliberately omits the service, so a green and a yellow trip by the
    same vendor in the same second share an id.  NULL parts hash as empty text.
    """
    vendor_text = F.coalesce(_col(vendor).cast("bigint").cast("string"), F.lit(""))
    pickup_text = F.coalesce(F.date_format(_col(pickup), "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return F.md5(F.concat(vendor_text, F.lit("-"), pickup_text))


def to_integer(c: str | Column) -> Column:
    """Whole number as bigint; doubles are rounded half away from zero first."""
    return F.round(_col(c)).cast("bigint")


def to_money(c: str | Column) -> Column:
    """Exact decimal used for money and distance once staged."""
    return _col(c).cast(MONEY)


def code_text(c: str | Column) -> Column:
    """A numeric code as category text: 5.0 and 5 both give ``'5'``."""
    return _col(c).cast("bigint").cast("string")


def location_label(borough: str | Column, zone: str | Column) -> Column:
    """``Borough / Zone`` with a NULL part counted as empty text."""
    return F.concat_ws("", _col(borough), F.lit(" / "), _col(zone))


def month_start(ts: str | Column) -> Column:
    """First instant of the UTC calendar month of ``ts``."""
    return F.date_trunc("month", _col(ts))


def base_id(base_num: str | Column) -> Column:
    """Tag a dispatching base number such as ``B02682``.

    ``n`` is the integer after the first character; the tag is ``s/`` when ``n``
    is divisible by 7, otherwise ``e/``, then ``n`` in lower-case hex padded to
    at least three digits.  NULL gives NULL; a non-integer tail fails the job.
    """
    base = _col(base_num)
    num = F.substring(base, 2, 1 << 30).try_cast("bigint")
    checked = F.when(base.isNotNull() & num.isNull(),
                     F.raise_error(F.concat(F.lit("base number without an integer tail: "), base))
                     ).otherwise(num)
    prefix = F.when(F.pmod(checked, F.lit(7)) == 0, F.lit("s/")).otherwise(F.lit("e/"))
    return F.when(checked.isNotNull(), F.concat(prefix, F.format_string("%03x", checked)))
