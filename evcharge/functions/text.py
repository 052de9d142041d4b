"""Text cleaning and lenient UTC timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_RFC = r"^[A-Za-z]{3}, ([0-9]{2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}) GMT$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column, null_words: tuple[str, ...] = ()) -> Column:
    """Strip ``c``; blank text and any of ``null_words`` (any case) become null."""
    s = strip_ws(c)
    cond = s == ""
    if null_words:
        cond = cond | F.lower(s).isin([w.lower() for w in null_words])
    return F.when(cond, F.lit(None).cast("string")).otherwise(s)


def is_decimal_text(c: Column) -> Column:
    """True when ``c`` is a plain decimal number (optional sign, fraction and exponent)."""
    return F.coalesce(c.rlike(_DECIMAL), F.lit(False))


def parse_utc_text(c: Column) -> Column:
    """Parse the accepted timestamp forms into a UTC instant; anything else is null.

    Accepted: 'Ddd, DD Mon YYYY HH:MM:SS GMT', and 'YYYY-MM-DD HH:MM:SS' with 'T'
    or a space, an optional fraction of up to 6 digits and an optional 'Z' or
    '+HH:MM' / '-HH:MM' offset. Text without an offset is UTC.
    """
    iso_frac = F.rpad(F.coalesce(F.regexp_extract(c, _ISO, 3), F.lit("")), 7, "0")
    iso_frac = F.when(iso_frac == "0000000", F.lit(".000000")).otherwise(iso_frac)
    iso_off = F.regexp_extract(c, _ISO, 4)
    iso_off = F.when((iso_off == "") | (iso_off == "Z"), F.lit("+00:00")).otherwise(iso_off)
    iso_text = F.concat(
        F.regexp_extract(c, _ISO, 1), F.lit(" "), F.regexp_extract(c, _ISO, 2), iso_frac, F.lit(" "), iso_off
    )
    iso = F.try_to_timestamp(iso_text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS XXX"))
    rfc_text = F.concat(F.regexp_extract(c, _RFC, 1), F.lit(" +00:00"))
    rfc = F.try_to_timestamp(rfc_text, F.lit("dd MMM yyyy HH:mm:ss XXX"))
    return (
        F.when(c.rlike(_ISO), iso)
        .when(c.rlike(_RFC), rfc)
        .otherwise(F.lit(None).cast("timestamp"))
    )
