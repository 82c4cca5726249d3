"""Column expressions that turn the text fields of a purchase line into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and never fail on bad input: anything that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarlens.schemas import NULL_TOKENS, PRICE_BANDS, PRICE_TYPE

# Month/day/four-digit year, month and day of one or two ASCII digits.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# A plain decimal number: optional sign, digits with an optional fraction, nothing else.
PRICE_SHAPE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"


def null_token(c: Column) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text unchanged."""
    return F.when(~c.isin(NULL_TOKENS) | c.isNull(), c)


def parse_purchase_date(s: Column) -> Column:
    """Month/day/year text as a date; impossible dates or other shapes give NULL."""
    return F.when(s.rlike(DATE_SHAPE), F.try_to_date(s, "M/d/yyyy"))


def parse_price(s: Column) -> Column:
    """Plain decimal text as decimal(18,2), rounded half-up to cents, else NULL.

    One regular expression admits only a sign, digits and one point between blanks;
    the cast then rounds the exact decimal value half-up and gives NULL on overflow.
    The expression stays this small because the optimizer may copy it into several
    derived columns and pushed-down filters.
    """
    return F.when(s.rlike(PRICE_SHAPE), s.try_cast(PRICE_TYPE))


def extract_vintage(name: Column) -> Column:
    """The first run of four ASCII digits anywhere in the name, as an int, else NULL."""
    digits = F.regexp_extract(name, r"([0-9]{4})", 1)
    return F.when(digits != "", digits.try_cast("int"))


def region_code(code: Column) -> Column:
    """The first two characters of the product code, case kept."""
    return F.substring(code, 1, 2)


def price_band(price: Column) -> Column:
    """Band label for a price: each band includes its upper edge; zero or less is NULL.

    Tested from the top band down, so each branch compares the price once.
    """
    lowers = [0] + [upper for _, upper in PRICE_BANDS[:-1]]
    expr = None
    for (label, _), lower in reversed(list(zip(PRICE_BANDS, lowers))):
        cond = price > lower
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def drink_start_year(s: Column) -> Column:
    """First four-digit year of a drinking window, only when the text holds at least two."""
    years = F.regexp_extract_all(s, F.lit(r"([0-9]{4})"), 1)
    return F.when(F.size(years) >= 2, F.get(years, 0).cast("int"))


def cents(price: Column) -> Column:
    """A decimal(18,2) price as a whole number of pence."""
    return (price * 100).cast("bigint")
