"""Parse prices and package sizes in the formats used by Brazilian stores."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    struct,
    translate,
    when,
)

from gondola.functions.evaluation import let

_PRICE_IN_REAIS = r"^(?:R\$)?((?:\d+|\d{1,3}(?:\.\d{3})++)(?:,\d{1,2})?)\z"

# Unit aliases grouped by base unit, and the aliases that denote one thousandth of their base unit.
_UNITS = {
    "kg": ("g", "gr", "kg"),
    "l": ("ml", "l", "lt", "litro", "litros"),
    "un": ("un", "unidades"),
}
_MILLI_UNITS = ("g", "gr", "ml")
_PACKAGE_SIZE = (
    r"^(?:(\d+)x)?(\d+(?:[.,]\d+)?)(" + "|".join(sum(_UNITS.values(), ())) + r")\z"
)


def is_usable_price(price: Column | str) -> Column:
    """Return true for a finite, positive price and false otherwise, including for null."""
    price_or_zero = coalesce(price, lit(0.0))
    return (price_or_zero > 0) & (price_or_zero < float("inf"))


def price_from_text(text: Column | str) -> Column:
    """Parse a price such as ``R$ 1.234,50``. Return null unless the entire string is a single price in that format."""
    amount = regexp_extract(
        translate(text, " \N{NO-BREAK SPACE}", ""), _PRICE_IN_REAIS, 1
    )
    return _parse_number(translate(amount, ",.", "."))


def package_size(text: Column | str) -> Column:
    """Parse a size such as ``6 x 350ml`` into a struct of ``quantity`` (2.1) and ``base_unit`` (kg, l or un).

    Return null if the string does not fully match the size format or the quantity is zero.
    """
    normalized = translate(
        text, string.ascii_uppercase + "\N{KELVIN SIGN} ", string.ascii_lowercase + "k"
    )
    return let(
        array(
            *(regexp_extract(normalized, _PACKAGE_SIZE, group) for group in (1, 2, 3))
        ),
        _to_base_unit,
    )


def _to_base_unit(parts: Column) -> Column:
    pack_count = parts[0]
    pack_size = parts[1]
    unit = parts[2]
    amount = coalesce(_parse_number(pack_count), lit(1.0)) * _parse_number(
        translate(pack_size, ",", ".")
    )
    quantity = amount / when(unit.isin(*_MILLI_UNITS), 1000.0).otherwise(1.0)
    base_unit = coalesce(
        *(when(unit.isin(*aliases), base) for base, aliases in _UNITS.items())
    )
    return when(
        nanvl(quantity, lit(0.0)) > 0,
        struct(quantity.alias("quantity"), base_unit.alias("base_unit")),
    )


def _parse_number(digits: Column) -> Column:
    """Cast to double, mapping the empty string of a failed match to null. Avoids ``try_cast``'s exception overhead."""
    return nullif(digits, lit("")).cast("double")
