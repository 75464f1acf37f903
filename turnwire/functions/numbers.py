"""Cleaning and formatting of floating-point numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(number: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"CASE WHEN abs({number}) < double('inf') THEN {number} END")


def plain_decimal(number: str) -> Column:
    """Format a finite number as its shortest round-trip decimal, with at least one decimal place and no exponent.

    A string cast does this for magnitudes from 0.001 up to ten million. Outside that range, find the shortest
    scientific notation that round-trips and convert it to fixed-point notation.
    """
    round_trip_sql = f"""filter(
        transform(sequence(0, 17), places -> format_string(concat('%.', places, 'e'), abs({number}))),
        form -> double(form) = abs({number}))"""
    components_sql = """named_struct(
        'digits', replace(substring_index(form, 'e', 1), '.'), 'point', int(substring_index(form, 'e', -1)) + 1)"""
    fixed_point_sql = """CASE
        WHEN n.point <= 0 THEN concat('0.', repeat('0', -n.point), n.digits)
        WHEN n.point >= length(n.digits) THEN concat(rpad(n.digits, n.point, '0'), '.0')
        ELSE concat(left(n.digits, n.point), '.', substr(n.digits, n.point + 1)) END"""
    return F.expr(f"""
        CASE WHEN {number} = 0 OR (abs({number}) >= 1e-3 AND abs({number}) < 1e7) THEN string({number})
        WHEN {number} IS NOT NULL THEN concat(
            if({number} < 0, '-', ''),
            get(transform(transform(slice({round_trip_sql}, 1, 1), form -> {components_sql}), n -> {fixed_point_sql}), 0))
        END""")
