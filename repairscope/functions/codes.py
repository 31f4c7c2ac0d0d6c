"""Repair-type codes, grade labels and vehicle eligibility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from repairscope.functions.text import parse_decimal

UNKNOWN_TYPE = 99

# Repair types: 1 general, 2 small-vehicle, 3 specialist, 4 other, 99 unknown.
# Grade labels shown on a shop card, by repair type; any other code shows the third.
GRADE_GENERAL = "1급 (종합)"
GRADE_SMALL = "2급 (소형)"
GRADE_SPECIALIST = "3급 (전문/카센터)"

# Eligible repair types by vehicle and purpose: a car for light work may use
# types 1-3, a car for any other purpose types 1-2, any other vehicle type 1.
CAR = "car"
LIGHT = "light"
TYPES_CAR_LIGHT = [1, 2, 3]
TYPES_CAR_OTHER = [1, 2]
TYPES_OTHER_VEHICLE = [1]


def repair_type_code(raw: Column) -> Column:
    """Raw repair type read as a decimal, truncated toward zero; 99 when null,
    empty, non-numeric or out of the integer range."""
    value = parse_decimal(raw)
    return F.coalesce(value.try_cast("int"), F.lit(UNKNOWN_TYPE)).cast("int")


def allowed_types_for(vehicle: str | None, purpose: str | None) -> list[int]:
    if vehicle == CAR and purpose == LIGHT:
        return list(TYPES_CAR_LIGHT)
    if vehicle == CAR:
        return list(TYPES_CAR_OTHER)
    return list(TYPES_OTHER_VEHICLE)


def _int_array(values: list[int]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def allowed_types_col(vehicle: Column, purpose: Column) -> Column:
    """The eligible types of a request as an array column (exact comparison;
    null counts as another value)."""
    is_car = F.coalesce(vehicle == CAR, F.lit(False))
    is_light = F.coalesce(purpose == LIGHT, F.lit(False))
    return (F.when(is_car & is_light, _int_array(TYPES_CAR_LIGHT))
            .when(is_car, _int_array(TYPES_CAR_OTHER))
            .otherwise(_int_array(TYPES_OTHER_VEHICLE)))


def eligibility_class(vehicle: Column, purpose: Column) -> Column:
    """Largest eligible type (3, 2 or 1): the eligible set is 1..class."""
    is_car = F.coalesce(vehicle == CAR, F.lit(False))
    is_light = F.coalesce(purpose == LIGHT, F.lit(False))
    return F.when(is_car & is_light, F.lit(3)).when(is_car, F.lit(2)).otherwise(F.lit(1))


def grade_label(code: Column) -> Column:
    return (F.when(code == 1, F.lit(GRADE_GENERAL))
            .when(code == 2, F.lit(GRADE_SMALL))
            .otherwise(F.lit(GRADE_SPECIALIST)))
