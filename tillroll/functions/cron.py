"""Column expressions for parsing cron schedules and matching them against dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    dayofmonth,
    dayofweek,
    flatten,
    forall,
    get,
    isnotnull,
    least,
    lit,
    month,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    weekday,
    when,
)

# The five cron fields and their inclusive ranges. Weekdays 0 and 7 both mean Sunday.
_FIELD_RANGES = {
    "minute": (0, 59),
    "hour": (0, 23),
    "day": (1, 31),
    "month": (1, 12),
    "weekday": (0, 7),
}
_ITEM_PATTERN = r"^([0-9]+|(\*|[0-9]+-[0-9]+)(/[0-9]+)?)\z"


def parse(schedule: Column) -> Column:
    """Parse a cron expression into the allowed values for each field, or null if it is invalid.

    A field is a list of numbers, ranges and ``*``; the last two may have a step. Month and weekday
    names, and macros such as ``@daily``, are not supported.
    """
    tokens = split(trim(schedule), " +")
    fields = [
        _expand_field(get(tokens, i), *bounds)
        for i, bounds in enumerate(_FIELD_RANGES.values())
    ]
    both_days_restricted = ~get(tokens, 2).startswith("*") & ~get(tokens, 4).startswith(
        "*"
    )

    def to_validated_struct(field_values: Column) -> Column:
        named_fields = [
            field_values[i].alias(name) for i, name in enumerate(_FIELD_RANGES)
        ]
        is_valid = (size(tokens) == len(_FIELD_RANGES)) & forall(
            field_values, isnotnull
        )
        return when(
            is_valid, struct(*named_fields, both_days_restricted.alias("either_day"))
        )

    return transform(array(array(*fields)), to_validated_struct)[0]


def is_due(schedule: Column, day: Column) -> Column:
    """Check if a parsed schedule fires on a day. If both day fields are restricted, either suffices."""
    day_match = array_contains(schedule.day, dayofmonth(day))
    weekday_match = arrays_overlap(
        schedule.weekday, array(dayofweek(day) - 1, weekday(day) + 1)
    )
    matches = when(schedule.either_day, day_match | weekday_match).otherwise(
        day_match & weekday_match
    )
    return array_contains(schedule.month, month(day)) & matches


def _expand_field(field: Column, min_value: int, max_value: int) -> Column:
    def expand_item(item: Column) -> Column:
        parts = split(replace(item, lit("*"), lit(f"{min_value}-{max_value}")), "[-/]")
        start, end, step = (get(parts, i).try_cast("double") for i in range(3))
        end = coalesce(end, start)
        step = least(coalesce(step, lit(1)), lit(max_value + 1))
        is_valid = (
            item.rlike(_ITEM_PATTERN)
            & start.between(min_value, end)
            & (end <= max_value)
            & (step > 0)
        )
        return when(
            is_valid, sequence(*(value.cast("byte") for value in (start, end, step)))
        )

    return flatten(transform(split(field, ","), expand_item))
