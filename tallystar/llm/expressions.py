"""Helpers for array expressions that must run in near-linear time on very long texts."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    length,
    lit,
    log2,
    lower,
    named_struct,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, avoiding per-element evaluation in lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def record(**fields: Column) -> Column:
    """Build a named struct from `fields`. Inside a lambda, `struct` can lose field aliases."""
    return named_struct(*(arg for name in fields for arg in (lit(name), fields[name])))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, doubling the stride at each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(levels, initial, scan_step)

    return bind(values, scan)


def total(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)
