"""Helpers that evaluate an expensive expression once per row where Catalyst would inline it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a document repeatedly. It cannot inline the output of a generator.
    """
    return explode(array(value))
