"""Local variable binding for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches, so a parsed document
    referenced in three places would otherwise be parsed three times.
    """
    return F.transform(F.array(value), func)[0]
