"""Categorical edit features used as classifier input."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_struct(**features: Column) -> Column:
    """Build a struct of named features, each of which should have low cardinality. Null is its own category."""
    return F.struct(*(feature.alias(name) for name, feature in features.items()))


def signed_log_bucket(value: Column) -> Column:
    """Bucket a number as its sign times its bit length, for use as a categorical feature."""
    value = value.cast("double")
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")


def is_anonymous(user_col: str) -> Column:
    """Check whether a user name is an IPv4 or IPv6 address, which indicates an edit made without an account."""
    return F.col(user_col).rlike(
        r"\A(\d{1,3}(\.\d{1,3}){3}|\p{XDigit}{0,4}(:\p{XDigit}{0,4}){2,7})\z"
    )


def summary_style(summary_col: str) -> Column:
    """Categorize an edit summary as missing, a numbered task, a section edit, text with a link, or free text."""
    text = F.col(summary_col)
    return (
        F.when(text.isNull() | (text == ""), "none")
        .when(text.rlike(r"\A\w+ \d+:"), "task")
        .when(text.startswith("/*"), "section")
        .when(text.contains("[["), "link")
        .otherwise("prose")
    )
