"""Shared predicates, column expressions and aggregates for Silver edits."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_NAMESPACE = 0
# Change types that modify page text, as opposed to log and category events.
TEXT_CHANGE_TYPES = ("edit", "new")


def all_not_null(*col_names: str) -> Column:
    """Check that all the given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, (F.col(col_name).isNotNull() for col_name in col_names))


def is_text_change() -> Column:
    """Check whether an edit created a page or changed its text."""
    return F.col("change_type").isin(*TEXT_CHANGE_TYPES)


def is_article_namespace() -> Column:
    """Check whether an edit applies to an article rather than a talk, user, file or other page."""
    return F.col("namespace_id") == ARTICLE_NAMESPACE


def is_article_change() -> Column:
    """Check whether an edit created an article or changed its text."""
    return is_article_namespace() & is_text_change()


def language_code() -> Column:
    """Extract the server name up to its first dot, which is shared by sister wikis in the same language."""
    return F.substring_index("server_name", ".", 1).alias("language_code")


def net_size_change() -> Column:
    """Sum size changes in bytes (added minus removed), treating nulls as 0."""
    return F.try_sum(F.coalesce("size_change", F.lit(0)))


def bytes_added() -> Column:
    """Sum the bytes added by edits that increased the page size."""
    return F.try_sum(F.greatest("size_change", F.lit(0))).alias("bytes_added")


def bytes_removed() -> Column:
    """Sum the bytes removed by edits that decreased the page size, as a positive number."""
    return F.try_subtract(F.lit(0), F.try_sum(F.least("size_change", F.lit(0)))).alias(
        "bytes_removed"
    )
