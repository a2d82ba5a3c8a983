"""Sign-in queries over the ``login_events`` feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import logins
from eventlens.sources.feeds import read_feed


def login_failures(spark: SparkSession, in_dir: str) -> DataFrame:
    """Failures at most two seconds after the user's previous failure, in event-time order."""
    return logins.login_failures(read_feed(spark, in_dir, "login_events"))


def login_failures_arrival(spark: SparkSession, in_dir: str) -> DataFrame:
    """The same rule in arrival order, where a failure arriving after a newer one always alerts."""
    return logins.login_failures(read_feed(spark, in_dir, "login_events"), arrival_order=True)


def account_takeovers(spark: SparkSession, in_dir: str) -> DataFrame:
    """Sign-ins that succeed right after two or more quick failures."""
    return logins.account_takeovers(read_feed(spark, in_dir, "login_events"))


def account_rings(spark: SparkSession, in_dir: str) -> DataFrame:
    """Groups of accounts tied together by shared sign-in addresses."""
    return logins.account_rings(read_feed(spark, in_dir, "login_events"))
