"""Who-is-logged-in snapshots: alert when too many distinct users share a host snapshot.

Copies of a row count once. The alert needs only the number of distinct users per snapshot; the
session list is built only for snapshots that do not alert, which have at most ``threshold``
users, so no group of unbounded size is ever collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT = ["host", "snapshot_at"]


def session_pairs(logins: DataFrame) -> DataFrame:
    """Distinct (host, snapshot, user, terminal) rows."""
    return logins.select(*SNAPSHOT, "user_name", "terminal").distinct()


def alerts_from_pairs(pairs: DataFrame, threshold: int = 3) -> DataFrame:
    users = (pairs.select(*SNAPSHOT, "user_name").distinct()
             .groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("n_users")))
    quiet = users.where(F.col("n_users") <= threshold).select(*SNAPSHOT)
    sessions = (pairs.join(quiet, SNAPSHOT, "left_semi")
                .groupBy(*SNAPSHOT)
                .agg(F.sort_array(F.collect_set(F.concat_ws("\t", "user_name", "terminal")))
                     .alias("sessions")))
    return (users.join(sessions, SNAPSHOT, "left")
            .select(*SNAPSHOT, "n_users", (F.col("n_users") > threshold).alias("alert"),
                    "sessions"))


def alerts_from_sets(logins: DataFrame, threshold: int = 3) -> DataFrame:
    """The rows of ``login_alert`` by one aggregation, which streams can keep up to date. It holds the distinct
    users and sessions of a snapshot, at most as many as the host has terminals."""
    sets = logins.groupBy(*SNAPSHOT).agg(
        F.collect_set("user_name").alias("users"),
        F.collect_set(F.concat_ws("\t", "user_name", "terminal")).alias("sessions"))
    n_users = F.size("users").cast("long")
    return sets.select(*SNAPSHOT, n_users.alias("n_users"), (n_users > threshold).alias("alert"),
                       F.when(n_users <= threshold, F.sort_array("sessions")).alias("sessions"))


def login_alert(logins: DataFrame, threshold: int = 3) -> DataFrame:
    """Per host and snapshot: distinct users, the alert flag (more than ``threshold`` users),
    and, when there is no alert, the sorted distinct 'user<TAB>terminal' texts."""
    return alerts_from_pairs(session_pairs(logins), threshold)
