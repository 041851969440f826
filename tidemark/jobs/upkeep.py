"""Jobs that work on stored tables afterwards: repairs of quarantined plays, erasure of users and
copies that name nobody."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from tidemark import workspace
from tidemark.jobs import LANDING_ROOT, play_lines, user_dimension, user_lines
from tidemark.jobs.users import history as user_history
from tidemark.plans import plays, users
from tidemark.plans.erasure import erase_users
from tidemark.plans.landing import LandingTables
from tidemark.plans.pseudonyms import copy_pseudonymised
from tidemark.plans.repair import replay_quarantine


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every plays drop, then merge repaired rejects back; returns the clean rows this added."""
    t = LandingTables(spark, workspace.run_folder(spark, "quarantine_replay"))
    plays.load_days(play_lines(spark, tables_dir), LANDING_ROOT, **t.plays)
    return replay_quarantine(spark, **t.plays)


def user_erasure(spark: SparkSession, tables_dir: str, country: str = "DE") -> DataFrame:
    """Load every drop of both feeds, then erase the users whose current version is in ``country``
    from all tables; returns how many rows each table and day held and lost."""
    t = LandingTables(spark, workspace.run_folder(spark, "user_erasure"))
    plays.load_days(play_lines(spark, tables_dir), LANDING_ROOT, **t.plays)
    users.seed_dimension(t.users, user_dimension(spark, tables_dir))
    history = users.build_history(t.users, user_lines(spark, tables_dir), LANDING_ROOT)
    asked = workspace.stored(history.where(f"is_current and country = '{country}'").select("user_id"), "erasure_request")
    return erase_users(spark, t, asked)


def pseudonymised_copy(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Copy clean plays and user history with keys instead of ids; returns the copied plays.

    Copies made with the same ``secret`` join with each other. Without one, a random secret is
    used once and forgotten, so that nobody can compute the keys again."""
    clean, history = plays.clean_plays(play_lines(spark, tables_dir)), user_history(spark, tables_dir, "pseudonymised_copy_source")
    copied, _ = copy_pseudonymised(clean, history, workspace.run_folder(spark, "pseudonymised_copy"), secret or secrets.token_hex(32))
    return copied
