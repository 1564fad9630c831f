"""Jobs over the accounts table and the console request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import account_changes as changes
from matchday.operators import accounts as ops
from matchday.operators import replay as replay_ops
from matchday.operators import standings as standings_ops
from matchday.plans import players as player_jobs
from matchday.plans.standings import conform, current_standings
from matchday.session import job_dir
from matchday.sources import store, tables

ACCOUNT_SCHEMA = [(f.name, f.dataType) for f in schemas.ACCOUNT.fields]
USER_COLUMNS = [
    ("user_id", schemas.LONG), ("username", schemas.STR), ("credential", schemas.STR),
    ("first_name", schemas.STR), ("last_name", schemas.STR), ("team_id", schemas.LONG),
    ("role", schemas.STR), ("id_conflict", schemas.BOOL),
]


def accounts_clean_load(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the typed users table from the stored accounts."""
    root = out_root or job_dir(spark, "users")
    users = conform(ops.clean_users(tables.accounts(spark, base)), USER_COLUMNS)
    return conform(store.publish(users, root, "users"), USER_COLUMNS)


def credential_match(spark: SparkSession, base: str) -> DataFrame:
    return ops.credential_match(tables.accounts(spark, base), tables.account_requests(spark, base))


def list_admins(spark: SparkSession, base: str) -> DataFrame:
    return ops.list_admins(tables.accounts(spark, base))


def users_without_team(spark: SparkSession, base: str) -> DataFrame:
    return ops.users_without_team(tables.accounts(spark, base))


def stale_favourite_teams(spark: SparkSession, base: str) -> DataFrame:
    return ops.stale_favourite_teams(tables.accounts(spark, base), current_standings(spark, base))


def username_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return ops.username_conflicts(tables.accounts(spark, base))


def user_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    return ops.user_id_collisions(tables.accounts(spark, base))


def fans_per_team(spark: SparkSession, base: str) -> DataFrame:
    return ops.fans_per_team(tables.accounts(spark, base), current_standings(spark, base))


def favourite_team_stats(spark: SparkSession, base: str) -> DataFrame:
    stats = standings_ops.team_stats(current_standings(spark, base))
    return ops.favourite_team_stats(tables.accounts(spark, base), stats)


def favourite_team_squad(spark: SparkSession, base: str) -> DataFrame:
    standings = current_standings(spark, base)
    squad = player_jobs.squad_rows(spark, base)
    return ops.favourite_team_squad(tables.accounts(spark, base), standings, squad)


def _publish_accounts(spark: SparkSession, df: DataFrame, job: str, out_root: str | None,
                      extra: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write a new accounts version next to, never over, the stored input."""
    root = out_root or job_dir(spark, job)
    versions = {"accounts": (store.write_version(conform(df, ACCOUNT_SCHEMA), root, "accounts"), None)}
    for name, frame in (extra or {}).items():
        versions[name] = (store.write_version(frame, root, name), None)
    store.commit(spark, root, versions)
    return conform(spark.read.parquet(versions["accounts"][0]), ACCOUNT_SCHEMA)


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return tables.accounts(spark, base), tables.account_requests(spark, base)


def latest_season_teams(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_season_teams(current_standings(spark, base))


def register_users(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, None, changes.new_user_rows(accounts, requests)), "register_users", out_root
    )


def register_admins(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, None, changes.new_admin_rows(accounts, requests)), "register_admins", out_root
    )


def set_favourite_team(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    teams = changes.team_changes(accounts, requests, latest_season_teams(spark, base))
    return _publish_accounts(
        spark, changes.apply_changes(accounts, changes.fold_changes(teams=teams)), "set_favourite_team", out_root
    )


def change_credential(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    pw = changes.password_changes(accounts, requests)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, changes.fold_changes(passwords=pw)), "change_credential", out_root
    )


def rename_users(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    names = changes.renames(accounts, requests)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, changes.fold_changes(names=names)), "rename_users", out_root
    )


def delete_users(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    removed = changes.deletions(requests)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, changes.fold_changes(removed=removed)), "delete_users", out_root
    )


def admin_remove_users(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    accounts, requests = _inputs(spark, base)
    removed = changes.admin_removals(accounts, requests)
    return _publish_accounts(
        spark, changes.apply_changes(accounts, changes.fold_changes(removed=removed)), "admin_remove_users", out_root
    )


def account_batch_apply(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Apply the whole request log as one batch; rejected requests are written with a reason."""
    accounts, requests = _inputs(spark, base)
    result, rejected = changes.batch_apply(accounts, requests, latest_season_teams(spark, base))
    return _publish_accounts(spark, result, "account_batch", out_root, {"rejected_requests": rejected})


def sequential_request_replay(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Replay every request alone, in request order, and write the final accounts table."""
    accounts, requests = _inputs(spark, base)
    result = replay_ops.replay(accounts, requests, latest_season_teams(spark, base))
    return _publish_accounts(spark, result, "account_replay", out_root)


def console_sessions_replay(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Replay console sessions, each acting as the account it logged in to, and write the final accounts table."""
    result = replay_ops.replay_sessions(
        tables.accounts(spark, base), tables.console_steps(spark, base), latest_season_teams(spark, base))
    return _publish_accounts(spark, result, "console_replay", out_root)


def erase_deleted_users(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Write the request log without the personal data of deleted accounts as a new version."""
    accounts, requests = _inputs(spark, base)
    return store.publish(
        changes.without_personal_data(accounts, requests), out_root or job_dir(spark, "cleaned_log"), "account_requests")


def account_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every console account, with the steps that began and ended it."""
    return replay_ops.account_history(
        tables.accounts(spark, base), tables.console_steps(spark, base), latest_season_teams(spark, base))


def console_audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Who acted in every console step, in which role, and whether it took effect."""
    return replay_ops.audit_trail(
        tables.accounts(spark, base), tables.console_steps(spark, base), latest_season_teams(spark, base))


def rejected_requests(spark: SparkSession, base: str) -> DataFrame:
    """Changing requests that one mixed batch of the whole log would not apply, with a reason."""
    accounts, requests = _inputs(spark, base)
    _, rejected = changes.batch_apply(accounts, requests, latest_season_teams(spark, base))
    return rejected
