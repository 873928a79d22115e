"""Track each account's type, owner and industry as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tallyhouse.incremental.batches import DEFAULT_BATCHES, FeedJob, run_in_batches
from tallyhouse.incremental.state import merge_version_history
from tallyhouse.operators.sequences import assign_slices, with_next, with_previous
from tallyhouse.operators.versions import as_initial_versions, is_live_account
from tallyhouse.sources.schemas import ACCOUNT_CHANGES, ACCOUNTS, TIME
from tallyhouse.sources.warehouse import Transaction

HISTORY_TABLE = "account_history"
# A late-arriving version can split any period, so keep all versions, one per account and timestamp.
VERSIONS_TABLE = "account_history_versions"
TRACKED_COLUMNS = ("type", "owner_id", "industry")


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Collapse an account's consecutive live versions with equal tracked columns into one period.

    A period ends at the next change or deletion, so deletions leave gaps.
    """
    partition_by = ["account_id"]
    order_by = ["valid_from"]
    states = assign_slices(_extract_account_states(versions), partition_by, order_by)
    transitions = with_previous(states, partition_by, order_by, ["state"]).filter(
        ~col("state").eqNullSafe(col("previous.state"))
    )
    return _transitions_to_periods(
        with_next(transitions, partition_by, order_by, order_by),
        col("following.valid_from"),
    )


def start_history(tx: Transaction, accounts: DataFrame) -> None:
    """Initialize the history with one open-ended validity period per live account."""
    periods = _transitions_to_periods(
        _extract_account_states(accounts), lit(None).cast(TIME)
    )
    tx.replace_all(
        {VERSIONS_TABLE: as_initial_versions(accounts), HISTORY_TABLE: periods}
    )


def update_history(tx: Transaction, changes: DataFrame) -> None:
    """Merge a batch into the version history and rebuild the periods of affected accounts."""
    versions = merge_version_history(tx, VERSIONS_TABLE, changes)
    affected_accounts = versions.select(col("id").alias("account_id")).distinct()
    tx.replace_keys(HISTORY_TABLE, affected_accounts, build_validity_periods(versions))


HISTORY_UPDATE = FeedJob(
    "account_history",
    raw_tables=[ACCOUNTS.only(*TRACKED_COLUMNS, "is_deleted")],
    feeds=[ACCOUNT_CHANGES.only(*TRACKED_COLUMNS, "is_deleted")],
    start=start_history,
    apply=update_history,
)


def account_history(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain SCD Type 2 account history for point-in-time reporting, correcting for late data."""
    return run_in_batches(spark, source_dir, target, HISTORY_UPDATE, batches).read(
        HISTORY_TABLE
    )


def _extract_account_states(versions: DataFrame) -> DataFrame:
    """Select each version's tracked columns as a `state` struct, which is null for deletions."""
    return versions.select(
        col("id").alias("account_id"),
        col("_synced").alias("valid_from"),
        when(is_live_account(), struct(*TRACKED_COLUMNS)).alias("state"),
    )


def _transitions_to_periods(transitions: DataFrame, valid_to: Column) -> DataFrame:
    return transitions.filter(col("state").isNotNull()).select(
        "account_id",
        "valid_from",
        valid_to.alias("valid_to"),
        col("state.type").alias("account_type"),
        "state.owner_id",
        "state.industry",
        valid_to.isNull().alias("is_current"),
    )
