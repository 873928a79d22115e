"""Declared schemas for the five raw tables, their change feeds and the account version archive."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"

# When a version of a row was read from its source system, and whether it is a tombstone.
SYNC_COLUMNS = {"_synced": TIME, "_deleted": "boolean"}


@dataclass(frozen=True)
class Source:
    """A table ingested by the sync tool.

    `key` identifies a record in the source system; a change feed holds multiple versions per key.
    `secrets` lists sensitive columns, which are excluded from reads unless explicitly requested.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    secrets: tuple[str, ...] = ()
    unused: tuple[str, ...] = ()

    def only(self, *payload: str) -> "Source":
        """Return a copy that reads only the key, sync metadata and `payload` columns."""
        if unknown := set(payload) - set(self.columns):
            raise ValueError(
                f"{self.name} declares no columns {', '.join(sorted(unknown))}"
            )
        selected = {*self.key, *SYNC_COLUMNS, "_seq", "_landed", *payload}
        return replace(
            self, unused=tuple(name for name in self.columns if name not in selected)
        )

    def readable_columns(self, with_secrets: bool = False) -> dict[str, str]:
        """Return the names and types of the columns included in a read."""
        excluded = self.unused if with_secrets else self.unused + self.secrets
        return {
            name: dtype for name, dtype in self.columns.items() if name not in excluded
        }

    def ddl(self, with_secrets: bool = False) -> str:
        """Return the read schema as a DDL string."""
        columns = self.readable_columns(with_secrets)
        return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def _change_feed(name: str, table: Source, **extra_columns: str) -> Source:
    """Define a table's change feed: full rows with a sequence number and a landing timestamp."""
    payload = {
        column: dtype
        for column, dtype in table.columns.items()
        if column not in SYNC_COLUMNS
    }
    columns = {
        "_seq": "bigint",
        **payload,
        **extra_columns,
        **SYNC_COLUMNS,
        "_landed": TIME,
    }
    return Source(name, columns, table.key, table.secrets)


ACCOUNTS = Source(
    "crm_accounts",
    {
        "id": "string",
        "name": "string",
        "type": "string",
        "owner_id": "string",
        "parent_id": "string",
        "industry": "string",
        "annual_revenue": MONEY,
        "number_of_employees": "int",
        "billing_city": "string",
        "billing_state": "string",
        "billing_country": "string",
        "billing_postal_code": "string",
        "phone": "string",
        "website": "string",
        "account_source": "string",
        "created_date": TIME,
        "last_modified_date": TIME,
        "last_activity_date": "date",
        "last_viewed_date": TIME,
        "is_deleted": "boolean",
        **SYNC_COLUMNS,
    },
    key=("id",),
)

FEEDBACK = Source(
    "user_feedback",
    {
        "_row": "bigint",
        "feedback_id": "string",
        "customer_id": "string",
        "product_id": "string",
        "rating": "int",
        "comment": "string",
        "feedback_date": "date",
        **SYNC_COLUMNS,
    },
    key=("_row",),
)

SESSIONS = Source(
    "login_sessions",
    {"_id": "string", "user_id": "string", "jwt": "string", **SYNC_COLUMNS},
    key=("_id",),
    secrets=("jwt",),
)

ISSUES = Source(
    "tracker_issues",
    {
        "id": "bigint",
        "key": "string",
        "parent_id": "bigint",
        "project": "bigint",
        "issue_type": "bigint",
        "status": "bigint",
        "status_category": "bigint",
        "priority": "bigint",
        "assignee": "string",
        "reporter": "string",
        "creator": "string",
        "summary": "string",
        "description": "string",
        "environment": "string",
        "created": TIME,
        "updated": TIME,
        "resolved": TIME,
        "due_date": "date",
        "status_category_changed": TIME,
        "time_spent": "bigint",
        "original_estimate": "bigint",
        "remaining_estimate": "bigint",
        **SYNC_COLUMNS,
    },
    key=("id",),
)

FINANCIAL_LINES = Source(
    "financial_lines",
    {
        "_file": "string",
        "_line": "bigint",
        "_modified": "string",
        "id": "string",
        "report_date": "string",
        "revenue": MONEY,
        "expenses": MONEY,
        **SYNC_COLUMNS,
    },
    key=("_file", "_line"),
)

ACCOUNT_CHANGES = _change_feed(
    "account_changes",
    ACCOUNTS,
    rating="string",
    sla_c="string",
    customer_priority_c="string",
    active_c="string",
)
FEEDBACK_CHANGES = _change_feed("feedback_changes", FEEDBACK)
SESSION_CHANGES = _change_feed("session_changes", SESSIONS)
ISSUE_CHANGES = _change_feed("issue_changes", ISSUES)

FINANCE_UPLOADS = Source(
    "finance_uploads",
    {
        "_seq": "bigint",
        "_file": "string",
        "_modified": "string",
        "content": "string",
        "_synced": TIME,
        "_landed": TIME,
    },
    key=("_file",),
)

ACCOUNT_VERSIONS = Source(
    "account_versions",
    {
        "version_id": "bigint",
        "id": "string",
        "type": "string",
        "owner_id": "string",
        "industry": "string",
        "is_deleted": "boolean",
        **SYNC_COLUMNS,
    },
    key=("version_id",),
)

RAW_TABLES = (ACCOUNTS, FEEDBACK, SESSIONS, ISSUES, FINANCIAL_LINES)
CHANGE_FEEDS = (ACCOUNT_CHANGES, FEEDBACK_CHANGES, SESSION_CHANGES, ISSUE_CHANGES)
SOURCES = {
    source.name: source
    for source in (*RAW_TABLES, *CHANGE_FEEDS, FINANCE_UPLOADS, ACCOUNT_VERSIONS)
}
