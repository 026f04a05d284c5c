"""Select and deduplicate ticket versions from landed documents.

Tickets are fetched repeatedly and can arrive out of order. Versions are ordered by the
``lastUpdate`` timestamp, treating unparseable values as oldest, and then by ``fetch_id``. The
functions here return ``id``, ``fetch_id``, ``updated_at`` (``lastUpdate`` in local time) and the
requested columns, which are SQL expressions evaluated before any shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ticketmill.functions.missing import or_blank
from ticketmill.functions.quoting import Sql
from ticketmill.functions.times import local_time
from ticketmill.operators.cleanse import keep_identified
from ticketmill.operators.latest import get_latest_per_key

VERSION_ORDER = ("updated_at", "fetch_id")

UPDATED_AT = local_time("lastUpdate")
OWNER_TEAM = f"{or_blank('ownerTeam')} AS owner_team"
STATUS = f"{or_blank('status')} AS status"
MAIN_CLIENT = "get(clients, 0).id AS client_id"

_ENDED_AT = ", ".join(
    local_time(name) for name in ("resolvedIn", "canceledIn", "closedIn")
)
IS_OPEN = f"(isDeleted IS NOT TRUE AND coalesce({_ENDED_AT}) IS NULL)"


def select_fetches(documents: DataFrame, *columns: Sql) -> DataFrame:
    """Select all rows with a valid ticket id."""
    valid_df = keep_identified(documents, "id")
    return valid_df.selectExpr(
        "id", "fetch_id", f"{UPDATED_AT} AS updated_at", *columns
    )


def select_timestamped_fetches(documents: DataFrame, *columns: Sql) -> DataFrame:
    """Select all rows with a valid ticket id and a parseable update timestamp."""
    # The generator blocks predicate pushdown, which would inline the expression and parse twice.
    updated_at = f"explode(array({UPDATED_AT})) AS updated_at"
    fetches = keep_identified(documents, "id").selectExpr(
        "id", "fetch_id", updated_at, *columns
    )
    return fetches.filter("updated_at IS NOT NULL")


def deduplicate_versions(
    documents: DataFrame, *columns: Sql, **aggregates: Sql
) -> DataFrame:
    """Deduplicate by ticket id and update timestamp, keeping the latest fetch."""
    fetches = select_timestamped_fetches(documents, *columns)
    return get_latest_per_key(fetches, ["id", "updated_at"], ["fetch_id"], **aggregates)


def get_latest_versions(documents: DataFrame, *columns: Sql) -> DataFrame:
    """Return the latest version of each ticket."""
    return get_latest_per_key(
        select_fetches(documents, *columns), ["id"], VERSION_ORDER
    )


def get_latest_undeleted(documents: DataFrame, *columns: Sql) -> DataFrame:
    """Return the latest version of each ticket, unless that version is marked as deleted."""
    latest_df = get_latest_versions(documents, "isDeleted", *columns)
    return latest_df.filter("isDeleted IS NOT TRUE").drop("isDeleted")


def prefilter_updated_since(documents: DataFrame, day: date) -> DataFrame:
    """Return a superset of the documents whose ``lastUpdate`` is on or after the local ``day``.

    Time zone offsets are under a day, so the raw string starts with the previous date at the earliest.
    Unlike an exact filter, this comparison is pushed down to the scan and skips older row groups.
    """
    return documents.filter(f"lastUpdate >= '{day - timedelta(days=1)}'")
