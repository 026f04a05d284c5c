"""Analyze parent-child links in the latest version of each ticket, including deleted tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.lists import linked_ids
from ticketmill.model.ticket_table import COLUMN_BY_NAME
from ticketmill.model.versions import get_latest_versions
from ticketmill.operators import graph
from ticketmill.operators.descendants import sum_over_descendants
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_table

_PARENTS = f"{linked_ids('parentTickets')} AS parents"
_CHILDREN = f"{linked_ids('childrenTickets')} AS children"


def hierarchy_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every parent-child link with the sides that declare it and an integrity verdict."""
    tickets = _read_ticket_links(spark, data_dir)
    parent_refs = tickets.selectExpr(
        "id", "explode(parents) AS named", "true AS by_child"
    )
    child_refs = tickets.selectExpr(
        "id", "explode(children) AS named", "false AS by_child"
    )
    verdict_expr = """CASE WHEN parent_id = child_id THEN 'self'
        WHEN is_dangling THEN 'dangling'
        WHEN named_by_child AND named_by_parent THEN 'mutual'
        ELSE 'one_sided' END AS verdict"""
    return (
        parent_refs.union(child_refs)
        .join(tickets.selectExpr("id AS named", "true AS is_known"), "named", "left")
        .groupBy(
            F.expr("if(by_child, named, id) AS parent_id"),
            F.expr("if(by_child, id, named) AS child_id"),
        )
        .agg(
            F.expr("any(by_child) AS named_by_child"),
            F.expr("any(NOT by_child) AS named_by_parent"),
            F.expr("any(is_known IS NULL) AS is_dangling"),
        )
        .selectExpr("* EXCEPT (is_dangling)", verdict_expr)
    )


def ticket_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticket's root by following first-parent links; a cycle yields a null root."""
    latest = get_latest_versions(read_table(spark, data_dir, "ticket_docs"), _PARENTS)
    tickets = materialize(latest.selectExpr("id AS node", "get(parents, 0) AS parent"))
    paths = graph.find_roots(tickets.filter("parent IS NOT NULL"))
    non_roots = paths.join(
        tickets.selectExpr("node AS root", "true AS is_known"), "root", "left"
    )
    roots = tickets.filter("parent IS NULL").selectExpr(
        "node", "node", "0", "true", "false"
    )
    return non_roots.selectExpr(
        "node AS id",
        "if(looped, NULL, root) AS root_id",
        "int(depth) AS depth",
        "if(looped, NULL, is_known IS NOT NULL) AS root_known",
        "looped",
    ).union(roots)


def ticket_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to a family: its connected component in the link graph.

    An id without a document still connects other tickets, but is not counted as a member or used
    as a family id.
    """
    tickets = _read_ticket_links(spark, data_dir)
    neighbors_expr = "flatten(array_compact(array(parents, children)))"
    edges = tickets.selectExpr("id AS one", f"explode({neighbors_expr}) AS other")
    members = graph.relabel(
        tickets.selectExpr("id", "id AS family"),
        "family",
        graph.connected_components(edges),
    )
    members = materialize(members)
    families = materialize(
        members.groupBy("family")
        .agg(F.expr("min(id) AS least_id"), F.expr("count(*) AS size"))
        .filter("size > 1")
    )
    return members.join(families, "family", "left").selectExpr(
        "id", "coalesce(least_id, id) AS family_id", "coalesce(size, 1) AS family_size"
    )


def descendant_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the service cost of each ticket and all its descendants, counting each one once."""
    cost_col = COLUMN_BY_NAME["service_cost"]
    documents = read_table(spark, data_dir, "ticket_docs")
    tickets = materialize(
        get_latest_versions(
            documents, _PARENTS, f"{cost_col.raw} AS cost_text"
        ).selectExpr(
            "id AS node", "parents", f"{cost_col.rule.convert('cost_text')} AS own_cost"
        )
    )
    edges = (
        tickets.selectExpr("node", "explode(parents) AS parent")
        .filter("parent <> node")
        .join(tickets.selectExpr("node AS parent"), "parent", "left_semi")
    )
    amounts = tickets.selectExpr(
        "node", "1L AS tickets", "coalesce(own_cost, 0) AS total_cost"
    )
    totals = sum_over_descendants(amounts, edges, ["tickets", "total_cost"])
    return totals.join(tickets, "node").selectExpr(
        "node AS id", "own_cost", "tickets - 1 AS descendants", "total_cost"
    )


def _read_ticket_links(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = get_latest_versions(
        read_table(spark, data_dir, "ticket_docs"), _PARENTS, _CHILDREN
    )
    return materialize(latest.select("id", "parents", "children"))
