"""Landing zone jobs: load raw JSON into a typed table and compact the document log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.missing import is_valid_id
from ticketmill.model import schemas
from ticketmill.model.versions import (
    UPDATED_AT,
    deduplicate_versions,
    prefilter_updated_since,
)
from ticketmill.operators.payloads import parse_once, with_declared_fields
from ticketmill.scratch import new_scratch_path
from ticketmill.sources.datasets import list_source_files, read_files, read_table
from ticketmill.sources.tables import Table


def read_ticket_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Land HTTP 200 response bodies as JSON files and parse them with the declared ticket schema.

    Writes ``bodies`` (one JSON line per response, since a body may itself span lines), the typed
    ``documents``, and the unmodified ``corrupt_bodies``. Returns one summary row per record.

    Each body is validated and read in a single parse. The full document, including undeclared keys,
    is kept in the ``VARIANT`` column ``payload``, queryable by path, e.g. ``payload:owner.email``.
    """
    output_dir = output_dir or new_scratch_path(spark, "ticket-json")
    ok_responses = read_table(spark, data_dir, "detail_responses").filter(
        "http_status = 200"
    )
    bodies_table = Table(spark, output_dir, "bodies", file_format="json")
    bodies_df = ok_responses.select("request_id", "body").dropDuplicates(["request_id"])
    bodies_table.append_new(bodies_df, "request_id")

    documents_table = Table(spark, output_dir, "documents")
    quarantine_table = Table(spark, output_dir, "corrupt_bodies")
    with parse_once(bodies_table.read()) as (parsed_df, corrupt_df):
        documents_table.replace(
            with_declared_fields(parsed_df, schemas.DOCUMENT_SCHEMA)
        )
        quarantine_table.replace(corrupt_df)

    parsed_summary = documents_table.read().selectExpr(
        "request_id",
        "false AS corrupt",
        "id",
        "subject",
        "status",
        "isDeleted AS is_deleted",
        "lastUpdate AS last_update_text",
        "stoppedTime AS stopped_time",
        "owner.businessName AS owner_business_name",
        "array_size(tags) AS tag_count",
        "array_size(clients) AS client_count",
        "array_size(customFieldValues) AS custom_entry_count",
    )
    corrupt_summary = quarantine_table.read().selectExpr(
        "request_id", "true AS corrupt"
    )
    return parsed_summary.unionByName(corrupt_summary, allowMissingColumns=True)


def compact_landed_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the landed documents to one row per version and return a summary by update day.

    ``compacted_docs`` is partitioned by day so that date range reads can prune partitions, and each
    row records how many duplicates were dropped. Rows with an invalid id or timestamp go to
    ``unusable_docs``. ``compacted_files`` is a manifest of the landed files that were processed.
    """
    output_dir = output_dir or new_scratch_path(spark, "compaction")
    documents = read_table(spark, data_dir, "ticket_docs")
    invalid_df = documents.filter(f"NOT {is_valid_id('id')} OR {UPDATED_AT} IS NULL")
    Table(spark, output_dir, "unusable_docs").replace(invalid_df)

    content_cols = [
        "fetched_at",
        *(name for name in schemas.DOCUMENT_FIELDS if name != "id"),
    ]
    versions = deduplicate_versions(
        documents, *content_cols, copies_dropped="count(*) - 1"
    )
    compacted_table = Table(spark, output_dir, "compacted_docs")
    compacted_table.replace(
        versions.selectExpr("*", "date(updated_at) AS update_day").drop("updated_at"),
        partition_by="update_day",
    )
    # A failure before this write leaves a stale manifest, so some data is read from both the
    # compacted table and the landed files.
    Table(spark, output_dir, "compacted_files").replace(list_source_files(documents))
    return (
        compacted_table.read()
        .groupBy("update_day")
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count(DISTINCT id) AS tickets"),
            F.expr("max(fetch_id) AS last_fetch_id"),
            F.expr("sum(copies_dropped) AS copies_dropped"),
        )
    )


def read_landed_since(
    landed_df: DataFrame, start_date: date, *compaction_dirs: str
) -> DataFrame:
    """Read all landed versions updated on or after ``start_date``, a local date.

    The result may also contain duplicates and a few rows outside that range.

    If one of ``compaction_dirs`` holds a compaction of the landed files, only its partitions from
    ``start_date`` onward are read, plus the landed files added or modified since the compaction.
    Files that have been compacted can therefore be archived.
    """
    for directory in compaction_dirs:
        manifest = Table(landed_df.sparkSession, directory, "compacted_files")
        if manifest.exists:
            uncompacted_df = read_files(
                list_source_files(landed_df).subtract(manifest.read()), landed_df.schema
            )
            compacted_df = Table(
                landed_df.sparkSession, directory, "compacted_docs"
            ).read()
            recent_df = compacted_df.filter(f"update_day >= DATE '{start_date}'")
            return recent_df.unionByName(
                prefilter_updated_since(uncompacted_df, start_date),
                allowMissingColumns=True,
            )
    return prefilter_updated_since(landed_df, start_date)
