"""Schemas for ticket documents and the tables that store API requests and responses."""

PERSON_TYPE = "struct<businessName: string, personType: int, profileType: int>"
CONTACTS_TYPE = (
    "array<struct<id: string, businessName: string, email: string, phone: string>>"
)
LINKS_TYPE = "array<struct<id: bigint>>"
TAGS_TYPE = "array<string>"
CUSTOM_ENTRIES_TYPE = (
    "array<struct<customFieldId: bigint, value: string,"
    " items: array<struct<customFieldItem: string>>>>"
)

# The API returns many more fields. Those not declared here are ignored.
DOCUMENT_FIELDS = {
    "id": "bigint",
    "subject": "string",
    "serviceFirstLevel": "string",
    "category": "string",
    "urgency": "string",
    "status": "string",
    "justification": "string",
    "isDeleted": "boolean",
    "createdDate": "string",
    "lastUpdate": "string",
    "resolvedIn": "string",
    "canceledIn": "string",
    "closedIn": "string",
    "ownerTeam": "string",
    "lifeTimeWorkingTime": "bigint",
    "stoppedTime": "bigint",
    "stoppedTimeWorkingTime": "bigint",
    "slaSolutionTime": "bigint",
    "slaResponseTime": "bigint",
    "slaSolutionDate": "string",
    "lastActionDate": "string",
    "owner": PERSON_TYPE,
    "createdBy": PERSON_TYPE,
    "tags": TAGS_TYPE,
    "clients": CONTACTS_TYPE,
    "satisfactionSurveyResponses": CONTACTS_TYPE,
    "parentTickets": LINKS_TYPE,
    "childrenTickets": LINKS_TYPE,
    "customFieldValues": CUSTOM_ENTRIES_TYPE,
}

DOCUMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in DOCUMENT_FIELDS.items()
)
TICKET_DOCS_SCHEMA = f"fetch_id bigint, fetched_at timestamp_ntz, {DOCUMENT_SCHEMA}"

RESPONSE_SCHEMA = "requested_at timestamp_ntz, http_status int, body string"
LISTING_PAGES_SCHEMA = f"page_id bigint, scan_id bigint, start_date date, end_date date, page_skip int, {RESPONSE_SCHEMA}"
LISTING_SCANS_SCHEMA = (
    "scan_id bigint, run_day date, slice_start timestamp_ntz, slice_end timestamp_ntz"
)
DETAIL_RESPONSES_SCHEMA = (
    f"request_id bigint, scan_id bigint, ticket_id bigint, {RESPONSE_SCHEMA}"
)
SERVICE_VERSIONS_SCHEMA = (
    "version_id bigint, ticket_id bigint, published_at timestamp_ntz, changed_at timestamp_ntz,"
    " body string"
)
