-- Each detail response with the fields of its document. Text in a numeric field gives null.
SELECT request_id, scan_id, ticket_id, http_status, document, numbers[1] AS id,
    numbers[2] AS lifeTimeWorkingTime, numbers[3] AS stoppedTime,
    numbers[4] AS stoppedTimeWorkingTime, numbers[5] AS slaSolutionTime,
    numbers[6] AS slaResponseTime,
    unnest(json_transform(document, '{
        "subject": "TEXT", "serviceFirstLevel": "TEXT", "category": "TEXT", "urgency": "TEXT",
        "status": "TEXT", "justification": "TEXT", "isDeleted": "BOOLEAN", "ownerTeam": "TEXT",
        "createdDate": "TEXT", "lastUpdate": "TEXT", "resolvedIn": "TEXT", "canceledIn": "TEXT",
        "closedIn": "TEXT", "slaSolutionDate": "TEXT", "lastActionDate": "TEXT",
        "owner": {"businessName": "TEXT"}, "tags": ["TEXT"], "clients": [{"id": "TEXT"}],
        "parentTickets": [{"id": "BIGINT"}],
        "customFieldValues": [
            {"customFieldId": "BIGINT", "value": "TEXT", "items": [{"customFieldItem": "TEXT"}]}
        ]}'))
FROM (
    SELECT *, [
        CASE WHEN json_type(n) IN ('BIGINT', 'UBIGINT') THEN try_cast(n AS BIGINT) END
        FOR n IN json_extract(document, ['id', 'lifeTimeWorkingTime', 'stoppedTime',
            'stoppedTimeWorkingTime', 'slaSolutionTime', 'slaResponseTime'])
    ] AS numbers
    FROM ({{distinct_responses}})
)
