SELECT owner_team, count(*) AS tickets, count(*) FILTER (was_sent) AS sent,
    count(*) FILTER (was_sent AND has_answer) AS answered,
    count(*) FILTER (has_answer) - answered AS unprompted,
    answered / nullif(sent, 0) AS response_rate
FROM (
    SELECT owner_team, list_transform([114747], {{read_custom_field}})[1] = 'Sim' AS was_sent,
        len(satisfactionSurveyResponses) > 0 AS has_answer
    FROM ({{newest_documents}})
    WHERE isDeleted IS NOT TRUE
)
GROUP BY owner_team
