-- Each detail response once, with its body as "document" if the request succeeded.
SELECT DISTINCT *, CASE
    WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body
END AS document
FROM detail_responses
