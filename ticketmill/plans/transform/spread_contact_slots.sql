SELECT fetch_id, id,
    coalesce(clients[1].id, '') AS clients_0_id,
    coalesce(clients[1].businessName, '') AS clients_0_business_name,
    coalesce(clients[1].email, '') AS clients_0_email,
    coalesce(clients[1].phone, '') AS clients_0_phone,
    coalesce(clients[2].id, '') AS clients_1_id,
    coalesce(clients[2].businessName, '') AS clients_1_business_name,
    coalesce(clients[2].email, '') AS clients_1_email,
    coalesce(clients[2].phone, '') AS clients_1_phone,
    coalesce(clients[3].id, '') AS clients_2_id,
    coalesce(clients[3].businessName, '') AS clients_2_business_name,
    coalesce(clients[3].email, '') AS clients_2_email,
    coalesce(clients[3].phone, '') AS clients_2_phone,
    coalesce(surveys[1].id, '') AS surveys_0_id,
    coalesce(surveys[1].businessName, '') AS surveys_0_business_name,
    coalesce(surveys[1].email, '') AS surveys_0_email,
    coalesce(surveys[1].phone, '') AS surveys_0_phone,
    coalesce(surveys[2].id, '') AS surveys_1_id,
    coalesce(surveys[2].businessName, '') AS surveys_1_business_name,
    coalesce(surveys[2].email, '') AS surveys_1_email,
    coalesce(surveys[2].phone, '') AS surveys_1_phone,
    coalesce(surveys[3].id, '') AS surveys_2_id,
    coalesce(surveys[3].businessName, '') AS surveys_2_business_name,
    coalesce(surveys[3].email, '') AS surveys_2_email,
    coalesce(surveys[3].phone, '') AS surveys_2_phone,
    coalesce(len(clients), 0)::INT AS client_count,
    coalesce(len(surveys), 0)::INT AS survey_count,
    max(greatest(client_count, survey_count)) OVER () AS width_needed
FROM (SELECT *, satisfactionSurveyResponses AS surveys FROM ticket_docs)
