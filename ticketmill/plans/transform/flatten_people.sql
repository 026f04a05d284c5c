SELECT fetch_id, id, owner.businessName AS owner_business_name,
    owner.personType AS owner_person_type, owner.profileType AS owner_profile_type,
    createdBy.businessName AS created_by_business_name,
    createdBy.personType AS created_by_person_type,
    createdBy.profileType AS created_by_profile_type
FROM ticket_docs
