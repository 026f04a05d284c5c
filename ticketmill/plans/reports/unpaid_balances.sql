SELECT id, owner_team, (DATE '2024-01-31' - resolved_in::DATE)::INT AS days_since_resolved,
    real_client_charge AS charged,
    if(payment_entry_date < '2024-02-01' AND isfinite(entry_value), entry_value, 0)
        + if(final_payment_date < '2024-02-01' AND isfinite(final_payment_value),
            final_payment_value, 0) AS paid,
    round(charged - paid, 2) AS balance
FROM ({{undeleted_tickets}})
WHERE resolved_in < '2024-02-01' AND isfinite(real_client_charge) AND balance > 0
