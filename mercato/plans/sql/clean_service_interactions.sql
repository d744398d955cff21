SELECT interaction_id, interaction_date, trim(interaction_type, ' ') AS interaction_type,
       trim(issue_category, ' ') AS issue_category, trim(description, ' ') AS description,
       CASE WHEN duration_minutes > 0 THEN duration_minutes END AS duration_minutes,
       trim(resolution_status, ' ') AS resolution_status, trim(follow_up_required, ' ') AS follow_up_required,
       CASE WHEN customer_satisfaction BETWEEN 1 AND 5 THEN customer_satisfaction END AS customer_satisfaction
FROM customer_service_interactions WHERE interaction_id IS NOT NULL AND interaction_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY interaction_date DESC, interaction_type ASC NULLS LAST,
    issue_category ASC NULLS LAST, description ASC NULLS LAST, duration_minutes ASC NULLS LAST,
    resolution_status ASC NULLS LAST, follow_up_required ASC NULLS LAST, customer_satisfaction ASC NULLS LAST) = 1
