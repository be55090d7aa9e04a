WITH n AS (SELECT agent_id, list_distinct(list(trim(agent_name, ' '))) AS names FROM agent_directory GROUP BY agent_id)
SELECT agent_id, names[1] AS agent_name FROM n WHERE len(names) <= 1
