WITH h AS (SELECT DISTINCT * FROM agent_history)
SELECT branch_id, month_key, count(DISTINCT agent_id) AS agents,
       count(DISTINCT agent_id) FILTER (WHERE rtrim(agent_type, ' ') IN ('AS', 'SS', 'UM', 'AD')) AS supervisors,
       CAST(count(DISTINCT agent_id) FILTER (WHERE rtrim(agent_type, ' ') IN ('AS', 'SS', 'UM', 'AD')) AS DOUBLE)
         / count(DISTINCT agent_id) AS ratio
FROM h GROUP BY branch_id, month_key
