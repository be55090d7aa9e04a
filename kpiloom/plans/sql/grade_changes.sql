WITH h AS (
  SELECT DISTINCT month_key, agent_id, rtrim(agent_type, ' ') AS agent_type,
         (month_key // 100) * 12 + month_key % 100 AS idx
  FROM agent_history),
l AS (SELECT *, lag(agent_type) OVER w AS old_type, lag(idx) OVER w AS prev
      FROM h WINDOW w AS (PARTITION BY agent_id ORDER BY month_key))
SELECT agent_id, month_key, old_type, agent_type AS new_type
FROM l WHERE prev = idx - 1 AND old_type IS DISTINCT FROM agent_type
