SELECT agent_id, 'no_hire_date' AS issue FROM agent_roster WHERE hire_date IS NULL
UNION ALL
SELECT agent_id, 'leave_before_hire' FROM agent_roster WHERE leave_date < hire_date
UNION ALL
SELECT agent_id, 'unknown_channel' FROM agent_roster WHERE trim(channel, ' ') NOT IN ('YX', 'SZ')
UNION ALL
SELECT agent_id, 'not_in_directory' FROM agent_roster r
WHERE NOT EXISTS (SELECT 1 FROM agent_directory d WHERE d.agent_id = r.agent_id)
