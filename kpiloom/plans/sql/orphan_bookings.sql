WITH b AS (SELECT DISTINCT ON (booking_id) booking_id, agent_id, branch_id, area_id, sale_date, gross_premium
           FROM premium_bookings),
r AS (
  SELECT b.*,
    list_filter([
      CASE WHEN NOT EXISTS (SELECT 1 FROM agent_roster x WHERE x.agent_id = b.agent_id) THEN 'agent' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM branch_names x WHERE x.branch_id = b.branch_id) THEN 'branch' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM area_names x WHERE x.area_id = b.area_id) THEN 'area' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM b)
SELECT booking_id, agent_id, branch_id, area_id, sale_date, gross_premium, reasons
FROM r WHERE len(reasons) > 0
