SELECT CASE channel WHEN 'YX' THEN '营销' WHEN 'SZ' THEN '收展' WHEN 'ALL' THEN '个险' ELSE channel END AS category,
       CASE level WHEN 'team' THEN '营业组' WHEN 'dept' THEN '营业部' WHEN 'area' THEN '支公司' WHEN 'branch' THEN '中支'
                  ELSE level END AS series,
       CASE branch_name WHEN 'TOTAL' THEN '合计' ELSE branch_name END AS branch, area_name AS aracde,
       CASE WHEN dept_name = 'Leaderless Dept' OR (dept_name IS NULL AND level = 'team') THEN '无头部'
            WHEN dept_name LIKE '% Dept' THEN left(dept_name, length(dept_name) - 5) || '部' ELSE dept_name END AS partname,
       CASE WHEN team_name = 'Leaderless Team' OR (team_name IS NULL AND level = 'team') THEN '无头组'
            WHEN team_name LIKE '% Team' THEN left(team_name, length(team_name) - 5) || '组' ELSE team_name END AS teamname,
       CASE kpi WHEN 'gross_premium' THEN '规模保费' WHEN 'standard_premium' THEN '标准保费' WHEN 'active_agents' THEN '活动人力'
                WHEN 'agents_1k' THEN '千P人力' WHEN 'agents_3k' THEN '3千P人力' WHEN 'agents_10k' THEN '1万P人力'
                WHEN 'agents_20k' THEN '2万P人力' WHEN 'agents_30k' THEN '3万P人力' WHEN 'agents_50k' THEN '5万P人力'
                WHEN 'agents_100k' THEN '10万P人力' WHEN 'opening_headcount' THEN '月初人力' WHEN 'supervisors' THEN '主管人力'
                ELSE kpi END AS kpi_name,
       period_key AS kpi_mon, current_value AS this_mon, prior_value AS last_mon, processed_at AS processing_time
FROM kpi_store
