-- needs: edge_observations
SELECT t.signal_label, t.n_obs, t.g AS n_quarters, t.avg_r AS avg_fwd_ret_20d,
       CASE WHEN e.ret_error < 1e-9 THEN 0 ELSE e.ret_error END AS ret_error,
       CASE WHEN abs(t.avg_x) < 1e-9 THEN 0 ELSE t.avg_x END AS avg_excess,
       CASE WHEN e.excess_error < 1e-9 THEN 0 ELSE e.excess_error END AS excess_error
FROM (SELECT signal_label, COUNT(*) AS n_obs, COUNT(DISTINCT quarter) AS g, AVG(r) AS avg_r, AVG(x) AS avg_x
      FROM edge_observations GROUP BY signal_label) t
LEFT JOIN (SELECT signal_label, sqrt((COUNT(*) - 1) / COUNT(*) * SUM((r - mean_r) ** 2)) AS ret_error,
                  sqrt((COUNT(*) - 1) / COUNT(*) * SUM((x - mean_x) ** 2)) AS excess_error
           FROM (SELECT *, AVG(r) OVER (PARTITION BY signal_label) AS mean_r, AVG(x) OVER (PARTITION BY signal_label) AS mean_x
                 FROM (SELECT o.signal_label, q.quarter, AVG(o.r) AS r, AVG(o.x) AS x
                       FROM edge_observations o
                       JOIN (SELECT DISTINCT signal_label, quarter FROM edge_observations) q
                         ON q.signal_label = o.signal_label AND q.quarter <> o.quarter
                       GROUP BY o.signal_label, q.quarter))
           GROUP BY signal_label) e ON e.signal_label = t.signal_label
