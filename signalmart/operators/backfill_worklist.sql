SELECT g.ticker, g.gap_start, g.gap_end, g.n_sessions, COUNT(t.trade_date) AS n_traded
FROM (SELECT ticker, MIN(trade_date) AS gap_start, MAX(trade_date) AS gap_end, COUNT(*) AS n_sessions
      FROM (SELECT k.ticker, s.trade_date, s.no - row_number() OVER (PARTITION BY k.ticker ORDER BY s.trade_date) AS run
            FROM (SELECT upper(trim(ticker)) AS ticker, MIN(trade_date) AS first_bar, MAX(trade_date) AS last_bar
                  FROM market_data WHERE trade_date >= DATE '2024-02-01' GROUP BY 1) k
            JOIN (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS no
                  FROM (SELECT DISTINCT trade_date FROM market_data WHERE trade_date >= DATE '2024-02-01')) s
              ON s.trade_date > k.first_bar AND s.trade_date < k.last_bar
            WHERE NOT EXISTS (SELECT 1 FROM market_data m
                              WHERE upper(trim(m.ticker)) = k.ticker AND m.trade_date = s.trade_date))
      GROUP BY ticker, run) g
LEFT JOIN (SELECT upper(trim(ticker)) AS ticker, trade_date FROM expert_scores
           UNION SELECT upper(trim(ticker)), trade_date FROM broker_summary) t
  ON t.ticker = g.ticker AND t.trade_date BETWEEN g.gap_start AND g.gap_end
     AND t.trade_date IN (SELECT trade_date FROM market_data)
GROUP BY g.ticker, g.gap_start, g.gap_end, g.n_sessions
