-- needs: latest_per_ticker, load_issuer_master, load_stock_scores
SELECT l.ticker, i.company_name, i.sector, l.trade_date, l.close_price, l.score, l.signal_label,
       l.persist_days_20d,
       sign(100.0 * l.ret_20d) * floor(abs(100.0 * l.ret_20d) * 100 + (0.5 + 1e-9)) / 100 + 0.0 AS ret_20d_pct,
       l.avg_value_20d, s.source_signal, s.source_smart_money_label
FROM latest_per_ticker l
LEFT JOIN (SELECT ticker, company_name, sector FROM load_issuer_master
           QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY company_name ASC NULLS FIRST, sector ASC NULLS FIRST) = 1) i
  ON i.ticker = l.ticker
LEFT JOIN (SELECT ticker, trade_date, source_signal, source_smart_money_label FROM load_stock_scores
           QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
                                      ORDER BY source_signal ASC NULLS FIRST, source_smart_money_label ASC NULLS FIRST) = 1) s
  ON s.ticker = l.ticker AND s.trade_date = l.trade_date
