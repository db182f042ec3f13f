-- Monthly accounts, rows, revenue, profit and mean margin of the Gold account rows (DuckDB).
SELECT year, month, quarter, count(DISTINCT id) AS accounts, count(*) AS rows,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(29,2)) AS total_profit,
       CAST(CAST(sign(sum(CAST(profit_margin_pct * 100 AS HUGEINT)))
                 * ((abs(sum(CAST(profit_margin_pct * 100 AS HUGEINT))) * 20000 + count(profit_margin_pct))
                    // NULLIF(2 * count(profit_margin_pct), 0)) AS DECIMAL(38,0)) * 0.000001
            AS DECIMAL(30,6)) AS avg_margin_pct
FROM gold_accounts_rebuild
GROUP BY year, month, quarter
